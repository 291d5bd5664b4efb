"""Parsing of delimited text into typed columns, as native expressions.

Weather messages carry ``loc,yyyy,mm,dd,dr,tg,ug``.  Splitting honours no
quotes, extra fields are ignored and dates are not checked.  A value is valid
when it has at least seven fields, the three date fields are plain integers
that fit an INT and the three measures are decimal numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from obsflow.schemas import OBSERVATION_COLUMNS

ColumnOrName = Column | str

# Patterns match the whole text: "\z" is the very end, where "$" would also
# accept a text ending in a line break.

# A plain integer: optional sign and digits, nothing else (no blanks).
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# A decimal number: optional sign, digits with an optional fraction (or a
# fraction alone), an optional exponent, and blanks around it.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"

# Number of fields a weather message must have.
OBSERVATION_FIELDS = len(OBSERVATION_COLUMNS)


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_text(c: ColumnOrName) -> Column:
    """Bytes decoded as UTF-8 text; null stays null."""
    return _col(c).cast("string")


def split_commas(text: ColumnOrName) -> Column:
    """Every comma separates two fields; trailing empty fields are kept.

    An empty text is one empty field (Spark's ``split`` would give none).
    """
    t = _col(text)
    return F.when(t == "", F.array(F.lit(""))).otherwise(F.split(t, ",", -1))


def field(fields: ColumnOrName, position: int) -> Column:
    """Field ``position`` (1-based) of a split value, null when it is missing."""
    return F.get(_col(fields), position - 1)


def strict_int(text: ColumnOrName) -> Column:
    """An INT when the text is a plain integer that fits, else null."""
    t = _col(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def strict_double(text: ColumnOrName) -> Column:
    """A DOUBLE when the text is a decimal number (blanks allowed), else null."""
    t = _col(text)
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


# One decimal measure inside a message, blanks allowed around it.
_MEASURE = r"\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"


def _message_pattern(integer: str) -> str:
    """A whole well-formed message: loc, three integers, three measures, extras."""
    fields = ["[^,]*", integer, integer, integer, _MEASURE, _MEASURE, _MEASURE]
    return "(?s)^" + ",".join(fields) + "(,.*)?\\z"


# A well-formed message whose integers have at most nine significant digits,
# so they always fit an INT.
SHORT_MESSAGE_PATTERN = _message_pattern("[+-]?0*[0-9]{1,9}")

# A well-formed message with integers of any length.
MESSAGE_PATTERN = _message_pattern("[+-]?[0-9]+")


def message_valid(text: ColumnOrName) -> Column:
    """True when the text is a well-formed observation message; false for null.

    One regular expression over the whole text decides almost every message.
    Only a message with a long integer field is split to check that its
    integers fit an INT; ``OR`` evaluates that branch for those rows alone.
    """
    t = _col(text)
    parts = split_commas(t)
    fits = [field(parts, i).try_cast("int").isNotNull() for i in (2, 3, 4)]
    long_ok = t.rlike(MESSAGE_PATTERN) & fits[0] & fits[1] & fits[2]
    return F.coalesce(t.rlike(SHORT_MESSAGE_PATTERN) | long_ok, F.lit(False))


def parse_observations(df, value: str = "value", keep: tuple[str, ...] = (), strict: bool = False):
    """Decode, validate and parse a table of weather messages.

    Adds the seven observation columns, ``valid`` and the decoded ``text``.
    The value is decoded once and split once.  With ``strict=False`` the
    fields of a valid message are plain casts (validity already guarantees
    their syntax), which is all that jobs keeping valid rows need.  With
    ``strict=True`` every field is also checked on its own, so a malformed
    message still gets each well-formed field and null for the others.

    ``valid`` is computed from the text alone, so that a filter on it, which
    the optimizer evaluates below the parsing projection, costs one regular
    expression per row rather than the whole parse.
    """
    text = df.select(*keep, as_text(value).alias("text"))
    text = text.select(*keep, "text", message_valid("text").alias("valid"))
    split = text.select(*keep, "text", "valid", split_commas("text").alias("_parts"))
    if strict:
        ints = [strict_int(field("_parts", i)) for i in (2, 3, 4)]
        doubles = [strict_double(field("_parts", i)) for i in (5, 6, 7)]
    else:
        ints = [field("_parts", i).try_cast("int") for i in (2, 3, 4)]
        doubles = [field("_parts", i).try_cast("double") for i in (5, 6, 7)]
    typed = [field("_parts", 1), *ints, *doubles]
    return split.select(
        *keep,
        *[c.alias(n) for c, n in zip(typed, OBSERVATION_COLUMNS)],
        "valid",
        "text",
    )


def strip_carriage_return(line: ColumnOrName) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(_col(line), "\r\\z", "")


def consumption_fields(line: ColumnOrName) -> list[Column]:
    """``Year`` and ``Consumption`` parsed strictly from a CSV line."""
    parts = split_commas(strip_carriage_return(line))
    return [
        strict_int(field(parts, 1)).alias("Year"),
        strict_int(field(parts, 2)).alias("Consumption"),
    ]


#: A whole town record: a name that may hold commas, an optional population, a latitude.
TOWN_PATTERN = r"(?s)^(.*),([+-]?[0-9]+)?,([+-]?[0-9]+(?:[.][0-9]+)?)\z"


def parse_populations(df, keep: tuple[str, ...] = ()):
    """The population in each town record, by the text of its key: loc, pop (null if empty) and ``valid``."""
    text = as_text("value")
    pop = F.regexp_extract(text, TOWN_PATTERN, 2)
    valid = text.rlike(TOWN_PATTERN) & ((pop == "") | pop.try_cast("int").isNotNull())
    return df.select(*keep, as_text("key").alias("loc"), pop.try_cast("int").alias("pop"), F.coalesce(valid, F.lit(False)).alias("valid"))


def parse_towns(df, keep: tuple[str, ...] = ()):
    """Town records, ``name,pop,lat`` under the town's id as key, parsed and validated.

    Adds town_id, name, pop, lat, ``valid`` and the decoded ``text``.  One
    pair of double quotes around the whole name is dropped, and an empty
    population is null.
    """
    text = df.select(*keep, as_text("key").alias("_id"), as_text("value").alias("text"))
    name, pop, lat = (F.regexp_extract("text", TOWN_PATTERN, i) for i in (1, 2, 3))
    town_id = F.when(F.col("_id").rlike(r"^[0-9]+\z"), F.col("_id").try_cast("long"))
    typed = text.select(
        *keep,
        "text",
        town_id.alias("town_id"),
        F.regexp_replace(name, r'(?s)^"(.*)"\z', "$1").alias("name"),
        pop.try_cast("int").alias("pop"),
        lat.try_cast("double").alias("lat"),
        (F.col("text").rlike(TOWN_PATTERN) & ((pop == "") | pop.try_cast("int").isNotNull())).alias("_formed"),
    )
    valid = F.coalesce(F.col("_formed") & F.col("town_id").isNotNull(), F.lit(False))
    return typed.select(*keep, "town_id", "name", "pop", "lat", valid.alias("valid"), "text")
