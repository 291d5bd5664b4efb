"""Small value transforms used by the exploration reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_letter(c: ColumnOrName) -> Column:
    """The first character of a text, as stored (case and blanks kept).

    An empty text gives an empty string and null stays null.
    """
    return F.substring(_col(c), 1, 1)


def round_to_bucket(c: ColumnOrName, width: int = 10000) -> Column:
    """The value rounded to the nearest multiple of ``width`` as an INT.

    Halves round away from zero: with width 10,000, 5,000 becomes 10,000 and
    -5,000 becomes -10,000.  Null stays null.
    """
    return (F.round(_col(c) / F.lit(float(width))) * F.lit(width)).cast("int")
