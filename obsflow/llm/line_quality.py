"""Clean documents line by line, then reject those that lose too much text.

Each line is judged by itself: navigation rows, boilerplate, lines of little
but symbols and lines without end punctuation are removed.  Only a heading, a
short line right above a sentence, needs no end punctuation.  A document is
kept if enough of its text is left.

Boilerplate is learned from the corpus, in any language: a line is boilerplate
if it stands in many different texts that are otherwise their own.  Texts made
up mostly of shared lines, such as the near copies of one article, do not count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.llm.storage import saved

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MIN_KEPT_SHARE = 0.5
#: So many different texts, each with at most this share of its characters in shared lines, make a line boilerplate.
BOILERPLATE_TEXTS = 10
MAX_SHARED = 0.5
#: Three or more items with separators between them, most of them short, are a menu or a breadcrumb trail,
#: which may end in a long title.  Beside their counterparts, » and › are quotation marks.
SEPARATORS, SEPARATORS_BESIDE_QUOTES = r"[|»›]", r"\|"
MENU_ITEMS = 3
SHORT_ITEM_CHARS = 40
MIN_SHORT_SHARE = 0.6
#: So many symbols to a word, or more, make a line noise.
SYMBOLS_PER_WORD = 1.0
#: Thai and Lao write no end punctuation, so any of their letters ends a line.
END_PUNCTUATION = r"[.!?…:;\"'”“’»«)\]。！？：；」』）।॥؟۔።။។།։\p{IsThai}\p{IsLao}]$"
#: A heading has so many words at most.
HEADING_WORDS = 10
BLANKS = " \t\r\f\v"
#: What a line is by itself; a long line without end punctuation is noise, too.
EMPTY, NOISE, HEADING, SENTENCE = range(4)


def _repeated_places(order: Column) -> Column:
    """Places of windows whose hash occurs again, in rising order, from windows sorted by hash."""
    again = F.filter(order, lambda g, i: (g.hash == F.get(order, i - 1).hash).eqNullSafe(True) | (g.hash == F.get(order, i + 1).hash).eqNullSafe(True))
    return F.sort_array(F.transform(again, lambda g: g.place))


def text_measures(documents: DataFrame) -> DataFrame:
    """Counts over each whole text, beside its doc_id and text (a null text as an empty one).

    n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines
    with a word that equal an earlier one) and n_repeat_words (words in windows
    of eight that occur twice or more in the text).
    """
    whole = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    split = whole.withColumns({"words": F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), "lines": F.filter(F.split("text", "\n"), lambda x: F.rlike(x, F.lit(WORD)))})
    last = F.size("words") - WINDOW_WORDS
    grams = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.slice("words", i + 1, WINDOW_WORDS)))
    hashed = split.select(
        "doc_id",
        "text",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.regexp_replace("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(last >= 1, grams).alias("grams"),
    )
    # Only texts in which some window repeats go through the sort.
    repeats = F.size(F.array_distinct("grams")) < F.size("grams")
    placed = F.transform("grams", lambda g, i: F.struct(g.alias("hash"), i.alias("place")))
    ordered = hashed.withColumn("ordered", F.when(repeats, F.sort_array(placed)))
    places = ordered.withColumn("places", _repeated_places(F.col("ordered")))
    none = F.struct(F.lit(0).alias("end"), F.lit(0).alias("words"))
    words = F.aggregate(
        "places",
        none,
        lambda a, p: F.struct((p + WINDOW_WORDS).alias("end"), (a["words"] + p + WINDOW_WORDS - F.greatest(p, a["end"])).alias("words")),
        lambda a: a["words"],
    )
    return places.withColumn("n_repeat_words", F.coalesce(words, F.lit(0)).cast("long")).drop("grams", "ordered", "places")


def _is_navigation(line: Column) -> Column:
    """Whether a line is a row of short items; separators at its ends do not matter."""
    parts = F.when(F.rlike(line, F.lit("[«‹]")), F.split(line, SEPARATORS_BESIDE_QUOTES)).otherwise(F.split(line, SEPARATORS))
    items = F.filter(parts, lambda part: F.rlike(part, F.lit(r"\S")))
    short = F.filter(items, lambda item: F.length(F.trim(item)) <= SHORT_ITEM_CHARS)
    separated = F.contains(line, F.lit("|")) | F.contains(line, F.lit("»")) | F.contains(line, F.lit("›"))
    return separated & (F.size(items) >= MENU_ITEMS) & (F.size(short) >= F.size(items) * MIN_SHORT_SHARE)


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(BLANKS)))


def _in_many_texts(found: DataFrame, least: int) -> DataFrame:
    return found.groupBy("line").agg(F.count("*").alias("texts")).where(F.col("texts") >= least).select("line")


def boilerplate_lines(documents: DataFrame, least_texts: int = BOILERPLATE_TEXTS) -> DataFrame:
    """The boilerplate in each different text: text_hash and ``boilerplate``, hashes of its lines.

    Copies of a text count once, and so does a line that a text repeats.  Texts
    without boilerplate have no row.
    """
    whole = documents.select(F.coalesce("text", F.lit("")).alias("text"))
    lines = whole.select(F.xxhash64("text").alias("text_hash"), F.length("text").alias("chars"), F.explode(F.split("text", "\n")).alias("words"))
    share = F.length(F.btrim("words", F.lit(BLANKS))) / F.col("chars")
    found = saved(
        lines.where(F.rlike("words", F.lit(WORD))).select("text_hash", _line_hash(F.col("words")).alias("line"), share.alias("share")).distinct(),
        "text-lines",
    )
    # Written first, each aggregate is joined through an exchange of its own, in which Spark can split a hot line.
    shared = saved(found.join(saved(_in_many_texts(found, least_texts), "shared-lines"), "line"), "places-of-shared-lines")
    own = shared.groupBy("text_hash").agg(F.sum("share").alias("shared")).where(F.col("shared") <= MAX_SHARED).select("text_hash")
    boilerplate = saved(_in_many_texts(shared.join(saved(own, "texts-of-their-own"), "text_hash"), least_texts), "boilerplate")
    return saved(shared.join(boilerplate, "line").groupBy("text_hash").agg(F.collect_list("line").alias("boilerplate")), "boilerplate-of-texts")


def line_passes(line: Column) -> Column:
    """Whether one line, by itself, is text rather than navigation or noise."""
    n_words = F.size(F.split(F.trim(line), r"\s+"))
    symbols = F.length(line) - F.length(F.regexp_replace(line, SYMBOLS, ""))
    return ~(_is_navigation(line) | (symbols >= n_words * SYMBOLS_PER_WORD))


def _ended(line: Column) -> Column:
    """Whether a line has end punctuation; only its last character is matched."""
    return F.rlike(F.right(F.rtrim(line, F.lit(BLANKS)), F.lit(1)), F.lit(END_PUNCTUATION))


def _kind(line: Column) -> Column:
    """What one line is by itself."""
    heading = F.size(F.split(F.trim(line), r"\s+")) <= HEADING_WORDS
    kind = F.when(line == "", EMPTY).when(~line_passes(line), NOISE).when(_ended(line), SENTENCE).when(heading, HEADING)
    return kind.otherwise(NOISE).cast("byte")


def _stays(kinds: Column) -> Column:
    """Which lines stay: empty ones, sentences, and headings above a sentence."""

    def heads(i: Column) -> Column:
        below = F.when(F.get(kinds, i + 1) == EMPTY, F.get(kinds, i + 2)).otherwise(F.get(kinds, i + 1))
        return F.coalesce(below == SENTENCE, F.lit(False))

    return F.transform(kinds, lambda kind, i: kind.isin(EMPTY, SENTENCE) | ((kind == HEADING) & heads(i)))


def clean_lines(documents: DataFrame, min_kept_share: float = MIN_KEPT_SHARE) -> DataFrame:
    """Measures, cleaned text and verdict of every document.

    One row per input row: doc_id, the columns of ``text_measures``,
    base_failed (under 20 words, or over 30% of them in repeated windows),
    cleaned_text (the lines that pass), kept_share (of the characters) and
    kept.  A text that fails the base rules is never kept.  Null and empty
    texts fail.
    """
    lines = F.split("text", "\n")
    # Enough is kept of each line to judge the text, so that a text itself only goes through the join if its cleaned form is wanted.
    measured = text_measures(documents).withColumns(
        {
            "text_hash": F.xxhash64("text"),
            "chars": F.length("text"),
            "line_hashes": F.transform(lines, _line_hash),
            "line_chars": F.transform(lines, lambda line: F.length(line)),
            "line_kinds": F.transform(lines, _kind),
        }
    )
    joined = measured.join(boilerplate_lines(documents), "text_hash", "left")
    learned = F.transform("line_kinds", lambda kind, i: F.when(F.array_contains("boilerplate", F.get("line_hashes", i)), F.lit(NOISE).cast("byte")).otherwise(kind))
    judged = joined.withColumn("line_kinds", F.when(F.col("boilerplate").isNull(), F.col("line_kinds")).otherwise(learned))
    judged = judged.withColumn("stays", _stays(F.col("line_kinds")))
    # Without a sentence only empty lines are left.
    left = F.array_contains("line_kinds", F.lit(SENTENCE).cast("byte"))
    text = F.when(left, F.array_join(F.filter(lines, lambda _, i: F.get("stays", i)), "\n")).otherwise("")
    # Each line that stays is followed by a line break, except the last.
    stay_chars = F.aggregate("line_chars", F.struct(F.lit(0).alias("at"), F.lit(-1).alias("chars")), lambda a, n: F.struct((a["at"] + 1).alias("at"), (a["chars"] + F.when(F.get("stays", a["at"]), n + 1).otherwise(0)).alias("chars")), lambda a: a["chars"])
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    share = F.when(left, stay_chars).otherwise(0) / F.greatest("chars", F.lit(1))
    told = judged.withColumns({"cleaned_text": text, "base_failed": failed, "kept_share": share})
    return told.withColumn("kept", ~F.col("base_failed") & (F.col("kept_share") >= min_kept_share)).drop(
        "text", "text_hash", "chars", "line_hashes", "line_chars", "line_kinds", "boilerplate", "stays"
    )
