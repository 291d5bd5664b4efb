"""Find personal data, and terms that give it away.

Emails, IP addresses, card and phone numbers are found by pattern.  Other terms
can reveal them too: a name that nearly always stands beside one phone number
is as good as the number.  Co-occurrence over the whole corpus estimates how
much a term tells about a protected value: their pointwise mutual information.
A term that tells more than a given share of the value's own information is
generalised, and removed if it tells nearly all of it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.llm.storage import saved

LOCAL = r"[A-Za-z0-9._%+-]"
LABEL = r"[A-Za-z0-9-]"
#: A run is only tried from its beginning (or from the end of the last match), so long runs take linear time.
PATTERNS = {
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@{LABEL}++(?:\.{LABEL}++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?:(?<![0-9])|\G)[0-9](?:[\x20-]?[0-9]){15,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
IP_PARTS = r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2}|)(?:\.|$)){4}$"
#: Any word of two characters or more; common words reveal nothing, as the corpus shows.
TERM = r"(?<![\p{L}\p{M}\p{N}_@.+-])[\p{L}\p{M}\p{N}]{2,}+(?![\p{L}\p{N}_@-])"

MIN_CONTEXTS = 3
GENERALISE_SHARE = 0.8
REMOVE_SHARE = 0.95

#: Texts are cut into blocks of so many characters, so that reading near their end need not begin at the start.
BLOCK = 4096

SPAN = "struct<kind:string,start:int,end:int,value:string>"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def running(values: Column, zero: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each element of an array, all elements before it combined.

    Elements are combined in groups first, about as many as one group has
    members, so the work stays far below the square of the array's length.
    """
    size = F.ceil(F.sqrt(F.size(values))).cast("int")

    def grouped(n: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(values) - 1) / n).cast("int")), lambda i: F.slice(values, i * n + 1, n))

    def totals(groups: Column) -> Column:
        return F.transform(groups, lambda group: F.aggregate(group, zero, combine))

    def before(groups: Column, sums: Column) -> Column:
        def within(group: Column, i: Column) -> Column:
            start = F.aggregate(F.slice(sums, F.lit(1), i), zero, combine)
            return let(start, lambda s: F.transform(group, lambda _, j: F.aggregate(F.slice(group, F.lit(1), j), s, combine)))

        return F.flatten(F.transform(groups, within))

    found = let(size, lambda n: let(grouped(n), lambda groups: let(totals(groups), lambda sums: before(groups, sums))))
    return F.when(F.size(values) > 0, found).otherwise(F.array().cast("array<int>"))


def find_spans(text: Column, pattern: Column, kind: Column) -> Column:
    """All matches of a pattern from left to right: kind, start, end (characters, end exclusive), value."""
    hits = F.regexp_extract_all(text, pattern, F.lit(0))
    pairs = F.filter(F.arrays_zip(F.split(text, pattern).alias("gap"), hits.alias("hit")), lambda p: p["hit"].isNotNull())

    def placed(found: Column) -> Column:
        def span(pair: Column, before: Column) -> Column:
            start = before + F.length(pair["gap"])
            return F.struct(kind.alias("kind"), start.alias("start"), (start + F.length(pair["hit"])).alias("end"), pair["hit"].alias("value"))

        lengths = F.transform(found, lambda p: F.length(p["gap"]) + F.length(p["hit"]))
        befores = let(lengths, lambda each: running(each, F.lit(0), lambda a, b: a + b))
        return let(befores, lambda before: F.transform(found, lambda pair, i: span(pair, F.get(before, i))))

    return F.when(F.size(hits) > 0, let(pairs, placed)).otherwise(F.array().cast(f"array<{SPAN}>"))


def _valid(span: Column) -> Column:
    digits = F.regexp_replace(span.value, "[^0-9]", "")
    return (
        F.when(span.kind == "ip", F.rlike(span.value, F.lit(IP_PARTS)))
        .when(span.kind == "card", F.length(digits).between(16, 19) & F.call_function("luhn_check", digits))
        .when(span.kind == "phone", F.length(digits).between(8, 15))
        .otherwise(True)
    )


def personal_spans(text: Column) -> Column:
    """The emails, IP addresses, card and phone numbers of a text, by kind, then start."""
    return F.concat(*[F.filter(find_spans(text, F.lit(p), F.lit(kind)), _valid) for kind, p in PATTERNS.items()])


def personal_values(text: Column) -> Column:
    """The same data without their places."""

    def of_kind(kind: str, pattern: str) -> Column:
        found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        return F.filter(found, lambda value: _valid(F.struct(F.lit(kind).alias("kind"), value.alias("value"))))

    return F.concat(*[of_kind(kind, pattern) for kind, pattern in PATTERNS.items()])


def disclosing_terms(found: DataFrame) -> DataFrame:
    """Terms that reveal a protected value: term, share (of the value's information).

    ``found``: text and spans.  Contexts are the lines of distinct texts, so
    copies of a document count once, but a line that stands in many documents
    counts in each.  A context holds the terms of its line, and the values of
    its line and the ones beside it.  With C contexts, of which c(v) hold the
    value, c(t) the term and c(v, t) both, the share is log(c(v, t) C / c(v)
    c(t)) / log(C / c(v)).  Terms seen with a value fewer than three times are
    left alone: so few say nothing.  A text counts once there, or as often as
    its lines hold both.
    """
    lines = found.select(F.xxhash64("text").alias("text_hash"), F.split("text", "\n").alias("lines"), "spans")
    terms = F.explode(F.array_distinct(F.regexp_extract_all("line", F.lit(TERM), F.lit(0)))).alias("term")
    # No value reaches over a line's end, so each line is searched by itself.
    by_line = lines.where(F.size("spans") > 0).withColumn("values", F.transform("lines", personal_values))
    none = F.array().cast("array<string>")
    near = lambda i: F.flatten(F.array(*[F.coalesce(F.when(i + d >= 0, F.get("values", i + d)), none) for d in (-1, 0, 1)]))
    beside = F.transform("lines", lambda line, i: F.struct(i.alias("place"), line.alias("line"), F.array_distinct(near(i)).alias("values")))
    around = by_line.select("text_hash", F.explode(F.filter(beside, lambda at: F.size(at["values"]) > 0)).alias("at"))
    held = around.select("text_hash", "at.place", "at.line", F.explode("at.values").alias("value"))
    held = saved(held.dropDuplicates(["value", "text_hash", "place"]), "lines-with-values")
    value_counts = held.groupBy("value").agg(F.count("*").alias("value_contexts"))
    by_text = held.select("value", "text_hash", F.expr("contains(line, value)").cast("long").alias("same_line"), terms).where("not contains(value, term)")
    by_text = by_text.groupBy("value", "term", "text_hash").agg(F.count("*").alias("both"), F.greatest(F.sum("same_line"), F.lit(1)).alias("seen"))
    pairs = by_text.groupBy("value", "term").agg(F.sum("both").alias("both"), F.sum("seen").alias("seen")).where(F.col("seen") >= MIN_CONTEXTS)
    contexts = F.lit(lines.select("text_hash", F.size("lines").alias("n")).distinct().agg(F.sum("n")).first()[0] or 0)
    own = F.log(contexts / F.col("value_contexts"))

    def share(term_contexts: str) -> Column:
        return F.log(F.col("both") * contexts / (F.col("value_contexts") * F.col(term_contexts))) / own

    # The lines with values alone hold most terms too often for them to tell enough; only the others are counted in all texts.
    least = held.select("text_hash", "place", terms).distinct().groupBy("term").agg(F.count("*").alias("least_contexts"))
    together = pairs.join(value_counts, "value").where(contexts > F.col("value_contexts")).join(saved(least, "terms-near-values"), "term")
    together = saved(together.where(share("least_contexts") >= GENERALISE_SHARE).select("value_contexts", "term", "both"), "terms-with-values")
    placed = lines.select("text_hash", F.posexplode("lines").alias("place", "line")).select("text_hash", "place", terms)
    counts = placed.join(saved(together.select("term").distinct(), "terms-asked"), "term").distinct().groupBy("term").agg(F.count("*").alias("term_contexts"))
    told = together.join(counts, "term")
    return told.groupBy("term").agg(F.max(share("term_contexts")).alias("share")).where(F.col("share") >= GENERALISE_SHARE)


def _replacement(span: Column) -> Column:
    general = F.when(F.rlike(span.value, F.lit(r"^\p{N}+$")), "[number]").otherwise("[name]")
    return F.when(span.kind == "removed", "").when(span.kind == "generalised", general).otherwise(F.concat(F.lit("["), span.kind, F.lit("]")))


def sanitise(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Personal data, disclosing terms and the sanitised text of every document.

    One row per input row: doc_id, the columns named in ``keep``, spans (the personal data, by kind, then
    start), term_spans (disclosing terms outside them, of kind ``generalised``
    or ``removed``) and clean_text, in which the former are replaced by their
    kind in brackets, the latter by a general word or nothing.  Null texts
    count as empty ones.
    """
    whole = documents.select("doc_id", *keep, F.coalesce("text", F.lit("")).alias("text"))
    found = whole.withColumn("spans", personal_spans(F.col("text")))
    terms = saved(disclosing_terms(found), "disclosing-terms")
    kinds = terms.select("term", F.when(F.col("share") >= REMOVE_SHARE, "removed").otherwise("generalised").alias("kind"))
    row = F.coalesce("doc_id", F.xxhash64("text")).alias("_row")
    words = whole.select(row, F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(TERM), F.lit(0)))).alias("term"))
    asked = saved(words.join(kinds, "term").groupBy("_row").agg(F.collect_set(F.struct("term", "kind")).alias("terms")), "terms-by-document")
    asked = asked.withColumn("kind_of", F.map_from_entries("terms")).select("_row", "kind_of")
    either = F.concat(F.lit(r"(?<![\p{L}\p{N}_@.+-])(?:"), F.array_join(F.map_keys("kind_of"), "|"), F.lit(r")(?![\p{L}\p{N}_@-])"))
    listed = found.withColumn("_row", row).join(asked, "_row", "left").withColumn("hits", F.when(F.col("kind_of").isNotNull(), find_spans(F.col("text"), either, F.lit("term"))))
    free = F.filter("hits", lambda h: ~F.exists("spans", lambda s: (s.start < h.end) & (h.start < s.end)))
    named = F.transform(free, lambda h: F.struct(F.element_at("kind_of", h.value).alias("kind"), h.start.alias("start"), h.end.alias("end"), h.value.alias("value")))
    marked = listed.select("doc_id", *keep, "text", "spans", F.coalesce(named, F.array().cast(f"array<{SPAN}>")).alias("term_spans"))
    in_order = F.sort_array(F.transform(F.concat("spans", "term_spans"), lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"), s.value.alias("value"))))

    def replaced_in(spans: Column, befores: Column, blocks: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            first = F.floor(start / BLOCK).cast("int")
            some = F.array_join(F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1), "")
            return F.substr(some, start - first * BLOCK + 1, end - start)

        def piece(span: Column, i: Column) -> Column:
            return let(F.get(befores, i), lambda at: F.when(span.start >= at, F.concat(between(at, span.start), _replacement(span))).otherwise(""))

        end = F.array_max(F.transform(spans, lambda s: s.end))
        return F.concat(F.array_join(F.transform(spans, piece), ""), let(end, lambda at: between(at, F.length("text"))))

    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.length("text") / BLOCK).cast("int")), lambda i: F.substr("text", i * BLOCK + 1, F.lit(BLOCK)))
    ends = lambda spans: let(F.transform(spans, lambda s: s.end), lambda each: running(each, F.lit(0), lambda a, b: F.greatest(a, b)))
    replaced = let(in_order, lambda spans: let(ends(spans), lambda befores: let(blocks, lambda cut: replaced_in(spans, befores, cut))))
    clean = F.when(F.size("spans") + F.size("term_spans") > 0, replaced).otherwise(F.col("text"))
    return marked.select("doc_id", *keep, "spans", "term_spans", clean.alias("clean_text"))
