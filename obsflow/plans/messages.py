"""Batch jobs over a topic of weather messages.

A topic export holds one row per delivered record in the envelope of a Kafka
source (key, value, topic, partition, offset, timestamp, timestampType).  The
value is the text ``loc,yyyy,mm,dd,dr,tg,ug``.  These jobs parse and validate
the values, keep the latest write per observation key, find redeliveries and
set malformed records aside, all as scans, partial aggregates and one
shuffle on the grouping key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions.dates import counter_date
from obsflow.functions.parsing import as_text, field, parse_observations, split_commas
from obsflow.operators.aggregates import count_distinct, gather_by_key, repeated
from obsflow.operators.approx import approx_distinct, frequent_values
from obsflow.operators.upsert import latest_by_key as latest_per_key
from obsflow.operators.upsert import resolve_upserts
from obsflow.schemas import MESSAGE_POSITION, OBSERVATION_COLUMNS, OBSERVATION_KEY, WRITE_ORDER
from obsflow.sources.tables import read_table, spread, write_table
from obsflow.workspace import scratch_path

KEY = list(OBSERVATION_KEY)
POSITION = list(MESSAGE_POSITION)
ENVELOPE = ["topic", "partition", "offset", "timestamp"]

# Parsed weather messages in SQL: the same validity rules as parse_observations.
_INT_SQL = "CASE WHEN regexp_full_match(f[{i}], '[+-]?[0-9]+') THEN TRY_CAST(f[{i}] AS INTEGER) END"
_DOUBLE_SQL = (
    "CASE WHEN regexp_full_match(f[{i}], '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*')"
    " THEN TRY_CAST(regexp_replace(f[{i}], '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"
)
PARSED_MESSAGES_SQL = f"""
WITH m AS (
  SELECT topic, "partition", "offset", "timestamp", decode(value) AS t FROM obs_messages),
s AS (SELECT *, CASE WHEN t = '' THEN [''] ELSE string_split(t, ',') END AS f FROM m),
p AS (
  SELECT topic, "partition", "offset", "timestamp", t, f, f[1] AS loc,
         {_INT_SQL.format(i=2)} AS yyyy, {_INT_SQL.format(i=3)} AS mm, {_INT_SQL.format(i=4)} AS dd,
         {_DOUBLE_SQL.format(i=5)} AS dr, {_DOUBLE_SQL.format(i=6)} AS tg, {_DOUBLE_SQL.format(i=7)} AS ug
  FROM s)
SELECT *, coalesce(len(f) >= 7 AND yyyy IS NOT NULL AND mm IS NOT NULL AND dd IS NOT NULL
                   AND dr IS NOT NULL AND tg IS NOT NULL AND ug IS NOT NULL, false) AS valid
FROM p
"""

SPLIT_FIELDS_SQL = """
WITH m AS (SELECT "partition", "offset", decode(value) AS t FROM obs_messages),
s AS (SELECT *, CASE WHEN t = '' THEN [''] ELSE string_split(t, ',') END AS f FROM m)
SELECT "partition", "offset", f[1] AS f1, f[2] AS f2, f[3] AS f3, f[4] AS f4,
       f[5] AS f5, f[6] AS f6, f[7] AS f7
FROM s
"""

CAST_FIELDS_SQL = f"""
SELECT "partition", "offset", loc, yyyy, mm, dd, dr, tg, ug, valid
FROM ({PARSED_MESSAGES_SQL})
"""

GROUP_BY_KEY_SQL = f"""
SELECT loc, yyyy, mm, dd,
       list({{'partition': "partition", 'offset': "offset"}} ORDER BY "partition", "offset") AS records
FROM ({PARSED_MESSAGES_SQL}) WHERE valid
GROUP BY loc, yyyy, mm, dd
"""

COUNT_DISTINCT_KEYS_SQL = f"""
SELECT count(*) AS keys FROM (SELECT DISTINCT loc, yyyy, mm, dd FROM ({PARSED_MESSAGES_SQL}) WHERE valid)
"""

LATEST_BY_KEY_SQL = f"""
SELECT loc, yyyy, mm, dd, dr, tg, ug, "partition", "offset" FROM (
  SELECT *, row_number() OVER (PARTITION BY loc, yyyy, mm, dd
                               ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM ({PARSED_MESSAGES_SQL}) WHERE valid)
WHERE rn = 1
"""

COMPACT_UPSERT_LOG_SQL = f"""
SELECT loc, yyyy, mm, dd, dr, tg, ug FROM ({LATEST_BY_KEY_SQL})
"""

# The store with the topic applied: winners for keys with a valid write,
# else the distinct stored rows.
BACKFILL_STORE_SQL = f"""
WITH w AS ({COMPACT_UPSERT_LOG_SQL}),
k AS (SELECT DISTINCT s.loc, s.yyyy, s.mm, s.dd, s.dr, s.tg, s.ug FROM obs_store s
      WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.loc = s.loc AND w.yyyy = s.yyyy
                                         AND w.mm = s.mm AND w.dd = s.dd))
SELECT * FROM w UNION ALL SELECT * FROM k
"""

LATEST_BY_LOC_YEAR_SQL = f"""
SELECT loc, yyyy, mm, dd, dr, tg, ug FROM (
  SELECT *, row_number() OVER (PARTITION BY loc, yyyy
                               ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM ({PARSED_MESSAGES_SQL}) WHERE valid)
WHERE rn = 1
"""

CORRECTED_OBSERVATIONS_SQL = f"""
SELECT loc, yyyy, mm, dd, count(*) AS deliveries, count(DISTINCT (dr, tg, ug)) AS versions
FROM ({PARSED_MESSAGES_SQL}) WHERE valid
GROUP BY loc, yyyy, mm, dd HAVING count(DISTINCT (dr, tg, ug)) > 1
"""

REDELIVERED_MESSAGES_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies
FROM obs_messages GROUP BY topic, "partition", "offset" HAVING count(*) > 1
"""

QUARANTINE_MALFORMED_SQL = f"""
SELECT topic, "partition", "offset", any_value(t) AS value
FROM ({PARSED_MESSAGES_SQL}) WHERE NOT valid
GROUP BY topic, "partition", "offset"
"""

ARRIVAL_DELAY_REPORT_SQL = f"""
WITH records AS (
    SELECT DISTINCT ON (topic, "partition", "offset") *
    FROM ({PARSED_MESSAGES_SQL}) WHERE valid AND mm BETWEEN 1 AND 12 AND dd >= 1
), delays AS (
    SELECT loc, date_diff('day', make_date(yyyy, mm, 1) + (dd - 1), CAST("timestamp" AS DATE)) AS delay FROM records
)
SELECT loc, count(*) AS records, median(delay) AS median_days, CAST(max(delay) AS INTEGER) AS max_days,
       count(*) FILTER (delay > 20) AS late_records
FROM delays GROUP BY loc
"""
REPAIR_STORE_FROM_TOPIC_SQL = f"""
WITH written AS ({COMPACT_UPSERT_LOG_SQL})
SELECT w.*, CASE WHEN bool_or(s.loc IS NOT NULL) THEN 'differs' ELSE 'missing' END AS reason
FROM written w LEFT JOIN obs_store s ON (s.loc, s.yyyy, s.mm, s.dd) = (w.loc, w.yyyy, w.mm, w.dd)
WHERE s.loc IS NULL OR s.dr IS DISTINCT FROM w.dr OR s.tg IS DISTINCT FROM w.tg OR s.ug IS DISTINCT FROM w.ug
GROUP BY ALL
"""


def read_messages(spark: SparkSession, tables_dir: str, name: str = "obs_messages") -> DataFrame:
    """A topic export in the Kafka envelope, spread over the cluster for parsing."""
    return spread(read_table(spark, tables_dir, name))


def parsed_messages(messages: DataFrame, strict: bool = False) -> DataFrame:
    """Every delivered record with its position, parsed fields and validity.

    ``strict`` parses each field of a malformed record on its own as well.
    """
    return parse_observations(messages, "value", keep=tuple(ENVELOPE), strict=strict)


def valid_observations(messages: DataFrame) -> DataFrame:
    """The parsed observations of the valid records, with their position."""
    return parsed_messages(messages).where("valid").select(*ENVELOPE, *OBSERVATION_COLUMNS)


def split_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fields 1 to 7 of each message value as text, split on every comma."""
    messages = read_messages(spark, tables_dir)
    parts = messages.select("partition", "offset", split_commas(as_text("value")).alias("_f"))
    return parts.select(
        "partition", "offset", *[field("_f", i).alias(f"f{i}") for i in range(1, 8)]
    )


def cast_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's fields converted to the observation types, with validity."""
    parsed = parsed_messages(read_messages(spark, tables_dir), strict=True)
    return parsed.select("partition", "offset", *OBSERVATION_COLUMNS, "valid")


def group_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per observation key, the sorted (partition, offset) of its valid deliveries."""
    valid = valid_observations(read_messages(spark, tables_dir))
    return gather_by_key(valid, KEY, ["partition", "offset"], "records")


def count_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of distinct observation keys among valid records."""
    valid = valid_observations(read_messages(spark, tables_dir))
    return count_distinct(valid, KEY, "keys")


def latest_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last valid write of each observation key, with its position."""
    valid = valid_observations(read_messages(spark, tables_dir))
    values = ["dr", "tg", "ug", "partition", "offset"]
    return latest_per_key(valid, KEY, WRITE_ORDER, values).select(
        *KEY, "dr", "tg", "ug", "partition", "offset"
    )


def latest_by_loc_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last valid write per ``(loc, yyyy)``, the declared table's key."""
    valid = valid_observations(read_messages(spark, tables_dir))
    return latest_per_key(valid, ["loc", "yyyy"], WRITE_ORDER, ["mm", "dd", "dr", "tg", "ug"])


def corrected_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation keys whose valid deliveries disagree: sent again with other measures.

    Per such key: ``deliveries`` = valid deliveries, ``versions`` = distinct
    ``(dr, tg, ug)`` among them (more than one).  Two partial aggregates,
    first per key and version, then per key, so even a key holding a large
    share of the records is reduced inside every task before each shuffle
    and never gathered in one task.
    """
    valid = valid_observations(read_messages(spark, tables_dir))
    per_version = valid.groupBy(*KEY, "dr", "tg", "ug").agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_version.groupBy(*KEY).agg(
        F.sum("_n").cast("long").alias("deliveries"), F.count(F.lit(1)).alias("versions")
    )
    return per_key.where(F.col("versions") > 1)


def redelivered_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic positions delivered more than once, with their number of copies."""
    messages = read_messages(spark, tables_dir)
    return repeated(messages.select(*POSITION), POSITION, "copies")


def malformed_records(messages: DataFrame) -> DataFrame:
    """One row per topic position whose value is malformed, value as text.

    Redelivered copies are identical, so a distinct over position and value
    keeps one row per position, as a hash aggregate on grouping keys alone.
    """
    bad = parsed_messages(messages).where(~F.col("valid"))
    return bad.select(*POSITION, F.col("text").alias("value")).distinct()


def quarantine_malformed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather records whose value cannot be parsed, with their topic position."""
    return malformed_records(read_messages(spark, tables_dir))


def approx_distinct_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An estimate (within about 1%) of the distinct locations with valid records."""
    valid = valid_observations(read_messages(spark, tables_dir))
    return approx_distinct(valid, "loc", "locations", rsd=0.01)


def approx_hot_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations sending at least 1% of all valid records, with their counts."""
    valid = valid_observations(read_messages(spark, tables_dir))
    return frequent_values(valid.select("loc"), "loc", 0.01, "records")


def compact_upsert_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compact the topic, read as an append-only log, to one latest row per key.

    The compacted table is written to a new location, never over the log it
    reads, and read back from there.
    """
    valid = valid_observations(read_messages(spark, tables_dir))
    compacted = latest_per_key(valid, KEY, WRITE_ORDER, ["dr", "tg", "ug"])
    path = scratch_path(spark, "compacted-store")
    compacted.select(*OBSERVATION_COLUMNS).write.parquet(path)
    return spark.read.parquet(path)


def apply_topic(store: DataFrame, messages: DataFrame) -> DataFrame:
    """The store after applying every valid record of a topic export in one batch.

    Per key the latest valid write (by timestamp, partition, offset) replaces
    the stored rows; keys without a valid write keep their distinct stored
    rows.  The streaming ingest reaches the same table batch by batch.
    """
    writes = valid_observations(messages)
    return resolve_upserts(store, writes, KEY, WRITE_ORDER, OBSERVATION_COLUMNS)


def backfill_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the store from its base table and the whole weather topic, in batch.

    Used to recover or re-seed the store without replaying the stream; the
    result is written to a new location and read back from there.
    """
    base = read_table(spark, tables_dir, "obs_store")
    rebuilt = apply_topic(base, read_messages(spark, tables_dir))
    path = scratch_path(spark, "backfilled-store")
    rebuilt.write.parquet(path)
    return spark.read.parquet(path)


def arrival_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location, how many days after the observed day its valid records arrive.

    A day past the month end counts on into the next month.  Redelivered
    copies count once.  Records arriving over 20 days late are counted apart.
    """
    records = parsed_messages(read_messages(spark, tables_dir)).where("valid").dropDuplicates(POSITION)
    day = counter_date()
    sent = F.date_from_unix_date(F.floor(F.unix_seconds("timestamp") / 86400).cast("int"))  # the UTC date
    delays = records.where(day.isNotNull()).select("loc", F.datediff(sent, day).alias("delay"))
    return delays.groupBy("loc").agg(
        F.count("*").alias("records"),
        F.expr("percentile(delay, 0.5)").alias("median_days"),
        F.max("delay").alias("max_days"),
        F.count_if(F.col("delay") > 20).alias("late_records"),
    )


def store_repairs(store: DataFrame, writes: DataFrame) -> DataFrame:
    """The latest writes that the store lacks (``missing``) or holds with other measures (``differs``).

    A key's stored rows all equal its latest write if the least and the
    greatest of them do, so no key's rows are gathered.
    """
    measures = ["dr", "tg", "ug"]
    held = store.groupBy(*KEY).agg(F.min(F.struct(*measures)).alias("_least"), F.max(F.struct(*measures)).alias("_most"))
    latest = latest_per_key(writes, KEY, WRITE_ORDER, measures).join(held, KEY, "left")
    same = F.struct(*measures).eqNullSafe(F.col("_least")) & F.struct(*measures).eqNullSafe(F.col("_most"))
    reason = F.when(F.col("_least").isNull(), "missing").otherwise("differs")
    return latest.where(~same).select(*OBSERVATION_COLUMNS, reason.alias("reason"))


def repair_store_from_topic(
    spark: SparkSession,
    tables_dir: str,
    target: str | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Upsert the observations that the store missed or holds outdated into an external keyed table.

    The target is any Spark data source that replaces rows by key when they
    are appended: a path in ``target``, or a table that ``options`` name.
    With neither, the upserts go to a new Parquet folder.  Returns the upserts,
    one per key, with the reason for each.
    """
    path = scratch_path(spark, "store-repairs")
    writes = valid_observations(read_messages(spark, tables_dir))
    store_repairs(read_table(spark, tables_dir, "obs_store"), writes).write.parquet(path)
    repairs = spark.read.parquet(path)
    if target is None and not options:
        target = scratch_path(spark, "repaired-rows")
    write_table(repairs.select(*OBSERVATION_COLUMNS), fmt, options, "append", target)
    return repairs
