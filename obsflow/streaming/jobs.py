"""Streaming jobs over the weather and population topics.

Each job reads a topic export (``obs_messages`` for the ``weather`` topic,
``pop_messages`` for ``population``) from the tables folder as a stream from
its start, runs to the end of the available input under its trigger, stops,
and returns what its sink holds as a batch DataFrame.  With a broker, the
same pipelines take ``read_topic_stream(spark, topics, "kafka", options)``
as their source.  State (checkpoints, logs, sink tables) goes under the
session's checkpoint folder, in a new folder per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsflow.functions import scoring as S
from obsflow.plans.messages import BACKFILL_STORE_SQL, COMPACT_UPSERT_LOG_SQL, PARSED_MESSAGES_SQL
from obsflow.plans.scoring import SCORE_OBSERVATIONS_SQL, read_store, score_rows
from obsflow.operators.upsert import resolve_upserts
from obsflow.schemas import MESSAGE, OBSERVATION, OBSERVATION_COLUMNS, OBSERVATION_KEY, TOWN, WRITE_ORDER
from obsflow.sources.tables import literal_rows, read_table
from obsflow.streaming import ingest as I
from obsflow.streaming import sinks, store
from obsflow.streaming.runner import AVAILABLE_NOW, EVERY_3_SECONDS, drain
from obsflow.streaming.topics import decode_messages, exported_topic_stream
from obsflow.workspace import scratch_path

WEATHER = "weather"
POPULATION = "population"

STREAM_TOPIC_STRINGS_SQL = "SELECT decode(key) AS key, decode(value) AS value FROM obs_messages"
STREAM_TOPIC_RAW_SQL = (
    'SELECT key, value, topic, "partition", "offset", "timestamp", "timestampType" FROM pop_messages'
)
STREAM_DECODE_SQL = "SELECT decode(key) AS key, decode(value) AS value FROM pop_messages"
POPULATION_STREAM_CONSOLE_SQL = """
SELECT decode(key) AS key, decode(value) AS value, topic, "partition", "offset", "timestamp",
       "timestampType"
FROM pop_messages
"""
STREAM_MICROBATCH_SQL = "SELECT count(*) AS records FROM obs_messages"
STREAM_PARSE_SQL = f"""
SELECT loc, yyyy, mm, dd, dr, tg, ug FROM ({PARSED_MESSAGES_SQL}) WHERE valid
"""
STREAM_UPSERT_SQL = COMPACT_UPSERT_LOG_SQL
STREAM_CHECKPOINT_SQL = """
SELECT 1 AS run, count(*) AS rows FROM obs_messages
UNION ALL SELECT 2, count(*) FROM obs_messages
"""
# The store after ingest equals the store with the whole topic applied.
INGEST_OBSERVATIONS_SQL = BACKFILL_STORE_SQL
COMPACT_STORE_WITH_LOG_SQL = f"""
WITH written AS ({COMPACT_UPSERT_LOG_SQL}),
stored AS (SELECT DISTINCT loc, yyyy, mm, dd, dr, tg, ug FROM obs_store)
SELECT w.*, CASE WHEN EXISTS (FROM stored s WHERE (s.loc, s.yyyy, s.mm, s.dd) = (w.loc, w.yyyy, w.mm, w.dd))
                 THEN 'replaced' ELSE 'added' END AS outcome
FROM written w
UNION ALL
SELECT s.*, 'kept' FROM stored s ANTI JOIN written w USING (loc, yyyy, mm, dd)
"""
RUN_SCORE_THEN_INGEST_SQL = SCORE_OBSERVATIONS_SQL
SCORE_INGESTED_OBSERVATIONS_SQL = SCORE_OBSERVATIONS_SQL.replace(
    "FROM obs_store)", f"FROM ({INGEST_OBSERVATIONS_SQL}))"
)
UPDATE_TOWNS_FROM_TOPIC_SQL = """
WITH records AS (
    SELECT decode(key) AS k, regexp_extract(decode(value), '(?s)^(.*),([+-]?[0-9]+)?,([+-]?[0-9]+([.][0-9]+)?)$', ['name', 'pop', 'lat']) AS f,
           "timestamp", "partition", "offset"
    FROM pop_messages
), valid AS (
    SELECT TRY_CAST(k AS BIGINT) AS town_id, regexp_replace(f.name, '(?s)^"(.*)"$', '\\1') AS name,
           TRY_CAST(f.pop AS INTEGER) AS pop, CAST(f.lat AS DOUBLE) AS lat, "timestamp", "partition", "offset"
    FROM records
    WHERE regexp_full_match(k, '[0-9]+') AND TRY_CAST(k AS BIGINT) IS NOT NULL AND f.lat <> ''
      AND (f.pop = '' OR TRY_CAST(f.pop AS INTEGER) IS NOT NULL)
), latest AS (
    SELECT DISTINCT ON (town_id) * FROM valid ORDER BY town_id, "timestamp" DESC, "partition" DESC, "offset" DESC
)
SELECT town_id, name, pop, lat FROM latest
UNION ALL SELECT town_id, name, pop, lat FROM towns ANTI JOIN latest USING (town_id)
"""


def weather_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``weather`` topic export, a file or a folder of files, as a stream from its start."""
    return exported_topic_stream(spark, tables_dir, WEATHER, "obs_messages*.parquet")


def population_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``population`` topic export, a file or a folder of files, as a stream from its start."""
    return exported_topic_stream(spark, tables_dir, POPULATION, "pop_messages*.parquet")


def _to_table(stream: DataFrame, spark: SparkSession, name: str, trigger=None) -> DataFrame:
    """Run ``stream`` into a new Parquet file sink to the end of its input."""
    root = scratch_path(spark, name)
    drain(sinks.start_file_sink(stream, f"{root}/out", f"{root}/checkpoint", trigger))
    return spark.read.parquet(f"{root}/out")


def stream_topic_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every weather record's key and value as text."""
    return _to_table(decode_messages(weather_stream(spark, tables_dir)), spark, "topic-strings")


def stream_topic_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every population record with its raw envelope, bytes as bytes."""
    stream = population_stream(spark, tables_dir).select(*MESSAGE.fieldNames())
    return _to_table(stream, spark, "topic-raw")


def stream_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every population record's key and value decoded as text."""
    return _to_table(decode_messages(population_stream(spark, tables_dir)), spark, "decoded")


def console_and_table(spark: SparkSession, stream: DataFrame, name: str) -> DataFrame:
    """Show a stream on the console, untruncated, and return its rows, which are kept in a table."""
    root = scratch_path(spark, name)
    drain(sinks.start_console(stream, f"{root}/checkpoint", table=f"{root}/out"))
    return sinks.read_kept(spark, f"{root}/out", stream.schema)


def population_stream_console(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Show every population record, decoded and untruncated, on the console."""
    return console_and_table(
        spark,
        decode_messages(population_stream(spark, tables_dir), keep_envelope=True),
        "population-console",
    )


def stream_console(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Show each appended batch of the population stream untruncated.

    Returns ``(batch_id, rows)``: the micro-batches shown and how many records
    each held, recorded in a table as they are shown.
    """
    root = scratch_path(spark, "console")
    stream = decode_messages(population_stream(spark, tables_dir), keep_envelope=True)
    drain(sinks.start_batches(stream, sinks.show_batches(f"{root}/shown"), f"{root}/checkpoint"))
    return I.read_batch_table(spark, f"{root}/shown", sinks.BATCH_COUNTS).select("batch_id", "rows")


def stream_microbatch(spark: SparkSession, tables_dir: str, timeout: float = 3600) -> DataFrame:
    """Run the weather stream in 3-second batches to its end and count its records.

    Raises ``TimeoutError`` if the end is not reached within ``timeout`` seconds.
    """
    root = scratch_path(spark, "microbatch")
    query = sinks.start_batches(
        weather_stream(spark, tables_dir),
        sinks.count_batches(f"{root}/counts"),
        f"{root}/checkpoint",
        EVERY_3_SECONDS,
    )
    drain(query, timeout)
    counts = I.read_batch_table(spark, f"{root}/counts", sinks.BATCH_COUNTS)
    return counts.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("records"))


def stream_parse(spark: SparkSession, tables_dir: str, quarantine: str | None = None) -> DataFrame:
    """The typed observations of the valid weather records, copies included.

    Malformed records are reported in the ``quarantine`` table, once each, with
    their topic position and text.
    """
    root = scratch_path(spark, "parse")
    quarantine = quarantine or f"{root}/quarantine"
    parsed_schema = OBSERVATION

    def run(batch: DataFrame, batch_id: int) -> None:
        parsed = I.parse_batch(batch).persist()
        try:
            valid = parsed.where("valid").select(*OBSERVATION_COLUMNS)
            I.write_batch_partition(valid, f"{root}/parsed", batch_id)
            I.write_malformed(parsed, quarantine, batch_id)
        finally:
            parsed.unpersist()

    query = sinks.start_batches(
        weather_stream(spark, tables_dir), run, f"{root}/checkpoint", AVAILABLE_NOW
    )
    drain(query)
    return sinks.read_kept(spark, f"{root}/parsed", parsed_schema)


def run_ingest(
    spark: SparkSession,
    messages: DataFrame,
    root: str,
    trigger: dict | None = None,
    score: bool = False,
) -> I.IngestPaths:
    """Ingest a message stream to the end of its input under ``root``."""
    paths = I.IngestPaths.under(root)
    drain(I.start_ingest(messages, paths, trigger or EVERY_3_SECONDS, score))
    return paths


def stream_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the weather stream into an initially empty keyed table.

    A bounded catch-up run: every batch available now, then the query ends.
    """
    root = scratch_path(spark, "upsert")
    paths = run_ingest(spark, weather_stream(spark, tables_dir), root, AVAILABLE_NOW)
    return I.store_view(I.empty_store(spark), I.read_log(spark, paths))


def current_store(spark: SparkSession, tables_dir: str, ingest_dir: str) -> DataFrame:
    """The store as it reads now: the stored rows with the writes of an ingest folder applied."""
    return store.current_rows(spark, read_store(spark, tables_dir), ingest_dir)


def compact_store_with_log(spark: SparkSession, tables_dir: str, ingest_dir: str | None = None) -> DataFrame:
    """Fold the writes of an ingest folder into a new base table, which ``current_store`` reads from then on.

    Without ``ingest_dir``, the topic's export is ingested into a new folder
    first.  Returns the new table; counting ``outcome`` (replaced, added or
    kept) reports the compaction.
    """
    if ingest_dir is None:
        ingest_dir = scratch_path(spark, "compacted-ingest")
        run_ingest(spark, weather_stream(spark, tables_dir), ingest_dir, AVAILABLE_NOW)
    return store.compact(spark, read_store(spark, tables_dir), ingest_dir).select(*OBSERVATION_COLUMNS, "outcome")


def ingest_observations(
    spark: SparkSession,
    tables_dir: str,
    ingest_dir: str | None = None,
    messages: DataFrame | None = None,
) -> DataFrame:
    """The project's streaming job: upsert the weather topic into the store.

    ``ingest_dir`` holds the upsert log, the quarantine of malformed records
    and the checkpoint; a later call with the same folder reads only newer
    messages.  Without it, the run gets a new folder.  ``messages`` is the
    stream to ingest, for instance ``read_topic_stream`` on Kafka; by default
    it is the topic's export beside the store.

    Records are parsed and validated in 3-second micro-batches, malformed
    ones are quarantined, valid ones upserted; the result is the store as it
    reads after ingest (the stored rows with the upserts applied).
    """
    stream = weather_stream(spark, tables_dir) if messages is None else messages
    ingest_dir = ingest_dir or scratch_path(spark, "ingest")
    run_ingest(spark, stream, ingest_dir)
    return current_store(spark, tables_dir, ingest_dir)


def score_ingested_observations(
    spark: SparkSession, tables_dir: str, ingest_dir: str | None = None
) -> DataFrame:
    """Score writes while ingesting them; one current score per stored row.

    A bounded catch-up run over the topic as it stands (``availableNow``).
    """
    root = ingest_dir or scratch_path(spark, "score-ingest")
    paths = run_ingest(spark, weather_stream(spark, tables_dir), root, AVAILABLE_NOW, score=True)
    return I.score_view(read_store(spark, tables_dir), I.read_log(spark, paths, score=True))


LAUNCHES = T.StructType(
    [
        T.StructField("launch", T.IntegerType()),
        T.StructField("records", T.LongType()),
        T.StructField("malformed", T.LongType()),
        T.StructField("store_keys", T.LongType()),
        T.StructField("last_batch", T.LongType()),
    ]
)


def launch_ingest(
    spark: SparkSession,
    initial: DataFrame,
    messages: DataFrame,
    ingest_dir: str,
    checkpoint: str | None = None,
    count_keys: bool = False,
) -> DataFrame:
    """Ingest what a topic holds beyond the last launch on the same folder, then end.

    ``initial`` holds the store's rows before the first launch.  Each launch
    adds a row to the folder's launch table, which is returned: records read
    (copies included), malformed ones added to the quarantine and, with
    ``count_keys``, the keys in the store, which takes a pass over it.  Batches
    of a launch that broke off are counted by the next one.
    """
    paths = I.IngestPaths.under(ingest_dir, checkpoint)
    drain(I.start_ingest(messages, paths, AVAILABLE_NOW))
    launches = I.read_batch_table(spark, f"{ingest_dir}/launches", LAUNCHES)
    last = launches.orderBy(F.desc("launch")).first()
    new = F.col(I.BATCH) > (last.last_batch if last else -1)
    read = I.read_batch_table(spark, paths.batches, I.BATCH_SCHEMA).where(new).agg(F.sum("records"), F.max(I.BATCH)).first()
    malformed = I.read_batch_table(spark, paths.quarantine, I.QUARANTINE_SCHEMA).where(new).count()
    keys = store.current_rows(spark, initial, ingest_dir).select(*OBSERVATION_KEY).distinct().count() if count_keys else None
    number, last_batch = (last.launch + 1, last.last_batch) if last else (1, -1)
    told = (number, read[0] or 0, malformed, keys, last_batch if read[1] is None else read[1])
    literal_rows(spark, [told], LAUNCHES).write.mode("append").parquet(f"{ingest_dir}/launches")
    return spark.read.schema(LAUNCHES).parquet(f"{ingest_dir}/launches")


def run_score_then_ingest(
    spark: SparkSession,
    tables_dir: str,
    ingest_dir: str | None = None,
    scores_path: str | None = None,
) -> DataFrame:
    """Score the store as it stands, write the scores, then ingest the topic.

    Returns the written scores.  A later run with the same ``ingest_dir``
    scores the rows ingested by this one, and replaces the table at
    ``scores_path``.
    """
    root = scratch_path(spark, "score-then-ingest")
    ingest_dir, scores_path = ingest_dir or f"{root}/ingest", scores_path or f"{root}/scores"
    ingested = I.read_batch_table(spark, I.IngestPaths.under(ingest_dir).batches, I.BATCH_SCHEMA)
    # Before any ingest, the store holds its rows as they are, copies included.
    stored = read_store(spark, tables_dir) if ingested.isEmpty() else current_store(spark, tables_dir, ingest_dir)
    scores = score_rows(stored)
    scores.write.mode("overwrite").parquet(scores_path)
    run_ingest(spark, weather_stream(spark, tables_dir), ingest_dir)
    return spark.read.parquet(scores_path)


def score_changes_after_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the scoring and ingest twice on one store and compare the scores.

    For each ingested key: one row per distinct row that it replaced, with
    that row's score in the first run, or one row marked ``is_new``; and the
    key's score in the second run.
    """
    root = scratch_path(spark, "score-changes")
    for _ in range(2):
        after = run_score_then_ingest(spark, tables_dir, f"{root}/ingest", f"{root}/scores")
    key = list(OBSERVATION_KEY)
    log = I.read_log(spark, I.IngestPaths.under(f"{root}/ingest"))
    stored = read_store(spark, tables_dir).distinct()
    before = stored.select(*key, S.score().alias("score_before"), F.lit(False).alias("is_new"))
    written = log.select(*key).distinct().join(after.withColumnRenamed("score", "score_after"), key)
    return written.join(before, key, "left").select(
        *key, F.coalesce("is_new", F.lit(True)).alias("is_new"), "score_before", "score_after"
    )


def update_towns_from_topic(
    spark: SparkSession, tables_dir: str, update_dir: str | None = None, messages: DataFrame | None = None
) -> DataFrame:
    """Keep the towns table up to date from the population topic.

    ``update_dir`` holds the upsert log, the quarantine of malformed records
    and the checkpoint; a later call with the same folder reads only newer
    messages.  ``messages`` is the stream to read, for instance
    ``read_topic_stream`` on Kafka; by default it is the topic's export beside
    the table.  Returns the table as it reads now: each town's latest valid
    record, and unchanged towns as they were.
    """
    paths = I.IngestPaths.under(update_dir or scratch_path(spark, "town-updates"))
    stream = population_stream(spark, tables_dir) if messages is None else messages
    drain(sinks.start_batches(stream, I.town_writer(paths), paths.checkpoint))
    log = I.read_batch_table(spark, paths.log, I.TOWN_LOG_SCHEMA)
    return resolve_upserts(read_table(spark, tables_dir, "towns"), log, ["town_id"], WRITE_ORDER, TOWN.fieldNames())


def stream_batch_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first record (lowest partition, then offset) of each non-empty batch.

    Columns: ``batch_id`` and the record's decoded key and value with its
    position and stamp.
    """
    root = scratch_path(spark, "batch-head")
    stream = decode_messages(weather_stream(spark, tables_dir), keep_envelope=True)
    query = sinks.start_batches(
        stream,
        sinks.batch_heads(f"{root}/heads", ["partition", "offset"]),
        f"{root}/checkpoint",
        EVERY_3_SECONDS,
    )
    drain(query)
    return I.read_batch_table(spark, f"{root}/heads", sinks.with_batch(stream.schema))


def stream_checkpoint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the weather stream to a file sink twice on one checkpoint.

    The second run finds no new input and adds no rows.  Returns ``(run,
    rows)``: the sink's row count after each run.
    """
    root = scratch_path(spark, "checkpointed")
    counts = []
    for run in (1, 2):
        stream = decode_messages(weather_stream(spark, tables_dir), keep_envelope=True)
        drain(sinks.start_file_sink(stream, f"{root}/out", f"{root}/checkpoint"))
        counts.append((run, spark.read.parquet(f"{root}/out").count()))
    schema = T.StructType(
        [T.StructField("run", T.IntegerType()), T.StructField("rows", T.LongType())]
    )
    return literal_rows(spark, counts, schema)
