"""Streaming ingest of weather messages into the keyed observation store.

Each micro-batch is parsed and validated once.  Valid records are appended,
with their write order, to the store's upsert log; malformed records go,
with their topic position, to a quarantine table.  A batch is not reduced to
per-key winners before it is written: the read-side resolution does that for
all batches in one aggregate, and a shuffle per batch would rarely shrink the
log, since most keys arrive once.  Both writes replace the batch's own partition
(``batch_id=N``) of their table, so a batch that is re-run after a failure or
a restart overwrites its earlier attempt instead of adding to it: together
with the query's checkpoint this gives exactly-once results.

The store itself is the base table plus the log, resolved on read (last
write per key wins, by timestamp, then partition, then offset).  Batch work
stays proportional to the batch, not to the store; compaction into a new
base table is a separate, periodic job (see ``obsflow.streaming.store``).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from obsflow.functions import scoring as S
from obsflow.functions.parsing import parse_observations, parse_towns
from obsflow.operators.upsert import latest_by_key, resolve_upserts
from obsflow.schemas import (
    MESSAGE_POSITION,
    OBSERVATION,
    OBSERVATION_COLUMNS,
    OBSERVATION_KEY,
    TOWN,
    WRITE_ORDER,
)
from obsflow.sources.tables import literal_rows, spread, write_clustered, write_table
from obsflow.streaming.runner import EVERY_3_SECONDS

KEY = list(OBSERVATION_KEY)
ORDER = list(WRITE_ORDER)
POSITION = list(MESSAGE_POSITION)
BATCH = "batch_id"

_ORDER_FIELDS = [
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
]
_BATCH_FIELD = T.StructField(BATCH, T.LongType())

# Upsert log: every valid write of each batch, with its write order.
LOG_SCHEMA = T.StructType([*OBSERVATION.fields, *_ORDER_FIELDS, _BATCH_FIELD])

TOWN_LOG_SCHEMA = T.StructType([*TOWN.fields, *_ORDER_FIELDS, _BATCH_FIELD])

# Score log: the same, with the write's score.
SCORE_LOG_SCHEMA = T.StructType(
    [*OBSERVATION.fields, T.StructField("score", T.DoubleType()), *_ORDER_FIELDS, _BATCH_FIELD]
)

# Delivered records of each batch, copies included.
BATCH_SCHEMA = T.StructType([T.StructField("records", T.LongType()), _BATCH_FIELD])

# Quarantine: malformed records with their position and decoded value.
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("value", T.StringType()),
        _BATCH_FIELD,
    ]
)


@dataclass(frozen=True)
class IngestPaths:
    """Where an ingest keeps its upsert log, quarantine, checkpoint and batch sizes."""

    log: str
    quarantine: str
    checkpoint: str
    batches: str

    @classmethod
    def under(cls, root: str, checkpoint: str | None = None) -> "IngestPaths":
        return cls(f"{root}/log", f"{root}/quarantine", checkpoint or f"{root}/checkpoint", f"{root}/batches")


def write_batch_partition(df: DataFrame, path: str, batch_id: int, within: Sequence[str] = ()) -> None:
    """Replace partition ``batch_id`` of a batch-partitioned table with ``df``, laid out by the columns ``within``."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.partitionBy(BATCH, *within)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(path)
    )


def read_batch_table(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """All partitions of a batch-partitioned table; empty if no batch wrote yet."""
    if isinstance(schema, str):
        schema = T.StructType.fromDDL(schema)
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return literal_rows(spark, [], schema)


def parse_batch(batch: DataFrame) -> DataFrame:
    """A batch of raw messages parsed, with position, write order and validity.

    The batch is spread first, so that the parse runs in parallel even if its
    rows arrive in few tasks (one large file, a topic with few partitions).
    """
    keep = ("topic", "partition", "offset", "timestamp")
    return parse_observations(spread(batch), "value", keep=keep)


def batch_writes(parsed: DataFrame) -> DataFrame:
    """The valid writes of one batch: the observation and its write order."""
    return parsed.where("valid").select(*OBSERVATION_COLUMNS, *ORDER)


def batch_malformed(parsed: DataFrame) -> DataFrame:
    """The malformed records of one batch, with position and decoded value."""
    return parsed.where(~F.col("valid")).select(*POSITION, F.col("text").alias("value"))


def write_malformed(parsed: DataFrame, path: str, batch_id: int) -> None:
    """Add the malformed records of one batch to a quarantine that holds each topic position once.

    Positions that an earlier batch set aside are left out.  Offsets rise with
    time, so only the quarantine's latest files can hold one of them, and the
    others are skipped by their statistics.
    """
    bad = batch_malformed(parsed)
    first = bad.agg(F.min("offset")).first()[0]
    if first is None:
        return
    known = read_batch_table(parsed.sparkSession, path, QUARANTINE_SCHEMA).where((F.col(BATCH) < batch_id) & (F.col("offset") >= first))
    write_batch_partition(bad.dropDuplicates(POSITION).join(known.select(*POSITION), POSITION, "left_anti"), path, batch_id)


class MalformedRecordError(ValueError):
    """A micro-batch held a malformed record and the ingest was set to fail."""


ON_ERROR_MODES = ("quarantine", "fail")


def upsert_writer(
    paths: IngestPaths,
    score: bool = False,
    on_error: str = "quarantine",
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends a batch to the log and quarantine.

    The parsed batch is persisted because both outputs read it.  With
    ``score`` the log rows also carry the score of the write.  With
    ``on_error="fail"`` a batch holding a malformed record writes nothing and
    fails the query, naming the record's position; the batch is retried from
    the checkpoint once the topic is repaired or the mode changed.
    """
    if on_error not in ON_ERROR_MODES:
        raise ValueError(f"on_error must be one of {ON_ERROR_MODES}, got {on_error!r}")

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_batch(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if on_error == "fail":
                bad = batch_malformed(parsed).limit(1).collect()
                if bad:
                    where = bad[0]
                    raise MalformedRecordError(
                        f"malformed record at {where.topic}/{where.partition}/{where.offset}"
                    )
            writes = batch_writes(parsed)
            if score:
                writes = writes.select(*OBSERVATION_COLUMNS, S.score().alias("score"), *ORDER)
            write_batch_partition(writes, paths.log, batch_id)
            write_malformed(parsed, paths.quarantine, batch_id)
            write_batch_partition(parsed.agg(F.count("*").alias("records")), paths.batches, batch_id)
        finally:
            parsed.unpersist()

    return write


def table_upserter(
    path: str | None = None, fmt: str = "parquet", options: Mapping[str, str] | None = None
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that upserts each batch into an external keyed table.

    The table belongs to any Spark data source that replaces rows by key when
    they are appended, so writing a batch again changes nothing.  Each key's
    latest valid write of the batch is sent.  Batches are applied in the order
    of arrival: a record that arrives late replaces a newer one.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        latest = latest_by_key(batch_writes(parse_batch(batch)), KEY, ORDER, ["dr", "tg", "ug"])
        write_table(latest.select(*OBSERVATION_COLUMNS), fmt, options, "append", path)

    return write


def town_writer(paths: IngestPaths) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends a batch of town records to the log and quarantine."""

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_towns(spread(batch), keep=("topic", *ORDER)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch_partition(parsed.where("valid").select(*TOWN.fieldNames(), *ORDER), paths.log, batch_id)
            write_malformed(parsed, paths.quarantine, batch_id)
        finally:
            parsed.unpersist()

    return write


def start_ingest(
    messages: DataFrame,
    paths: IngestPaths,
    trigger: dict | None = None,
    score: bool = False,
    name: str | None = None,
    on_error: str = "quarantine",
) -> StreamingQuery:
    """Start the ingest of a message stream into an upsert log and quarantine.

    ``trigger`` defaults to a micro-batch every 3 seconds.  The checkpoint
    makes a restarted query continue after the last committed batch.
    ``on_error`` chooses between quarantining malformed records and failing
    on the first one (see :func:`upsert_writer`).
    """
    batch_writer = upsert_writer(paths, score, on_error)
    writer = (
        messages.writeStream.foreachBatch(batch_writer)
        .option("checkpointLocation", paths.checkpoint)
        .trigger(**(trigger or EVERY_3_SECONDS))
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


def read_log(spark: SparkSession, paths: IngestPaths, score: bool = False) -> DataFrame:
    """Every write appended to an ingest's upsert log; one logged without a score is scored now."""
    log = read_batch_table(spark, paths.log, SCORE_LOG_SCHEMA if score else LOG_SCHEMA)
    return log.withColumn("score", F.coalesce("score", S.score())) if score else log


def store_view(base: DataFrame, log: DataFrame) -> DataFrame:
    """The keyed store: ``base`` with the upsert log applied, last write wins.

    Keys with a logged write take the latest one; other keys keep their
    distinct base rows.
    """
    return resolve_upserts(base, log, KEY, ORDER, OBSERVATION_COLUMNS)


def compact_store(base: DataFrame, log: DataFrame, path: str) -> None:
    """Write the resolved store (``base`` with ``log`` applied) as a new base table.

    The new table goes to ``path``, never over the base or the log being
    read, clustered by location then year like the store itself.  Once it
    is written, readers switch to it with an empty log (a new ingest root),
    and the old base and log can be retired.
    """
    write_clustered(store_view(base, log), path)


def score_view(base: DataFrame, score_log: DataFrame) -> DataFrame:
    """One current score per stored row of the store ``base`` + ``score_log``."""
    scored_base = base.select(*OBSERVATION_COLUMNS).distinct().select(
        *OBSERVATION_COLUMNS, S.score().alias("score")
    )
    columns = [*OBSERVATION_COLUMNS, "score"]
    resolved = resolve_upserts(scored_base, score_log, KEY, ORDER, columns)
    return resolved.select(*KEY, "score")


def quarantine_view(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Each malformed topic position once, whatever the number of deliveries."""
    bad = read_batch_table(spark, paths.quarantine, QUARANTINE_SCHEMA)
    return bad.select(*POSITION, "value").distinct()


def empty_store(spark: SparkSession) -> DataFrame:
    """A keyed store with no rows."""
    return literal_rows(spark, [], OBSERVATION)
