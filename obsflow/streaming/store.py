"""The lasting store of an ingest folder: a base table, the writes since, and which base is current.

Readers ask for the store by its folder alone.  Compaction folds the logged
writes into a new base table and then adds one row to the folder's list of
versions.  That row appears in one step, so readers see the old base with the
whole log or the new one with the batches after it; if a compaction fails, they
never hear of it.  The new base keeps each write's order, so a record that
arrives later but is older than a compacted one still loses to it.  Old bases
and folded batches stay until someone deletes them.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsflow.operators.upsert import latest_by_key
from obsflow.schemas import OBSERVATION_COLUMNS, OBSERVATION_KEY, WRITE_ORDER
from obsflow.sources.tables import literal_rows, write_clustered
from obsflow.streaming import ingest as I

KEY = list(OBSERVATION_KEY)
ORDER = list(WRITE_ORDER)

VERSION_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("base", T.StringType()),
        T.StructField("folded_batch", T.LongType()),
    ]
)


def current_version(spark: SparkSession, ingest_dir: str) -> Row | None:
    """The store's latest version: its number, base table and last batch folded into that; None before any compaction."""
    versions = I.read_batch_table(spark, f"{ingest_dir}/versions", VERSION_SCHEMA)
    return versions.orderBy(F.desc("version")).first()


def base_and_log(spark: SparkSession, initial: DataFrame, ingest_dir: str) -> tuple[DataFrame, DataFrame]:
    """The current base table and the writes logged since.

    Base rows that came with a compacted write carry its order; rows of the
    ``initial`` table have none.
    """
    log = I.read_log(spark, I.IngestPaths.under(ingest_dir))
    version = current_version(spark, ingest_dir)
    if version is None:
        unordered = [F.lit(None).cast(log.schema[c].dataType).alias(c) for c in ORDER]
        return initial.select(*OBSERVATION_COLUMNS).distinct().select("*", *unordered), log
    base = spark.read.parquet(f"{ingest_dir}/base/{version.base}")
    return base.select(*OBSERVATION_COLUMNS, *ORDER), log.where(F.col(I.BATCH) > version.folded_batch)


def winning_writes(base: DataFrame, log: DataFrame) -> DataFrame:
    """Each key's latest logged write with its order, unless the base holds a later one."""
    latest = latest_by_key(log, KEY, ORDER, ["dr", "tg", "ug", *ORDER])
    asked = latest.select(*KEY, F.struct(*ORDER).alias("_order"))
    later = base.where("timestamp is not null").join(asked, KEY).where(F.struct(*ORDER) > F.col("_order"))
    return latest.join(later.select(*KEY), KEY, "left_anti").select(*OBSERVATION_COLUMNS, *ORDER)


def current_rows(spark: SparkSession, initial: DataFrame, ingest_dir: str) -> DataFrame:
    """The store as it reads now; ``initial`` holds its rows before the first ingest."""
    base, log = base_and_log(spark, initial, ingest_dir)
    if log.isEmpty():
        return base.select(*OBSERVATION_COLUMNS)
    writes = winning_writes(base, log)
    kept = base.join(writes.select(*KEY), KEY, "left_anti")
    return writes.select(*OBSERVATION_COLUMNS).union(kept.select(*OBSERVATION_COLUMNS))


def compact(spark: SparkSession, initial: DataFrame, ingest_dir: str) -> DataFrame:
    """Fold the logged writes into a new base table and make it the current one.

    Returns the new base.  ``outcome`` says whether a write replaced the rows
    of its key or added it, or whether a row was kept.  The ingest may go on
    meanwhile: batches that it adds stay in the log.
    """
    base, log = base_and_log(spark, initial, ingest_dir)
    version = current_version(spark, ingest_dir)
    newest = log.agg(F.max(I.BATCH)).first()[0]
    folded = newest if newest is not None else version.folded_batch if version else -1
    # Both the written and the kept rows need the winners, which are found once.
    writes = winning_writes(base, log.where(F.col(I.BATCH) <= folded)).persist(StorageLevel.MEMORY_AND_DISK)
    held = base.select(*KEY).distinct().withColumn("outcome", F.lit("replaced"))
    written = writes.join(held, KEY, "left").select(*OBSERVATION_COLUMNS, *ORDER, F.coalesce("outcome", F.lit("added")).alias("outcome"))
    kept = base.join(writes.select(*KEY), KEY, "left_anti").select(*OBSERVATION_COLUMNS, *ORDER, F.lit("kept").alias("outcome"))
    name = uuid.uuid4().hex
    try:
        write_clustered(written.union(kept), f"{ingest_dir}/base/{name}")
    finally:
        writes.unpersist()
    number = version.version + 1 if version else 1
    literal_rows(spark, [(number, name, folded)], VERSION_SCHEMA).write.mode("append").parquet(f"{ingest_dir}/versions")
    return spark.read.parquet(f"{ingest_dir}/base/{name}")
