"""Reading the corpus tables and writing intermediate ones to shared storage."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm.tokens import release_memory
from obsflow.workspace import scratch_path

#: Of texts that a Python process works on at once.
SMALL_BATCH_BYTES = 4 << 20


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the session's shared folder and read it back.

    This cuts the lineage: a lost executor never makes earlier steps run
    again, and later joins know the table's real size.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def texts(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """doc_id, the columns to keep, and the whole text as bytes in ``_text``, a null text as an empty one."""
    return documents.select("doc_id", *keep, F.coalesce("text", F.lit("")).cast("binary").alias("_text"))


def fields(documents: DataFrame, keep: Sequence[str] = ()) -> str:
    """The schema text of doc_id and the columns to keep."""
    return ", ".join(f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in ("doc_id", *keep))


def small_batches(batches: Iterator[pa.RecordBatch], size: int = SMALL_BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of a task in batches of about ``size`` bytes, for functions that judge each row by itself.

    Memory that other operators' tasks still hold in this process is released first.
    """
    release_memory()
    for batch in batches:
        rows = max(1, batch.num_rows * size // max(batch.nbytes, size))
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
