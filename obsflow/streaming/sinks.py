"""Streaming sinks built on ``foreachBatch`` and the file sink.

Every ``foreachBatch`` sink here writes its output into partition
``batch_id=N`` of a table with dynamic partition overwrite, so a re-run batch
replaces its earlier attempt (exactly-once together with the checkpoint).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from obsflow.streaming.ingest import BATCH, read_batch_table, write_batch_partition
from obsflow.streaming.runner import AVAILABLE_NOW

BatchFunction = Callable[[DataFrame, int], None]

# The driver prints a batch in pieces of about so many characters.
PRINTED_CHARS = 1 << 20


def with_batch(schema: T.StructType) -> T.StructType:
    """``schema`` plus the ``batch_id`` partition column."""
    return T.StructType([*schema.fields, T.StructField(BATCH, T.LongType())])


def start_batches(
    stream: DataFrame,
    function: BatchFunction,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start ``function(batch, batch_id)`` on every micro-batch of ``stream``."""
    return (
        stream.writeStream.foreachBatch(function)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def start_file_sink(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Append a stream to files; the sink's own log keeps it exactly-once."""
    return (
        stream.writeStream.format(fmt)
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(**(trigger or AVAILABLE_NOW))
        .start()
    )


def start_console(
    stream: DataFrame,
    checkpoint: str,
    trigger: dict | None = None,
    table: str | None = None,
) -> StreamingQuery:
    """Show each appended batch on standard output, all its rows and whole cells.

    With ``table``, the rows are also kept there, so that a source that is slow
    to read, such as a folder of many small files, is read once for both.
    """

    def show(batch: DataFrame, batch_id: int) -> None:
        if table is None:
            return print_rows(batch, f"Batch: {batch_id}")
        kept = batch.persist()
        try:
            print_rows(kept, f"Batch: {batch_id}")
            write_batch_partition(kept, table, batch_id)
        finally:
            kept.unpersist()

    return start_batches(stream, show, checkpoint, trigger)


def print_rows(rows: DataFrame, title: str) -> None:
    """Print a table of any size, whole cells, in its order; an empty one prints nothing.

    The executors hold the rows, cut into small partitions; the driver fetches
    and prints these one after the other.
    """
    cells = [F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("NULL")) for c in rows.columns]
    lines = rows.select(F.concat_ws(" | ", *cells).alias("line"), F.monotonically_increasing_id().alias("place")).persist()
    try:
        chars = lines.agg(F.sum(F.length("line") + 1)).first()[0]
        if chars is None:
            return
        print(f"{title}\n{' | '.join(rows.columns)}")
        pieces = lines.repartitionByRange(1 + chars // PRINTED_CHARS, "place").sortWithinPartitions("place")
        for row in pieces.select("line").toLocalIterator():
            print(row.line)
    finally:
        lines.unpersist()


def count_batches(path: str) -> BatchFunction:
    """A batch function recording how many rows each batch processed."""

    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch.agg(F.count(F.lit(1)).alias("rows")), path, batch_id)

    return run


def show_batches(path: str) -> BatchFunction:
    """A batch function that shows each non-empty batch untruncated and records its row count."""
    count = count_batches(path)

    def run(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        try:
            if not kept.isEmpty():
                print_rows(kept, f"Batch: {batch_id}")
                count(kept, batch_id)
        finally:
            kept.unpersist()

    return run


BATCH_COUNTS = with_batch(T.StructType([T.StructField("rows", T.LongType())]))


def batch_heads(path: str, order_by: Sequence[str], rows: int = 1) -> BatchFunction:
    """A batch function keeping the first ``rows`` records of each non-empty batch.

    An empty batch gives no sample and no error.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        head = batch.orderBy(*order_by).limit(rows)
        write_batch_partition(head, path, batch_id)

    return run


def read_kept(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows kept by a batch sink, without the batch column."""
    return read_batch_table(spark, path, with_batch(schema)).drop(BATCH)
