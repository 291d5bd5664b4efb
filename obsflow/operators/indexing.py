"""A gap-free row index over a whole table, computed in parallel.

Numbering rows with ``row_number()`` over an unpartitioned window moves the
whole table into one task.  Here the table is range-partitioned on the
ordering columns and sorted within each partition; each partition is counted,
the counts give every partition its starting offset (one row per partition,
so that table is small by construction), and a row's index is its partition's
offset plus its position inside the partition.  The sampled range bounds
split even a heavily repeated leading key over many partitions, as long as
the later ordering columns vary.

The numbered partitions are checkpointed to the session's reliable checkpoint
folder before they are counted, so a lost executor cannot renumber rows
between the counting pass and the numbering pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.workspace import ensure_checkpoint_dir

# monotonically_increasing_id() keeps the partition id above this bit and the
# record's position inside its partition below it.
_POSITION_BITS = 33


def _ascending(c: str | Column, nulls_first: bool) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.asc_nulls_first() if nulls_first else col.asc_nulls_last()


def with_row_index(
    df: DataFrame,
    order_by: Sequence[str],
    name: str = "idx",
    nulls_first: bool = True,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = the 0-based position of each row in ``order_by`` order.

    The index runs from 0 to n-1 without gaps or repeats, whatever the
    partitioning.  Rows that tie on every ordering column get consecutive
    indexes in an arbitrary order, so ``order_by`` should be unique unless
    tied rows are interchangeable.  Strings compare by code point.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    order = [_ascending(c, nulls_first) for c in order_by]
    # Rows that tie on every ordering column (copies) are told apart by their
    # position in the input, so that the range bounds can split even a very
    # large group of copies over several partitions.
    tagged = df.withColumn("_tie", F.monotonically_increasing_id())
    full_order = [*order, F.col("_tie").asc()]
    ranged = (
        tagged.repartitionByRange(num_partitions, *full_order)
        if num_partitions
        else tagged.repartitionByRange(*full_order)
    )
    numbered = (
        ranged.sortWithinPartitions(*full_order)
        .drop("_tie")
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")
    )
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), _POSITION_BITS)
    # offsets has one row per partition of this very plan, a bounded size.
    return (
        numbered.join(F.broadcast(offsets), on="_part", how="inner")
        .withColumn(name, (F.col("_start") + position).cast("long"))
        .drop("_part", "_mono", "_start")
    )


def lookup_by_index(
    indexed: DataFrame, low: int, high: int | None = None, name: str = "idx"
) -> DataFrame:
    """Rows whose index lies in ``[low, high]`` (``high=None`` for no upper end).

    One set-based filter replaces a loop of single-row lookups.
    """
    cond = F.col(name) >= F.lit(low)
    if high is not None:
        cond = cond & (F.col(name) <= F.lit(high))
    return indexed.where(cond)
