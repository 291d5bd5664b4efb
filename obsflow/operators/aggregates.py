"""Counting, grouping and top-k operators.

All of them are declarative aggregates, so Spark plans a partial aggregate in
every map task and shuffles only one partial row per group and task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _ascending(c: str | Column, nulls_first: bool = True) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.asc_nulls_first() if nulls_first else col.asc_nulls_last()


def count_rows(df: DataFrame, name: str = "rows") -> DataFrame:
    """One row holding the number of rows, copies and nulls included."""
    return df.agg(F.count(F.lit(1)).alias(name))


def gather_by_key(
    df: DataFrame, key: Sequence[str], items: Sequence[str], name: str = "records"
) -> DataFrame:
    """One row per key with the sorted list of ``items`` structs of its rows.

    The list of a key is built from per-task partial lists, but the final
    list of one key is necessarily one value in one task: its size is the
    key's row count.
    """
    gathered = F.sort_array(F.collect_list(F.struct(*[F.col(c) for c in items])))
    return df.groupBy(*key).agg(gathered.alias(name))


def count_distinct(df: DataFrame, columns: Sequence[str], name: str) -> DataFrame:
    """One row holding the number of distinct combinations of ``columns``.

    Combinations with nulls count too.  The distinct step de-duplicates
    inside each map task before the shuffle.
    """
    return count_rows(df.select(*columns).distinct(), name)


def repeated(df: DataFrame, key: Sequence[str], name: str = "copies") -> DataFrame:
    """Keys that occur in more than one row, with their number of rows."""
    return (
        df.groupBy(*key)
        .agg(F.count(F.lit(1)).alias(name))
        .where(F.col(name) > 1)
    )


def counts_by(
    df: DataFrame,
    bucket: Column,
    name: str,
    limit: int | None = None,
    count_name: str = "count",
) -> DataFrame:
    """Rows per bucket value, ascending with null first, optionally the first ``limit``."""
    counted = df.groupBy(bucket.alias(name)).agg(F.count(F.lit(1)).alias(count_name))
    ordered = counted.orderBy(_ascending(name))
    return ordered.limit(limit) if limit is not None else ordered


def top_k(
    df: DataFrame,
    order_by: Sequence[str | Column],
    k: int,
    pos: str = "pos",
    nulls_first: bool = True,
) -> DataFrame:
    """The first ``k`` rows in ``order_by`` order, numbered 1 to ``k`` in ``pos``.

    Each task keeps only its own first ``k`` rows before they are merged, so
    the table is never sorted as a whole.  ``order_by`` should be unique so
    that the cut at ``k`` is deterministic.
    """
    order = [_ascending(c, nulls_first) for c in order_by]
    first = df.orderBy(*order).limit(k)
    numbered = first.withColumn(pos, F.row_number().over(Window.orderBy(*order)))
    return numbered.select(pos, *df.columns)
