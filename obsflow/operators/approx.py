"""Approximate aggregates: distinct counts, quantiles and frequent values.

Each is a mergeable sketch or a partial aggregate, so every map task reduces
its share before anything is shuffled and the result size does not depend on
the input size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, column: str, name: str, rsd: float = 0.01) -> DataFrame:
    """One row: the HyperLogLog++ estimate of distinct values of ``column``.

    ``rsd`` is the relative standard deviation of the estimate.
    """
    return df.agg(F.approx_count_distinct(F.col(column), rsd).cast("long").alias(name))


def approx_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    accuracy: int = 10000,
    name: str | None = None,
) -> DataFrame:
    """One row per probability ``q`` with an approximate ``q``-quantile of ``column``.

    Nulls are ignored.  The rank error is at most ``1 / accuracy`` of the
    non-null count.
    """
    name = name or column
    probs = [float(p) for p in probabilities]
    sketch = df.agg(
        F.percentile_approx(F.col(column), F.array(*[F.lit(p) for p in probs]), accuracy).alias("_v")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("q"), F.col("_v").alias("v"))
    return sketch.select(F.explode(pairs).alias("_p")).select(
        F.col("_p.q").alias("q"), F.col("_p.v").alias(name)
    )


def frequent_values(
    df: DataFrame, column: str, share: float, name: str = "records"
) -> DataFrame:
    """Values of ``column`` found in at least ``share`` of the rows, with their counts.

    Counts are exact: a partial count per value and task is shuffled, one row
    per distinct value.  The total is summed from those counts in a scalar
    subquery that reuses the same shuffle, so the input is read once.
    """
    counted = df.groupBy(column).agg(F.count(F.lit(1)).alias(name))
    total = counted.agg(F.sum(name)).scalar()
    return counted.where(F.col(name) >= F.lit(share) * total)
