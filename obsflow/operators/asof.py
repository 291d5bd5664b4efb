"""The last known value before each row, for keys of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def last_known(
    rows: DataFrame, key: Sequence[str], period: Column, order_by: Sequence[str], values: Sequence[str]
) -> DataFrame:
    """``rows`` with ``last_<value>``: each value's last non-null entry in an earlier row of the same key.

    ``period`` must never fall as ``order_by`` rises, for instance the year of
    a date.  Rows only meet within one period of a key; what earlier periods
    leave behind is worked out from one row per period.  So a key holding a
    large share of all rows is spread over many tasks.  ``order_by`` should be
    unique within a key; rows that tie see each other in any order.
    """
    key = list(key)
    rows = rows.withColumn("_period", period)
    at = F.struct(*order_by)
    ends = rows.groupBy(*key, "_period").agg(*[F.max_by(v, F.when(F.col(v).isNotNull(), at)).alias(v) for v in values])
    before = Window.partitionBy(*key).orderBy("_period").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(*key, "_period", *[F.last(v, True).over(before).alias(f"_carried_{v}") for v in values])
    within = Window.partitionBy(*key, "_period").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    seen = rows.withColumns({f"last_{v}": F.last(v, True).over(within) for v in values})
    joined = seen.join(carried, [*key, "_period"], "left")
    filled = {f"last_{v}": F.coalesce(f"last_{v}", f"_carried_{v}") for v in values}
    return joined.withColumns(filled).drop("_period", *[f"_carried_{v}" for v in values])
