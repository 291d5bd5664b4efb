"""Equi-joins of the observation store with its index and ids.

The join strategy is left to Spark: it broadcasts a side whose files or
measured shuffle output are small, and splits skewed partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_on_index(keys: DataFrame, values: DataFrame, index: str = "idx") -> DataFrame:
    """Inner equi-join of two tables that share a row index."""
    return keys.join(values, on=index, how="inner")


def id_text(c: str | Column) -> Column:
    """A BIGINT id as plain decimal text: no blanks and no leading zeros."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")
