"""Last-write-wins upserts expressed as aggregations and joins.

A keyed store keeps one row per key: the latest write.  Instead of a storage
layer that updates rows in place, writes are appended to a log and resolved
on read: per key, the write with the greatest order value wins.  The maximum
is an ordinary aggregate with a partial (map-side) step, so a key that
receives a large share of the writes is reduced inside every map task before
the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.schemas import OBSERVATION_COLUMNS, OBSERVATION_KEY, WRITE_ORDER

_WINNER = "_winner"


def latest_by_key(
    df: DataFrame,
    key: Sequence[str] = OBSERVATION_KEY,
    order_by: Sequence[str] = WRITE_ORDER,
    values: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the values of the row with the greatest ``order_by``.

    ``order_by`` must be unique within a key, or tie only between identical
    rows; otherwise the winner among the tied rows is the one with the
    greatest values.  The maximum is taken over one struct of the ordering
    columns followed by the values, compared lexicographically, which is
    cheaper to aggregate than ``max_by`` with a separate ordering struct.
    ``values`` defaults to every column that is not part of the key.
    """
    key = list(key)
    order = list(order_by)
    if values is None:
        values = [c for c in df.columns if c not in key]
    tagged = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    tagged += [F.col(c).alias(f"_v{i}") for i, c in enumerate(values)]
    winner = F.max(F.struct(*tagged)).alias(_WINNER)
    return df.groupBy(*key).agg(winner).select(
        *key, *[F.col(f"{_WINNER}._v{i}").alias(c) for i, c in enumerate(values)]
    )


def resolve_upserts(
    base: DataFrame,
    writes: DataFrame,
    key: Sequence[str] = OBSERVATION_KEY,
    order_by: Sequence[str] = WRITE_ORDER,
    columns: Sequence[str] = OBSERVATION_COLUMNS,
) -> DataFrame:
    """The store after applying ``writes`` to ``base``, last write wins.

    A key with at least one write gets the winning write's ``columns`` and
    loses its base rows; a key without writes keeps its distinct base rows
    (several if the base disagrees with itself).  ``writes`` must carry
    ``columns`` and ``order_by``.

    The base is de-duplicated before it meets the winners' keys, as a
    partial aggregate, so even many copies of one stored row never reach one
    task together.  How the winners' keys meet the base is left to Spark.
    """
    key = list(key)
    values = [c for c in columns if c not in key]
    extra = [c for c in order_by if c not in columns]
    written = writes.select(*columns, *extra)
    winners = latest_by_key(written, key, order_by, values)
    kept = base.select(*columns).distinct().join(winners.select(*key), on=key, how="left_anti")
    return winners.select(*columns).unionByName(kept)
