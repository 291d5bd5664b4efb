"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm.storage import saved


def _fingerprint(edges: DataFrame) -> tuple[int, int | None]:
    row = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
    return row[0], row[1]


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node that it can reach.

    ``links`` has the columns a and b (long).  The result has one row per node
    that is linked to another one: node, component.  Each round links every
    node's larger neighbours, then its smaller ones, to its smallest
    neighbour, until every component is a star around its smallest node.  The
    number of rounds grows with the logarithm of a component's size.  Minima
    are aggregated before the shuffle and written before they are joined back:
    that join has an exchange of its own, in which Spark splits the neighbours
    of a node that has very many.
    """
    high, low = F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    edges = saved(links.select(high, low).where("high != low").distinct(), "links")
    state = _fingerprint(edges)
    while state[0]:
        around = edges.select("high", "low").union(edges.select("low", "high")).toDF("node", "other")
        smallest = saved(around.groupBy("node").agg(F.least("node", F.min("other")).alias("least")), "smallest-neighbours")
        large = around.where("other > node").join(smallest, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        large = saved(large.distinct(), "larger-neighbours")
        below = saved(large.groupBy("high").agg(F.min("low").alias("least")), "smallest-below")
        small = large.join(below, "high").select(F.col("low").alias("high"), F.col("least").alias("low")).where("high != low")
        edges = saved(small.union(below).distinct(), "links")
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    heads = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(heads)
