"""Approximate nearest neighbours by cosine with an adaptive dimension scan.

Vectors are scaled to length one, rotated at random and filed in the lists of
their nearest centroids.  A query scans its nearest lists in blocks of columns:
after each block, the partial distance estimates the whole one, and candidates
that a hypothesis test finds farther than the nearest so far are abandoned.
The scores of those left are computed from the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.llm.storage import saved

#: Centroids are fitted to so many vectors a list; every vector is indexed.  There are about as many lists as vectors in one.
SAMPLED_PER_LIST = 32
MAX_LISTS = 4096
#: A query probes as many lists as hold this share of the nearest neighbours among sampled vectors, found by comparing all.
PROBED_NEIGHBOURS = 0.94
TRIAL_QUERIES = 512
COLUMNS_PER_STEP = 16
#: How far beyond the threshold an estimate must lie, in units of 1 / sqrt(dimensions seen).
CONFIDENCE = 2.1
#: More than 32-bit components can change the squared distance of two unit vectors.
ROUNDING = 1e-5
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 1024
SEED = 7


def usable_vectors(vectors: DataFrame, dimensions: int | None = None) -> DataFrame:
    """vec_id and embedding of the rows that can be searched.

    Null and zero vectors, those with a null or non-finite component, and those
    without the given number of dimensions (by default, that of most) take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    usable = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    )
    if dimensions is None:
        common = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
        dimensions = common.n if common else 0
    return usable.where(F.size("embedding") == dimensions)


def _unit(matrix: np.ndarray) -> np.ndarray:
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def fit_centroids(sample: np.ndarray, lists: int, rounds: int = 10) -> np.ndarray:
    """Spherical k-means over unit vectors."""
    random = np.random.default_rng(SEED)
    centroids = sample[random.choice(len(sample), lists, replace=False)]
    for _ in range(rounds):
        nearest = (sample @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(length > 1e-12, sums / np.maximum(length, 1e-12), centroids)
    return centroids


def lists_to_probe(sample: np.ndarray, centroids: np.ndarray, k: int) -> int:
    """How many of its nearest lists a query must probe to meet most of its ``k`` nearest neighbours.

    Clustered vectors need few lists, evenly spread ones about half of them.
    """
    asked = sample[:TRIAL_QUERIES]
    scores = asked @ sample.T
    np.fill_diagonal(scores, -np.inf)
    k = min(k, len(sample) - 1)
    if k < 1:
        return 1
    nearest = np.argpartition(-scores, k - 1, axis=1)[:, :k]
    home = (sample @ centroids.T).argmax(axis=1)
    places = (-(asked @ centroids.T)).argsort(axis=1).argsort(axis=1)
    needed = np.take_along_axis(places, home[nearest], axis=1)
    return int(np.quantile(needed, PROBED_NEIGHBOURS, method="higher")) + 1


def scan(query: np.ndarray, columns: np.ndarray, k: int) -> np.ndarray:
    """Rows of a list that may be among the ``k`` nearest to a query, ``k`` at least if it has as many.

    ``columns`` holds one row per dimension.  A few candidates measured in full
    give the threshold; the nearest of them are never abandoned.
    """
    dimensions, n = columns.shape
    if n <= k:
        return np.arange(n)
    first = columns[:, : 8 * k] - query[:, None]
    whole = (first * first).sum(axis=0)
    sure = np.argsort(whole)[:k]
    threshold = whole[sure[-1]] + ROUNDING
    left, partial = np.arange(n), np.zeros(n)
    for start in range(0, dimensions, COLUMNS_PER_STEP):
        end = min(start + COLUMNS_PER_STEP, dimensions)
        step = (columns[start:end] if len(left) == n else columns[start:end, left]) - query[start:end, None]
        partial = partial + (step * step).sum(axis=0)
        slack = (1 + CONFIDENCE / np.sqrt(end)) ** 2 if end < dimensions else 1
        near = partial * (dimensions / end) <= threshold * slack
        left, partial = left[near], partial[near]
    return np.union1d(left, sure)


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _lists(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel()))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest vectors found for each query, by cosine.

    Both tables have vec_id and embedding.  Result: query_id, rank (from 1),
    vec_id, score; ties go to the smaller vec_id, and a query is never its own
    neighbour.  Where there are fewer candidates, all are returned.  Repeated rows
    count as one query, but as several candidates.  Large lists
    and large groups of queries are cut into blocks of bounded size, so many
    copies of one vector spread over many tasks.
    """
    base = saved(usable_vectors(vectors), "vectors")
    total = base.count()
    n_lists = int(min(MAX_LISTS, max(1, total**0.5)))
    sample_rows = base.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLED_PER_LIST * n_lists).toPandas()
    schema = "query_id long, rank int, vec_id long, score double"
    if not total:
        return vectors.sparkSession.createDataFrame([], schema)
    sample = _unit(np.stack(sample_rows["embedding"].to_numpy()))
    centroids = fit_centroids(sample, n_lists)
    probed_lists = lists_to_probe(sample, centroids, k)
    dimensions = sample.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(SEED).normal(size=(dimensions, dimensions)))[0]

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                unit = _unit(_matrix(batch.column("embedding")))
                nearest = (unit @ centroids.T).argmax(axis=1).astype(np.int32)
                rotated = _lists((unit @ rotation).astype(np.float32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("embedding"), rotated, pa.array(nearest)],
                    ["vec_id", "embedding", "rotated", "list"],
                )

    filed = saved(base.mapInArrow(file, "vec_id long, embedding array<double>, rotated array<float>, list int"), "filed-vectors")
    sizes = np.zeros(n_lists, np.int64)
    for row in filed.groupBy("list").count().collect():  # at most MAX_LISTS rows
        sizes[row["list"]] = row["count"]
    blocks = np.maximum(1, -(-sizes // BLOCK_VECTORS))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                unit = _unit(_matrix(batch.column("embedding")))
                order = (-(unit @ centroids.T)).argsort(axis=1)
                enough = (np.cumsum(sizes[order], axis=1) <= k).sum(axis=1) + 1
                probes = np.maximum(enough, probed_lists)
                rows = np.repeat(np.arange(len(unit)), np.minimum(probes, n_lists))
                lists = np.concatenate([order[i, :n] for i, n in enumerate(probes)]).astype(np.int32)
                taken = batch.take(pa.array(rows))
                rotated = _lists((unit @ rotation).astype(np.float32)[rows])
                yield pa.RecordBatch.from_arrays(
                    [taken.column("vec_id"), taken.column("embedding"), rotated, pa.array(lists)],
                    ["query_id", "embedding", "rotated", "list"],
                )

    asked = usable_vectors(queries, dimensions).distinct()
    probed = saved(asked.mapInArrow(probe, "query_id long, embedding array<double>, rotated array<float>, list int"), "probes")
    asking = np.ones(n_lists, np.int64)
    for row in probed.groupBy("list").count().collect():  # at most MAX_LISTS rows
        asking[row["list"]] = -(-row["count"] // BLOCK_QUERIES)

    def numbers(counts: np.ndarray) -> Column:
        return F.expr(f"element_at(array({', '.join(map(str, counts))}), list + 1)")

    def every(counts: np.ndarray) -> Column:
        return F.explode(F.sequence(F.lit(0), numbers(counts) - 1))

    def own(id_column: str, counts: np.ndarray) -> Column:
        return F.pmod(F.xxhash64(id_column), numbers(counts)).cast("int")

    vector_blocks = filed.withColumn("block", own("vec_id", blocks)).withColumn("part", every(asking))
    query_blocks = probed.withColumn("part", own("query_id", asking)).withColumn("block", every(blocks))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if left.num_rows and right.num_rows:
            ids, originals = left["vec_id"].to_numpy(), _matrix(left["embedding"])
            columns = np.ascontiguousarray(_matrix(left["rotated"]).T)
            lengths = np.sqrt((originals * originals).sum(axis=1))
            rows = zip(right["query_id"].to_pylist(), _matrix(right["embedding"]), _matrix(right["rotated"]), strict=True)
            for query_id, original, rotated in rows:
                near = scan(rotated, columns, k + 1)  # one more, since the query itself may lie there
                near = near[ids[near] != query_id]
                length = np.sqrt((original * original).sum())
                scores = (originals[near] * original).sum(axis=1) / (lengths[near] * length)
                best = np.lexsort((ids[near], -scores))[:k]
                found.append((np.full(len(best), query_id), ids[near][best], scores[best]))
        columns_found = [np.concatenate(c) for c in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * 2 + [np.zeros(0)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, columns_found), strict=True)))

    keys = ["list", "block", "part"]
    found = vector_blocks.groupBy(*keys).cogroup(query_blocks.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
