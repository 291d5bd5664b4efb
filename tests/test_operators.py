"""Operators on small hand-made tables: indexing, upserts, top-k, joins, fits."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from obsflow.operators.aggregates import count_distinct, counts_by, gather_by_key, repeated, top_k
from obsflow.operators.approx import approx_distinct, approx_quantiles, frequent_values
from obsflow.operators.indexing import lookup_by_index, with_row_index
from obsflow.operators.regression import UndeterminedFit, grouped_line_forecast, least_squares, line_fit
from obsflow.operators.upsert import latest_by_key, resolve_upserts
from obsflow.schemas import OBSERVATION

ROWS = [
    ("1", 2020, 1, 1, 1.0, 2.0, 3.0),
    ("1", 2020, 1, 1, 1.0, 2.0, 3.0),
    ("1", 2020, 1, 2, None, 2.0, 3.0),
    ("", 2019, 12, 31, 0.0, -5.0, 1.0),
    ("10", 2020, 2, 30, 4.0, 4.0, 4.0),
    ("2", 2020, 1, 400, -1.0, 0.0, 0.0),
    ("É", 2021, 5, 5, 1.0, 1.0, None),
]


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_row_index_is_gap_free_in_order(spark, partitions):
    random.seed(partitions)
    rows = ROWS * 5 + [(str(random.randint(0, 50)), 2020, 1, random.randint(1, 40), None, 1.0, 2.0)
                       for _ in range(200)]
    df = spark.createDataFrame(rows, OBSERVATION).repartition(partitions)
    order = list(OBSERVATION.fieldNames())
    indexed = with_row_index(df, order, num_partitions=partitions).orderBy("idx").collect()
    assert [r.idx for r in indexed] == list(range(len(rows)))

    def key(row):
        return tuple((v is not None, v) for v in row)

    assert [key(tuple(r)[:7]) for r in indexed] == sorted(key(r) for r in rows)
    assert lookup_by_index(df.sparkSession.createDataFrame(
        [(r.idx,) for r in indexed], "idx long"), 1).count() == len(rows) - 1


def test_row_index_spreads_a_hot_leading_key(spark):
    rows = [("1", 2000 + i // 365, 1, i, 1.0, 1.0, 1.0) for i in range(3000)]
    rows += [(str(k), 2020, 1, 1, 1.0, 1.0, 1.0) for k in range(100)]
    df = spark.createDataFrame(rows, OBSERVATION)
    indexed = with_row_index(df, list(OBSERVATION.fieldNames()), num_partitions=8)
    per_task = indexed.groupBy(F.spark_partition_id().alias("p")).count().collect()
    assert max(r["count"] for r in per_task) < 0.6 * len(rows)
    assert indexed.agg(F.max("idx")).first()[0] == len(rows) - 1


def _writes(spark, rows):
    return spark.createDataFrame(
        rows, "loc string, yyyy int, mm int, dd int, dr double, tg double, ug double, "
              "timestamp long, partition int, offset long")


def test_latest_by_key_picks_the_greatest_order(spark):
    writes = _writes(spark, [
        ("7", 2021, 3, 14, 1.0, 1.0, 1.0, 10, 0, 5),
        ("7", 2021, 3, 14, 2.0, 2.0, 2.0, 10, 1, 1),   # same stamp, higher partition wins
        ("7", 2021, 3, 14, 3.0, 3.0, 3.0, 9, 5, 99),   # corrected earlier stamp loses
        ("8", 2021, 3, 14, 4.0, 4.0, 4.0, 1, 0, 1),
        ("8", 2021, 3, 14, 4.0, 4.0, 4.0, 1, 0, 1),    # redelivered copy
    ])
    got = {r.loc: r.dr for r in latest_by_key(writes, values=["dr", "tg", "ug"]).collect()}
    assert got == {"7": 2.0, "8": 4.0}


def test_upsert_is_idempotent_and_independent_of_batches(spark):
    random.seed(7)
    rows = [(str(random.randint(0, 5)), 2020, 1, random.randint(1, 3), float(i), 0.0, 0.0,
             random.randint(0, 20), random.randint(0, 2), i) for i in range(300)]
    writes = _writes(spark, rows)
    base = spark.createDataFrame(
        [("0", 2020, 1, 1, -1.0, -1.0, -1.0), ("9", 2020, 1, 1, 1.0, 1.0, 1.0),
         ("9", 2020, 1, 1, 1.0, 1.0, 1.0), ("9", 2020, 1, 1, 2.0, 1.0, 1.0)], OBSERVATION)
    once = sorted(tuple(r) for r in resolve_upserts(base, writes).collect())
    twice = sorted(tuple(r) for r in resolve_upserts(base, writes.unionByName(writes)).collect())
    assert once == twice
    # Apply in three batches: each batch is reduced first, then all are resolved.
    batches = [writes.where(F.col("offset") % 3 == b) for b in range(3)]
    reduced = [latest_by_key(b, values=["dr", "tg", "ug", "timestamp", "partition", "offset"])
               for b in batches]
    log = reduced[0].unionByName(reduced[1]).unionByName(reduced[2])
    assert sorted(tuple(r) for r in resolve_upserts(base, log).collect()) == once
    # Key 9 had no write: its two distinct stored rows stay; key 0 was overwritten.
    assert sum(1 for r in once if r[0] == "9") == 2
    assert all(r[4] != -1.0 for r in once if r[0] == "0" and r[3] == 1)


def test_top_k_breaks_ties_and_numbers_rows(spark):
    df = spark.createDataFrame([(3, "b"), (1, "b"), (2, "a"), (4, None)], "id long, name string")
    got = [tuple(r) for r in top_k(df, ["name", "id"], 3).orderBy("pos").collect()]
    assert got == [(1, 4, None), (2, 2, "a"), (3, 1, "b")]


def test_counts_by_limits_groups_in_order(spark):
    df = spark.createDataFrame([(c,) for c in "abcabcA"] + [(None,)], "name string")
    got = [tuple(r) for r in counts_by(df, F.col("name"), "n", limit=3).collect()]
    assert got == [(None, 1), ("A", 1), ("a", 2)]


def test_gather_count_distinct_and_repeats(spark):
    df = spark.createDataFrame([("k", 2, 5), ("k", 1, 9), ("k", 1, 9), ("j", 0, 1)],
                               "key string, partition int, offset long")
    gathered = {r.key: [tuple(x) for x in r.records]
                for r in gather_by_key(df, ["key"], ["partition", "offset"]).collect()}
    assert gathered == {"k": [(1, 9), (1, 9), (2, 5)], "j": [(0, 1)]}
    assert count_distinct(df, ["key"], "keys").first().keys == 2
    assert [tuple(r) for r in repeated(df, ["key", "partition", "offset"]).collect()] == [("k", 1, 9, 2)]


def test_regression_fits(spark):
    rows = [(f"f{g}", y, 100 * g + 3 * (y - 2000) + (1 if y % 2 else -1))
            for g in range(3) for y in range(2000, 2010)]
    rows += [("single", 2001, 5), ("single", 2001, 7)]
    df = spark.createDataFrame(rows, "file string, Year int, Consumption int")
    fit = line_fit(df, "Consumption", "Year").first()
    assert fit.n == len(rows)
    forecast = {r.file: (r.year, r.forecast)
                for r in grouped_line_forecast(df, ["file"], "Consumption", "Year").collect()}
    assert set(forecast) == {"f0", "f1", "f2"}
    assert forecast["f1"][0] == 2010
    assert forecast["f1"][1] == pytest.approx(100 + 3 * 10, abs=1.5)
    xs = spark.createDataFrame([(float(a), float(b), float(c)) for a in range(5) for b in range(4)
                                for c in (1, 7)], "a double, b double, c double")
    target = xs.withColumn("y", 0.5 + 2 * F.col("a") - 3 * F.col("b") + 0.25 * F.col("c"))
    coef = {r.term: r.coef for r in least_squares(target, "y", ["a", "b", "c"]).collect()}
    assert coef == pytest.approx({"intercept": 0.5, "a": 2.0, "b": -3.0, "c": 0.25})


def test_approximations_are_close(spark):
    df = spark.range(20000).select((F.col("id") % 5000).cast("string").alias("v"),
                                   (F.col("id") / 7).alias("x"))
    est = approx_distinct(df, "v", "n").first().n
    assert abs(est - 5000) <= 0.05 * 5000
    hot = spark.createDataFrame([("h",)] * 50 + [(str(i),) for i in range(950)], "v string")
    assert [tuple(r) for r in frequent_values(hot, "v", 0.01).collect()] == [("h", 50)]
    q = {r.q: r.x for r in approx_quantiles(df, "x", [0.5]).collect()}
    assert abs(q[0.5] - 20000 / 7 / 2) <= 0.01 * 20000 / 7


def test_clustered_write_keeps_locations_together(spark, tmp_path):
    from obsflow.sources.tables import write_clustered

    rows = [("1", 2000 + i % 9, 1 + i % 12, 1 + i % 28, 1.0, 1.0, 1.0) for i in range(2000)]
    rows += [(str(k), 2020 - k % 5, 1, 1, 1.0, 1.0, 1.0) for k in range(2, 300)]
    path = str(tmp_path / "clustered")
    write_clustered(spark.createDataFrame(rows, OBSERVATION).repartition(5), path)
    back = spark.read.parquet(path)
    assert sorted(map(tuple, back.collect())) == sorted(rows)
    files = back.select(F.input_file_name().alias("f"), "loc", "yyyy", "mm", "dd").collect()
    by_file: dict[str, list] = {}
    for r in files:
        by_file.setdefault(r.f, []).append((r.loc, r.yyyy, r.mm, r.dd))
    spans = []
    for keys in by_file.values():
        assert keys == sorted(keys)
        spans.append((keys[0][0], keys[-1][0]))
    spans.sort()
    for (_, last), (first, _) in zip(spans, spans[1:]):
        assert last <= first
    assert not any("loc=" in f for f in by_file)


def test_literal_sources(spark):
    from obsflow.sources.tables import literal_rows, source_literal, source_range

    numbers = source_literal(spark, [(n,) for n in range(1, 6)], "number int")
    assert [r.n for r in numbers.select((F.col("number") + 1).alias("n")).collect()] == [2, 3, 4, 5, 6]
    people = source_literal(spark, [(11, "Runa Veld", 7.25), (12, "Tomas Iki", None)], "id int, name string, grade double")
    assert [r.grade for r in people.select("grade").collect()] == [7.25, None]
    assert [r.id for r in source_range(spark, 3).collect()] == [1, 2, 3]
    assert source_range(spark, 0).count() == 0
    schema = OBSERVATION
    assert literal_rows(spark, [], schema).schema.fieldNames() == schema.fieldNames()
    assert literal_rows(spark, [("1", 2020, 1, 1, None, 2.0, 3.0)], schema).first().dr is None


def test_copies_are_spread_over_tasks(spark, tmp_path):
    from obsflow.sources.tables import spread, write_clustered

    copies = [("1", 2020, 1, 1, 1.0, 1.0, 1.0)] * 3000
    others = [(str(k), 2020, 1, 1, 1.0, 1.0, 1.0) for k in range(2, 102)]
    df = spark.createDataFrame(copies + others, OBSERVATION).coalesce(1)

    indexed = with_row_index(df, list(OBSERVATION.fieldNames()), num_partitions=8)
    sizes = [r["count"] for r in indexed.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 0.5 * 3100
    assert sorted(r.idx for r in indexed.collect()) == list(range(3100))

    spread_sizes = [r["count"] for r in spread(df, min_partitions=8)
                    .groupBy(F.spark_partition_id()).count().collect()]
    assert len(spread_sizes) == 8 and max(spread_sizes) < 0.2 * 3100

    path = str(tmp_path / "copies")
    write_clustered(df, path, num_partitions=8)
    files = spark.read.parquet(path).groupBy(F.input_file_name()).count().collect()
    assert len(files) > 1 and max(r["count"] for r in files) < 3000


def test_one_row_group_is_spread_however_many_parts_its_file_has(spark, one_row_group):
    from obsflow.sources.tables import spread

    df = spark.read.parquet(one_row_group)
    assert df.rdd.getNumPartitions() >= 4
    sizes = [r["count"] for r in spread(df, min_partitions=4).groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 4 and max(sizes) < 0.4 * 3000


def test_clustered_rows_are_computed_once(spark, tmp_path):
    from obsflow.sources.tables import write_clustered

    computed = spark.sparkContext.accumulator(0)

    def count(year):
        computed.add(1)
        return year

    rows = spark.range(500).selectExpr("string(id % 9) AS loc", "int(id % 7) AS year", "1 AS mm", "1 AS dd")
    write_clustered(rows.select("loc", F.udf(count, "int")("year").alias("yyyy"), "mm", "dd"), str(tmp_path / "clustered"))
    assert computed.value == 500


def test_resolve_replaces_written_keys_and_copies(spark):
    base = spark.createDataFrame([("1", 2020, 1, 1, 1.0, 1.0, 1.0)] * 3 + [("2", 2020, 1, 1, 2.0, 2.0, 2.0)],
                                 OBSERVATION)
    writes = _writes(spark, [("2", 2020, 1, 1, 9.0, 9.0, 9.0, 5, 0, 1)])
    small = resolve_upserts(base, writes)
    assert sorted(map(tuple, small.collect())) == [("1", 2020, 1, 1, 1.0, 1.0, 1.0),
                                                   ("2", 2020, 1, 1, 9.0, 9.0, 9.0)]


def test_a_fit_names_the_predictor_that_never_changes(spark):
    rows = [(float(i), float(i * i % 7), 3.0, 2.0 * i) for i in range(9)]
    df = spark.createDataFrame(rows, "y double, a double, b double, c double")
    with pytest.raises(UndeterminedFit, match="always the same value: b$"):
        least_squares(df, "y", ["a", "b"])
    with pytest.raises(UndeterminedFit, match="follows from the others"):
        least_squares(df.withColumn("d", df.c + df.a), "y", ["a", "c", "d"])
