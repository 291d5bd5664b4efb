"""Jobs whose answers are estimates, checked against exact answers."""

from __future__ import annotations

import os

import pytest

from oracle import duckdb_result
from obsflow.plans import messages, store
from obsflow.plans.messages import PARSED_MESSAGES_SQL
from obsflow.plans.scoring import SCORE_OBSERVATIONS_SQL


@pytest.fixture(params=["sf0.001", "sf0.01", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_distinct_locations_within_five_percent(spark, tables):
    est = messages.approx_distinct_locations(spark, tables).first().locations
    _, rows = duckdb_result(tables, f"SELECT count(DISTINCT loc) FROM ({PARSED_MESSAGES_SQL}) WHERE valid")
    exact = rows[0][0]
    assert abs(est - exact) <= 0.05 * exact


def test_hot_locations_are_the_frequent_ones(spark, tables):
    got = {r.loc: r.records for r in messages.approx_hot_locations(spark, tables).collect()}
    _, rows = duckdb_result(
        tables, f"SELECT loc, count(*) FROM ({PARSED_MESSAGES_SQL}) WHERE valid GROUP BY loc")
    total = sum(n for _, n in rows)
    exact = dict(rows)
    assert {loc for loc, n in exact.items() if n >= 0.01 * total} <= set(got)
    assert all(exact[loc] >= 0.009 * total for loc in got)
    assert all(abs(n - exact[loc]) <= 0.001 * total for loc, n in got.items())


def test_score_quantiles_fall_within_their_rank_band(spark, tables):
    got = {r.q: r.score for r in store.approx_score_quantiles(spark, tables).collect()}
    _, rows = duckdb_result(tables, f"SELECT score FROM ({SCORE_OBSERVATIONS_SQL}) WHERE score IS NOT NULL")
    scores = sorted(r[0] for r in rows)
    n = len(scores)
    assert sorted(got) == [0.01, 0.25, 0.5, 0.75, 0.99]
    for q, value in got.items():
        lo, hi = max(0, int((q - 0.01) * n) - 1), min(n - 1, int((q + 0.01) * n) + 1)
        assert scores[lo] <= value <= scores[hi]


def test_daily_precipitation_aggregate(spark, tables):
    df = store.daily_aggregate_precip(spark, tables)
    _, rows = duckdb_result(tables, """
        SELECT loc, CASE WHEN mm BETWEEN 1 AND 12 AND dd >= 1 THEN CAST(make_date(yyyy, mm, 1) + (dd - 1) AS DATE) END AS obs_date,
               max(CASE WHEN dr = -1 THEN 0 ELSE dr END), count(DISTINCT dr), coalesce(bool_or(dr = -1), false)
        FROM obs_store GROUP BY ALL""")
    got = sorted((tuple(r) for r in df.collect()), key=repr)
    want = sorted((tuple(r) for r in rows), key=repr)
    assert got == want
