"""Jobs whose output shape is this library's own, checked against brute force."""

from __future__ import annotations

import pyarrow.parquet as pq

from obsflow.plans import towns
from obsflow.streaming import jobs as streams
from oracle import duckdb_result


def _table(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def test_explore_towns_sections(spark, sf001):
    rows = towns.explore_towns(spark, sf001).collect()
    sections = {}
    for r in rows:
        sections.setdefault(r.section, []).append(r)
    all_towns = _table(sf001, "towns")

    def order(key):
        return sorted(all_towns, key=lambda t: (t[key] is not None, t[key], t["town_id"]))

    expected = {
        "preview": sorted(all_towns, key=lambda t: t["town_id"])[:20],
        "by_name": order("name")[:20],
        "small_by_lat": [t for t in order("lat") if t["pop"] is not None and t["pop"] < 10000][:20],
    }
    for name, want in expected.items():
        got = sorted(sections[name], key=lambda r: r.pos)
        assert [r.town_id for r in got] == [t["town_id"] for t in want]
        assert [r.pos for r in got] == list(range(1, len(want) + 1))
    _, initials = duckdb_result(sf001, towns.COUNT_BY_INITIAL_SQL)
    got = [(r.bucket, r["count"]) for r in sorted(sections["initials"], key=lambda r: r.pos)]
    assert got == [(i, n) for i, n in initials]
    _, buckets = duckdb_result(sf001, towns.HISTOGRAM_ROUNDED_SQL)
    got = [(r.bucket, r["count"]) for r in sorted(sections["pop_10k"], key=lambda r: r.pos)]
    assert got == [(None if b is None else str(b), n) for b, n in buckets]


def test_batch_head_is_the_lowest_position_of_each_batch(spark, sf001):
    heads = streams.stream_batch_head(spark, sf001).collect()
    messages = _table(sf001, "obs_messages")
    first = min(messages, key=lambda m: (m["partition"], m["offset"]))
    assert len(heads) == 1
    assert (heads[0].partition, heads[0].offset) == (first["partition"], first["offset"])
    assert heads[0].value == (first["value"].decode() if first["value"] is not None else None)


def test_console_reports_every_record(spark, sf001):
    shown = streams.stream_console(spark, sf001).collect()
    assert sum(r.rows for r in shown) == len(_table(sf001, "pop_messages"))


def test_demand_forecast_from_weather_is_the_least_squares_fit(spark, sf001):
    import numpy as np

    from obsflow.plans import demand

    weather, used = {}, {}
    for row in _table(sf001, "obs_store"):
        weather.setdefault(row["yyyy"], []).append([row[m] or 0.0 for m in demand.WEATHER])
    for year, amount in duckdb_result(sf001, f'SELECT "Year", "Consumption" FROM ({demand.CONSUMPTION_LINES_SQL})')[1]:
        if year is not None and amount is not None:
            used.setdefault(year, []).append(amount)
    means = {year: np.array([1.0, *np.mean(rows, axis=0)]) for year, rows in weather.items()}
    both = sorted(means.keys() & used.keys())
    fit = np.linalg.lstsq(np.array([means[y] for y in both]), np.array([np.mean(used[y]) for y in both]), rcond=None)[0]
    found = {r.year: r for r in demand.forecast_demand_from_weather(spark, sf001).collect()}
    assert found.keys() == means.keys()
    for year, row in found.items():
        assert abs(row.forecast - means[year] @ fit) <= 1e-8 * abs(row.forecast)
        assert row.demand is None if year not in used else abs(row.demand - np.mean(used[year])) < 1e-6


def test_too_few_years_give_no_forecast_from_weather(spark, tmp_path):
    from obsflow.plans import demand

    # Made-up weather and consumption of three years.
    days = [("1", y, 1, d, float(y % 7 + d), float(d), None) for y in (2001, 2002, 2003) for d in (1, 2)]
    spark.createDataFrame(days, "loc string, yyyy int, mm int, dd int, dr double, tg double, ug double").write.parquet(f"{tmp_path}/obs_store.parquet")
    lines = [("a", i, f"{2000 + i},{i * i}") for i in range(1, 3)]
    spark.createDataFrame(lines, "file string, line_no int, line string").write.parquet(f"{tmp_path}/demand_lines.parquet")
    rows = sorted(tuple(r) for r in demand.forecast_demand_from_weather(spark, str(tmp_path)).collect())
    assert rows == [(2001, 1.0, None), (2002, 4.0, None), (2003, None, None)]
