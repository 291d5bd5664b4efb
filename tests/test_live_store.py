"""The lasting store across compactions, and the live views, on made-up records."""

from __future__ import annotations

import datetime

import pytest

from obsflow.cli import main
from obsflow.schemas import MESSAGE, OBSERVATION
from obsflow.streaming import ingest as I
from obsflow.streaming import live, store
from obsflow.streaming.runner import AVAILABLE_NOW, drain

T0 = datetime.datetime(2024, 1, 1)


def arrive(spark, folder, rows, topic="weather"):
    """Add records (key, value, offset, days after the first of January) to an exported topic."""
    records = [(key.encode(), value.encode(), topic, 0, offset, T0 + datetime.timedelta(days=days), 0) for key, value, offset, days in rows]
    spark.createDataFrame(records, MESSAGE).coalesce(1).write.mode("append").parquet(folder)


def stream(spark, folder):
    return spark.readStream.schema(MESSAGE).parquet(folder)


@pytest.fixture()
def before(spark):
    """A stored key with two versions and a copy, and one that no record touches."""
    rows = [("1", 2024, 1, 1, 1.0, 1.0, 1.0)] * 2 + [("1", 2024, 1, 1, 2.0, 2.0, 2.0), ("9", 2024, 1, 1, 9.0, 9.0, None)]
    return spark.createDataFrame(rows, OBSERVATION)


def rows_of(df):
    return sorted(tuple(r)[:5] for r in df.collect())


def test_readers_follow_compactions(spark, before, tmp_path, monkeypatch):
    topic, root = str(tmp_path / "topic"), str(tmp_path / "store")

    def ingest():
        drain(I.start_ingest(stream(spark, topic), I.IngestPaths.under(root), AVAILABLE_NOW), timeout=300)

    arrive(spark, topic, [("", "1,2024,1,1,5,5,5", 4, 5), ("", "2,2024,1,1,5,5,5", 5, 5)])
    ingest()
    first = store.compact(spark, before, root)
    assert sorted((r.loc, r.outcome) for r in first.collect()) == [("1", "replaced"), ("2", "added"), ("9", "kept")]
    base, log = store.base_and_log(spark, before, root)
    assert log.isEmpty() and base.count() == 3
    # An older record arrives late and loses to a compacted one; a newer one and a new key count.
    arrive(spark, topic, [("", "1,2024,1,1,3,3,3", 2, 2), ("", "2,2024,1,1,7,7,7", 8, 8), ("", "3,2024,1,1,8,8,8", 9, 9)])
    ingest()
    want = [("1", 2024, 1, 1, 5.0), ("2", 2024, 1, 1, 7.0), ("3", 2024, 1, 1, 8.0), ("9", 2024, 1, 1, 9.0)]
    assert rows_of(store.current_rows(spark, before, root)) == want
    assert store.base_and_log(spark, before, root)[1].count() == 3

    def fail(*args, **kwargs):
        raise OSError("disk full")

    with monkeypatch.context() as broken:
        broken.setattr(store, "write_clustered", fail)
        with pytest.raises(OSError):
            store.compact(spark, before, root)
    assert store.current_version(spark, root).version == 1
    assert rows_of(store.current_rows(spark, before, root)) == want
    assert rows_of(store.compact(spark, before, root)) == want
    assert rows_of(store.compact(spark, before, root)) == want == rows_of(store.current_rows(spark, before, root))


def test_launches_go_on_where_the_last_one_stopped(spark, before, tmp_path, capsys):
    topic, root, initial = (str(tmp_path / name) for name in ("topic", "store", "initial"))
    before.write.parquet(initial)
    command = ["ingest", "--store", root, "--initial", initial, "--source", "parquet", "--path", topic, "--count-keys"]
    arrive(spark, topic, [("", "1,2024,1,1,5,5,5", 1, 1), ("", "broken", 2, 1)])
    main(command)
    arrive(spark, topic, [("", "broken", 2, 1), ("", "3,2024,1,1,5,5,5", 3, 1)])
    main(command)
    main(command)
    launches = spark.read.parquet(f"{root}/launches").orderBy("launch").collect()
    assert [tuple(r)[:4] for r in launches] == [(1, 2, 1, 2), (2, 2, 0, 3), (3, 0, 0, 3)]
    assert "store_keys" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["ingest", "--store", root, "--initial", initial, "--source", "parquet"])


def test_corrections_change_weekly_averages(spark, tmp_path):
    topic, view = str(tmp_path / "topic"), str(tmp_path / "view")
    monday = datetime.date(2024, 1, 29)
    arrive(spark, topic, [("", "1,2024,1,31,2,0,0", 1, 40), ("", "1,2024,1,32,4,0,0", 2, 40), ("", "1,2024,2,5,8,0,0", 3, 40)])
    weeks = live.weekly_weather_stream(spark, "", view, stream(spark, topic))
    assert sorted(tuple(r)[:4] for r in weeks.collect()) == [("1", monday, 2, 3.0), ("1", monday + datetime.timedelta(7), 1, 8.0)]
    arrive(spark, topic, [("", "1,2024,1,32,10,0,0", 4, 41), ("", "1,2024,1,31,99,0,0", 5, 39), ("", "1,2024,13,1,1,1,1", 6, 41)])
    weeks = live.weekly_weather_stream(spark, "", view, stream(spark, topic))
    assert sorted(tuple(r)[:4] for r in weeks.collect()) == [("1", monday, 2, 6.0), ("1", monday + datetime.timedelta(7), 1, 8.0)]


def test_late_records_mend_reported_silences(spark, tmp_path):
    topic, view = str(tmp_path / "topic"), str(tmp_path / "view")

    def report():
        found = live.silent_locations(spark, "", view, stream(spark, topic)).collect()
        return sorted((r.loc, (r.last_seen - T0).days, r.back_at and (r.back_at - T0).days) for r in found)

    arrive(spark, topic, [("", "1,2024,1,1,2,0,0", 1, 0), ("", "2,2024,1,1,2,0,0", 2, 5), ("", "2,2024,1,1,2,0,0", 3, 35)])
    assert report() == [("1", 0, None)]
    arrive(spark, topic, [("", "1,2024,1,1,2,0,0", 4, 90), ("", "not valid", 5, 100)])
    assert report() == [("1", 0, 90), ("2", 35, None)]
    arrive(spark, topic, [("", "1,2024,1,1,2,0,0", 6, 20), ("", "1,2024,1,1,2,0,0", 7, 55)])
    assert report() == [("1", 20, 55), ("1", 55, 90), ("2", 35, None)]


def test_population_is_the_one_known_when_a_record_was_sent(spark, tmp_path):
    weather, people, view = (str(tmp_path / name) for name in ("weather", "people", "view"))
    spark.createDataFrame([(1, "A", 5, 0.0), (2, "B", 6, 0.0)], "town_id long, name string, pop int, lat double").write.parquet(f"{tmp_path}/towns.parquet")
    arrive(spark, weather, [("", f"{loc},2024,1,1,0,0,0", i, days) for i, (loc, days) in enumerate([(1, 1), (1, 50), (1, 200), (2, 3), (3, 3)])])
    # Population records arrive later, out of order, one of them without a population and one broken.
    arrive(spark, people, [("1", "A,70,1.5", 2, 50), ("1", "A,60,1.5", 1, 50), ("1", "A,,1.5", 3, 199), ("2", "B,x,1.5", 4, 1)], "population")
    args = (spark, str(tmp_path), view, stream(spark, weather), stream(spark, people))
    assert [r.pop for r in live.population_at_message_time(*args).orderBy("offset").collect()] == [5, 70, None, 6, None]
