"""Streaming ingest on a small hand-made topic spread over several files.

The topic is written as three Parquet files in the envelope of a Kafka
source and read one file per micro-batch.  All records are made up for the
test.
"""

from __future__ import annotations

import datetime
import glob
import shutil

import pytest
from pyspark.sql import functions as F

from obsflow.schemas import MESSAGE, OBSERVATION
from obsflow.streaming import ingest as I
from obsflow.streaming import sinks
from obsflow.streaming.runner import AVAILABLE_NOW, EVERY_3_SECONDS, drain, many_small_files, stop_after
from obsflow.streaming.topics import csv_folder_stream, decode_messages, exported_topic_stream

T0 = datetime.datetime(2024, 1, 1)


def _message(value, partition, offset, minutes):
    data = value.encode() if value is not None else None
    return (b"k", data, "weather", partition, offset, T0 + datetime.timedelta(minutes=minutes), 0)


# Three files, one per micro-batch.  Key (7, 2021-03-14) is written twice in
# the first batch and corrected in the third; a record dated years back
# arrives last and is kept.
BATCHES = [
    [_message("7,2021,3,14,1,1,1", 0, 0, 1), _message("7,2021,3,14,2,2,2", 0, 1, 2),
     _message("8,2021,3,14,5,5,5", 1, 0, 3), _message("bad,record", 1, 1, 4)],
    [_message("8,2021,3,14,5,5,5", 1, 0, 3), _message(None, 2, 0, 5),
     _message("9,2021,3,15,1,1,1", 2, 1, 6)],
    [_message("7,2021,3,14,3,3,3", 0, 2, 7), _message("8,1999,1,1,9,9,9", 1, 2, 8),
     _message("bad,record", 1, 1, 4)],
]

EXPECTED = {
    ("7", 2021, 3, 14): (3.0, 3.0, 3.0),
    ("8", 2021, 3, 14): (5.0, 5.0, 5.0),
    ("9", 2021, 3, 15): (1.0, 1.0, 1.0),
    ("8", 1999, 1, 1): (9.0, 9.0, 9.0),
}


@pytest.fixture()
def topic_dir(spark, tmp_path):
    folder = str(tmp_path / "topic")
    for i, rows in enumerate(BATCHES):
        spark.createDataFrame(rows, MESSAGE).coalesce(1).write.parquet(f"{folder}/part{i}")
    return folder


def _stream(spark, folder):
    return (spark.readStream.schema(MESSAGE).option("maxFilesPerTrigger", "1")
            .option("recursiveFileLookup", "true").parquet(folder))


def _store(rows):
    return {tuple(r)[:4]: tuple(r)[4:] for r in rows}


def test_ingest_upserts_across_batches_and_quarantines(spark, topic_dir, tmp_path):
    paths = I.IngestPaths.under(str(tmp_path / "ingest"))
    query = I.start_ingest(_stream(spark, topic_dir), paths, AVAILABLE_NOW)
    drain(query, timeout=300)
    assert sum(1 for p in query.recentProgress if p["numInputRows"] > 0) == 3
    base = spark.createDataFrame([("7", 2021, 3, 14, 0.0, 0.0, 0.0), ("1", 2000, 1, 1, 1.0, 1.0, 1.0)],
                                 OBSERVATION)
    store = I.store_view(base, I.read_log(spark, paths)).collect()
    assert _store(store) == {**EXPECTED, ("1", 2000, 1, 1): (1.0, 1.0, 1.0)}
    quarantine = sorted(tuple(r)[:4] for r in spark.read.parquet(paths.quarantine).collect())
    assert quarantine == [("weather", 1, 1, "bad,record"), ("weather", 2, 0, None)]


def test_ingest_resumes_after_stop_without_loss_or_repeats(spark, topic_dir, tmp_path):
    paths = I.IngestPaths.under(str(tmp_path / "resume"))
    first = I.start_ingest(_stream(spark, topic_dir), paths, {"processingTime": "1 second"})
    stop_after(first, batches=1, timeout=300)
    second = I.start_ingest(_stream(spark, topic_dir), paths, EVERY_3_SECONDS)
    drain(second, timeout=300)
    third = I.start_ingest(_stream(spark, topic_dir), paths, AVAILABLE_NOW)
    drain(third, timeout=300)
    assert all(p["numInputRows"] == 0 for p in third.recentProgress)
    store = I.store_view(I.empty_store(spark), I.read_log(spark, paths)).collect()
    assert _store(store) == EXPECTED
    assert I.quarantine_view(spark, paths).count() == 2


def test_score_during_ingest_matches_scoring_the_store(spark, topic_dir, tmp_path):
    from obsflow.plans.scoring import score_rows

    paths = I.IngestPaths.under(str(tmp_path / "scored"))
    drain(I.start_ingest(_stream(spark, topic_dir), paths, AVAILABLE_NOW, score=True), timeout=300)
    scored = I.score_view(I.empty_store(spark), I.read_log(spark, paths, score=True))
    plain = I.store_view(I.empty_store(spark), I.read_log(spark, paths, score=True))
    assert sorted(map(tuple, scored.collect())) == sorted(map(tuple, score_rows(plain).collect()))


def test_empty_batch_gives_no_sample(spark, tmp_path):
    folder = str(tmp_path / "empty")
    spark.createDataFrame([], MESSAGE).write.parquet(folder)
    root = str(tmp_path / "heads")
    query = sinks.start_batches(_stream(spark, folder), sinks.batch_heads(f"{root}/t", ["offset"]),
                                f"{root}/c", AVAILABLE_NOW)
    drain(query, timeout=300)
    assert sinks.read_kept(spark, f"{root}/t", MESSAGE).count() == 0


def test_file_sink_restart_adds_nothing(spark, topic_dir, tmp_path):
    root = str(tmp_path / "sink")
    for _ in range(2):
        stream = decode_messages(_stream(spark, topic_dir), keep_envelope=True)
        drain(sinks.start_file_sink(stream, f"{root}/out", f"{root}/c"), timeout=300)
        assert spark.read.parquet(f"{root}/out").count() == sum(len(b) for b in BATCHES)


def test_exported_topic_filters_by_topic_and_file(spark, tmp_path):
    folder = str(tmp_path / "tables")
    rows = [_message("1,2020,1,1,1,1,1", 0, 0, 0)]
    other = [(b"k", b"x", "population", 0, 0, T0, 0)]
    spark.createDataFrame(rows + other, MESSAGE).coalesce(1).write.parquet(f"{folder}/stage")
    part = glob.glob(f"{folder}/stage/*.parquet")[0]
    shutil.copy(part, f"{folder}/obs_messages.parquet")
    stream = exported_topic_stream(spark, folder, "weather", "obs_messages*.parquet")
    root = str(tmp_path / "out")
    drain(sinks.start_file_sink(decode_messages(stream), f"{root}/o", f"{root}/c"), timeout=300)
    assert [tuple(r) for r in spark.read.parquet(f"{root}/o").collect()] == [("k", "1,2020,1,1,1,1,1")]


def test_kafka_options_subscribe_to_the_topic_list():
    from obsflow.streaming.topics import kafka_options

    opts = kafka_options(" weather , population,", "broker:9092", max_offsets_per_trigger=1000,
                         extra={"startingOffsets": "latest", "minPartitions": "64"})
    assert opts == {"subscribe": "weather,population", "startingOffsets": "latest",
                    "kafka.bootstrap.servers": "broker:9092", "maxOffsetsPerTrigger": "1000",
                    "minPartitions": "64"}


def test_compaction_writes_the_resolved_store(spark, topic_dir, tmp_path):
    paths = I.IngestPaths.under(str(tmp_path / "compact"))
    drain(I.start_ingest(_stream(spark, topic_dir), paths, AVAILABLE_NOW), timeout=300)
    base = spark.createDataFrame([("1", 2000, 1, 1, 1.0, 1.0, 1.0), ("1", 2000, 1, 1, 1.0, 1.0, 1.0)],
                                 OBSERVATION)
    target = str(tmp_path / "compacted")
    I.compact_store(base, I.read_log(spark, paths), target)
    compacted = spark.read.parquet(target).collect()
    assert _store(compacted) == {**EXPECTED, ("1", 2000, 1, 1): (1.0, 1.0, 1.0)}
    assert len(compacted) == len(EXPECTED) + 1


def test_drain_stops_a_stream_that_outlasts_its_time_limit(spark, topic_dir, tmp_path):
    import time

    def slow(batch, batch_id):
        time.sleep(8)

    query = sinks.start_batches(_stream(spark, topic_dir), slow, str(tmp_path / "c"))
    started = time.monotonic()
    with pytest.raises(TimeoutError):
        drain(query, timeout=2)
    assert not query.isActive
    assert time.monotonic() - started < 60


def test_strict_ingest_fails_on_a_malformed_record(spark, topic_dir, tmp_path):
    paths = I.IngestPaths.under(str(tmp_path / "strict"))
    query = I.start_ingest(_stream(spark, topic_dir), paths, AVAILABLE_NOW, on_error="fail")
    with pytest.raises(Exception, match="malformed record at weather/1/1"):
        drain(query, timeout=300)
    assert I.read_log(spark, paths).count() == 0
    with pytest.raises(ValueError):
        I.upsert_writer(I.IngestPaths.under("a"), on_error="ignore")


def test_streaming_ingest_equals_batch_backfill(spark, sf0001):
    from obsflow.plans.messages import backfill_store
    from obsflow.streaming.jobs import ingest_observations

    streamed = sorted(map(tuple, ingest_observations(spark, sf0001).collect()), key=repr)
    batch = sorted(map(tuple, backfill_store(spark, sf0001).collect()), key=repr)
    assert streamed == batch


def _as_folder(spark, tables_dir, target):
    """The same tables, with each topic as a folder of several files."""
    for name in ("obs_store", "obs_messages", "pop_messages"):
        table = spark.read.parquet(f"{tables_dir}/{name}.parquet")
        table.repartition(5).write.parquet(f"{target}/{name}.parquet")
    return target


def test_a_topic_of_several_files_is_read_whole(spark, sf0001, tmp_path):
    from obsflow.streaming import jobs

    folder = _as_folder(spark, sf0001, str(tmp_path / "tables"))
    for job in (jobs.stream_topic_strings, jobs.stream_topic_raw, jobs.stream_microbatch, jobs.stream_upsert):
        one, several = (sorted(map(repr, job(spark, d).collect())) for d in (sf0001, folder))
        assert one == several and one


def test_second_run_scores_the_ingested_rows_and_reads_no_message_again(spark, topic_dir, tmp_path):
    from obsflow.plans.scoring import score_rows
    from obsflow.streaming import jobs

    tables = str(tmp_path / "tables")
    stored = [("1", 2000, 1, 1, 1.0, 1.0, 1.0), ("7", 2021, 3, 14, 0.0, 0.0, 0.0)]
    spark.createDataFrame(stored, OBSERVATION).write.parquet(f"{tables}/obs_store.parquet")
    rows = spark.read.option("recursiveFileLookup", "true").schema(MESSAGE).parquet(topic_dir)
    rows.repartition(3).write.parquet(f"{tables}/obs_messages.parquet")
    ingest, scores = str(tmp_path / "ingest"), str(tmp_path / "scores")
    first = jobs.run_score_then_ingest(spark, tables, ingest, scores).collect()
    assert sorted(r.loc for r in first) == ["1", "7"]
    log = I.read_log(spark, I.IngestPaths.under(ingest)).count()
    assert _store(jobs.current_store(spark, tables, ingest).collect()) == {**EXPECTED, stored[0][:4]: stored[0][4:]}
    second = jobs.run_score_then_ingest(spark, tables, ingest, scores)
    want = score_rows(jobs.current_store(spark, tables, ingest))
    assert sorted(map(repr, second.collect())) == sorted(map(repr, want.collect()))
    assert I.read_log(spark, I.IngestPaths.under(ingest)).count() == log
    assert I.quarantine_view(spark, I.IngestPaths.under(ingest)).count() == 2


def test_csv_stream_keeps_lines_of_blanks(spark, tmp_path):
    from obsflow.streaming.topics import csv_folder_stream

    # Made-up consumption lines: blanks only, a quoted field, and an empty line.
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_bytes(b'2001,5\r\n  \r\n\r\n"2002",6,x\n')
    out = str(tmp_path / "out")
    drain(sinks.start_file_sink(csv_folder_stream(spark, str(tmp_path / "in")), out, str(tmp_path / "c")))
    rows = [tuple(r) for r in spark.read.parquet(out).collect()]
    assert len(rows) == 3 and rows[0] == ("2001", "5") and rows[2] == ("2002", "6")


def test_town_updates_resume_and_set_malformed_records_aside(spark, tmp_path):
    from obsflow.streaming import jobs

    # Made-up towns and records.
    tables, updates = str(tmp_path / "tables"), str(tmp_path / "updates")
    towns = [(1, "Aa", 10, 50.0), (2, "Bb", 20, 51.0)]
    spark.createDataFrame(towns, "town_id long, name string, pop int, lat double").write.parquet(f"{tables}/towns.parquet")
    values = [("2", '"Bb, New"', ",,52.5"), ("3", "Cc", ",7,-1"), ("3", "late", ",8,1"), ("x", "bad key", ",1,1"), ("1", "bad pop", ",99999999999,1"), ("1", "no lat", ",5,")]
    rows = [(k.encode(), (name + rest).encode(), "population", 0, i, T0 - datetime.timedelta(minutes=i), 0) for i, (k, name, rest) in enumerate(values)]
    spark.createDataFrame(rows, MESSAGE).write.parquet(f"{tables}/pop_messages.parquet")
    want = [(1, "Aa", 10, 50.0), (2, "Bb, New", None, 52.5), (3, "Cc", 7, -1.0)]
    assert sorted(map(tuple, jobs.update_towns_from_topic(spark, tables, updates).collect())) == want
    more = [(b"1", b"Ee,11,5", "population", 0, 9, T0, 0)]
    spark.createDataFrame(more, MESSAGE).write.mode("append").parquet(f"{tables}/pop_messages.parquet")
    assert sorted(map(tuple, jobs.update_towns_from_topic(spark, tables, updates).collect())) == [(1, "Ee", 11, 5.0), *want[1:]]
    paths = I.IngestPaths.under(updates)
    assert I.read_batch_table(spark, paths.log, I.TOWN_LOG_SCHEMA).count() == 4
    assert {r.offset for r in I.quarantine_view(spark, paths).collect()} == {3, 4, 5}


def test_repaired_store_needs_no_second_repair(spark, sf0001, tmp_path):
    from obsflow.plans import messages

    target = str(tmp_path / "external")
    repairs = messages.repair_store_from_topic(spark, sf0001, target)
    upserts = spark.read.parquet(target)
    assert upserts.count() == repairs.count() > 0
    writes = messages.valid_observations(messages.read_messages(spark, sf0001))
    store = spark.read.parquet(f"{sf0001}/obs_store.parquet")
    kept = store.join(upserts, messages.KEY, "left_anti").select(upserts.columns).union(upserts)
    assert messages.store_repairs(kept, writes).isEmpty()


def test_batches_are_upserted_into_a_table_of_the_callers_choice(spark, topic_dir, tmp_path):
    target = str(tmp_path / "external")
    stream = _stream(spark, topic_dir)
    drain(sinks.start_batches(stream, I.table_upserter(target, "json"), str(tmp_path / "c")))
    rows = sorted(tuple(r) for r in spark.read.schema(OBSERVATION).json(target).collect())
    # One row per key and batch; a keyed table would replace the repeated ones.
    assert rows == [
        ("7", 2021, 3, 14, 2.0, 2.0, 2.0), ("7", 2021, 3, 14, 3.0, 3.0, 3.0), ("8", 1999, 1, 1, 9.0, 9.0, 9.0),
        ("8", 2021, 3, 14, 5.0, 5.0, 5.0), ("8", 2021, 3, 14, 5.0, 5.0, 5.0), ("9", 2021, 3, 15, 1.0, 1.0, 1.0),
    ]


def test_parse_reports_each_malformed_record_once(spark, sf0001, tmp_path):
    from obsflow.plans.messages import quarantine_malformed
    from obsflow.streaming.jobs import stream_parse

    path = str(tmp_path / "malformed")
    stream_parse(spark, sf0001, quarantine=path)
    kept = spark.read.parquet(path).drop("batch_id").collect()
    assert sorted(map(repr, kept)) == sorted(map(repr, quarantine_malformed(spark, sf0001).collect())) != []


def test_microbatches_stop_at_the_time_limit(spark, sf0001):
    from obsflow.streaming.jobs import stream_microbatch

    with pytest.raises(TimeoutError):
        stream_microbatch(spark, sf0001, timeout=0.01)


def test_console_prints_large_batches_piece_by_piece(spark, capsys, monkeypatch):
    monkeypatch.setattr(sinks, "PRINTED_CHARS", 500)
    rows = spark.range(300).selectExpr("id", "if(id = 7, null, repeat('x', 30)) AS name").coalesce(1)
    sinks.print_rows(rows, "Batch: 0")
    sinks.print_rows(rows.limit(0), "Batch: 1")
    lines = capsys.readouterr().out.splitlines()
    assert lines[:2] == ["Batch: 0", "id | name"] and lines[9] == "7 | NULL"
    assert lines[2:9] + lines[10:] == [f"{i} | {'x' * 30}" for i in range(300) if i != 7]


def test_writes_logged_without_a_score_are_scored_on_reading(spark, sf0001, tmp_path):
    from obsflow.streaming.jobs import ingest_observations, score_ingested_observations

    folder = str(tmp_path / "both")
    ingest_observations(spark, sf0001, folder)
    again = score_ingested_observations(spark, sf0001, folder).collect()
    fresh = score_ingested_observations(spark, sf0001).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, fresh))


def test_a_batch_in_one_row_group_is_parsed_by_several_tasks(spark, one_row_group, tmp_path):
    from obsflow.streaming.ingest import parse_batch
    from obsflow.streaming.topics import exported_topic_stream

    sizes = []

    def measure(batch, batch_id):
        sizes.extend(r["count"] for r in parse_batch(batch).groupBy(F.spark_partition_id()).count().collect())

    drain(sinks.start_batches(exported_topic_stream(spark, one_row_group, "weather"), measure, str(tmp_path / "c")))
    assert sum(sizes) == 3000 and max(sizes) < 0.5 * 3000


def test_console_shows_and_keeps_rows_of_one_read(spark, tmp_path, capsys):
    from obsflow.streaming.topics import text_folder_stream

    (tmp_path / "in").mkdir()
    for i in range(5):
        (tmp_path / "in" / f"{i}.txt").write_text(f"line {i}\n")
    stream = text_folder_stream(spark, str(tmp_path / "in"), max_bytes_per_trigger=1 << 20)
    query = drain(sinks.start_console(stream, str(tmp_path / "c"), table=str(tmp_path / "out")))
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [5]
    kept = [r.value for r in sinks.read_kept(spark, str(tmp_path / "out"), stream.schema).collect()]
    assert sorted(kept) == [f"line {i}" for i in range(5)]
    assert sorted(capsys.readouterr().out.splitlines()) == ["Batch: 0", *sorted(kept), "value"]


def test_many_small_files_are_read_by_few_tasks(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for i in range(400):
        (tmp_path / "in" / f"{i}.csv").write_text(f"2020,{i}\n")
    before = spark.conf.get("spark.sql.files.openCostInBytes")
    with many_small_files(spark):
        drain(sinks.start_file_sink(csv_folder_stream(spark, str(tmp_path / "in")), str(tmp_path / "out"), str(tmp_path / "progress")))
    out = spark.read.parquet(str(tmp_path / "out"))
    assert sorted(int(row.Consumption) for row in out.collect()) == list(range(400))
    assert len(out.inputFiles()) <= spark.sparkContext.defaultParallelism + 1
    assert spark.conf.get("spark.sql.files.openCostInBytes") == before
