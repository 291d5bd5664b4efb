"""Run one obsflow job from the command line.

    spark-submit obsflow/cli.py JOB TABLES_DIR [--output PATH] [--format parquet] [--show N]
    python -m obsflow.cli --list
    spark-submit obsflow/cli.py ingest --store DIR --initial PATH --source kafka --option kafka.bootstrap.servers=HOST:PORT

A job is any public function of the job modules that takes the session and
the folder holding the tables.  Its result is written to ``--output`` (in
``--format``) or, without an output, its first ``--show`` rows are printed.
``ingest`` reads a topic into a lasting store, going on where its last launch
on that store stopped.
This is the only module that creates a Spark session; it takes every other
setting from spark-submit or the environment, and serves no web UI unless
``--ui`` is given.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from obsflow.plans import demand, messages, people, scoring, store, towns, weather
from obsflow.streaming import ingest as streaming_ingest
from obsflow.streaming import jobs as streaming_jobs
from obsflow.streaming import live
from obsflow.streaming.topics import read_topic_stream

JOB_MODULES = (scoring, store, messages, towns, people, demand, weather, streaming_jobs, live)


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Jobs by name: functions whose parameters are ``(spark, tables_dir)``.

    Table readers (``read_*``) and stream sources (``*_stream``) take the same
    parameters but are building blocks, not jobs.
    """
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith(("_", "read_")) or name.endswith("_stream"):
                continue
            if fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"] and all(
                p.default is not inspect.Parameter.empty
                for p in list(inspect.signature(fn).parameters.values())[2:]
            ):
                found[name] = fn
    return dict(sorted(found.items()))


def session(name: str, ui: bool) -> SparkSession:
    """The running session, or a new one."""
    builder = SparkSession.builder.appName(f"obsflow-{name}")
    return builder.config("spark.ui.enabled", "true" if ui else "false").getOrCreate()


def ingest(argv: list[str]) -> None:
    """Read what a topic holds beyond the last launch into a store, or keep reading."""
    parser = argparse.ArgumentParser(prog="obsflow ingest", description="Ingest a weather topic into a lasting store.")
    parser.add_argument("--store", required=True, help="folder of the store, its log and its quarantine")
    parser.add_argument("--initial", required=True, help="Parquet table with the store's rows before the first launch")
    parser.add_argument("--checkpoint", help="folder of the stream's checkpoint (default: inside the store's)")
    parser.add_argument("--topic", default="weather", help="topic names, separated by commas")
    parser.add_argument("--source", default="kafka", help="kafka for a live broker, or the format of an exported topic")
    parser.add_argument("--path", help="folder of the exported topic")
    parser.add_argument("--option", action="append", default=[], metavar="KEY=VALUE", help="option of the source, repeatable")
    parser.add_argument("--count-keys", action="store_true", help="report how many keys the store holds, which takes a pass over it")
    parser.add_argument("--every", metavar="INTERVAL", help="keep reading at this interval, e.g. '3 seconds', until stopped")
    parser.add_argument("--ui", action="store_true", help="serve Spark's web UI during the run")
    args = parser.parse_args(argv)
    if args.source != "kafka" and not args.path:
        parser.error("an exported topic needs --path")
    options = dict(option.split("=", 1) for option in args.option if "=" in option)
    if len(options) < len(args.option):
        parser.error("each --option must be a different KEY=VALUE")
    spark = session("ingest", args.ui)
    messages = read_topic_stream(spark, args.topic, args.source, options, args.path)
    if args.every:
        paths = streaming_ingest.IngestPaths.under(args.store, args.checkpoint)
        streaming_ingest.start_ingest(messages, paths, {"processingTime": args.every}).awaitTermination()
        return
    launches = streaming_jobs.launch_ingest(spark, spark.read.parquet(args.initial), messages, args.store, args.checkpoint, args.count_keys)
    launches.drop("last_batch").orderBy("launch").show(1000, truncate=False)


def main(argv: list[str] | None = None) -> None:
    argv = sys.argv[1:] if argv is None else argv
    if argv[:1] == ["ingest"]:
        ingest(argv[1:])
        return
    parser = argparse.ArgumentParser(description="Run one obsflow job.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the Parquet tables")
    parser.add_argument("--output", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", help="output format")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--ui", action="store_true", help="serve Spark's web UI during the run")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name, fn in jobs.items():
            summary = (inspect.getdoc(fn) or "").splitlines()[0] if fn.__doc__ else ""
            print(f"{name:32s} {summary}")
        return
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing TABLES_DIR; see --list")
    result = jobs[args.job](session(args.job, args.ui), args.tables_dir)
    if args.output:
        result.write.format(args.format).mode("errorifexists").save(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
