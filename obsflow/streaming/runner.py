"""Running streaming queries to a point and stopping them, with time limits.

A production ingest runs until it is stopped.  Bounded runs (back-fills,
tests, scheduled catch-up jobs) use these helpers: drain what is available
under the chosen trigger and stop, or stop after a number of micro-batches
so that a later run resumes from the checkpoint.
"""

from __future__ import annotations

import threading
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

EVERY_3_SECONDS = {"processingTime": "3 seconds"}
AVAILABLE_NOW = {"availableNow": True}

# What opening a file counts as when files are dealt to tasks; Spark's own 4 MB puts 32 small files into a task.
SMALL_FILE_COST = 128 << 10


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Streams started in this block look up and read small files by the hundred in each task.

    Spark's defaults use up to 10,000 tasks to look up a micro-batch's files and
    one for every 32 of them to read, and each of these writes a file of its own.
    A stream keeps the settings that its session had when it started.
    """
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(8 * spark.sparkContext.defaultParallelism),
        "spark.sql.files.openCostInBytes": str(SMALL_FILE_COST),
    }
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def drain(query: StreamingQuery, timeout: float | None = None) -> StreamingQuery:
    """Process everything the source has now, then stop the query.

    Raises ``TimeoutError`` (after stopping the query) when draining takes
    longer than ``timeout`` seconds; without one there is no limit.  A query's
    own failure propagates.
    """
    if timeout is None:
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return query
    expired = threading.Event()

    def expire() -> None:
        expired.set()
        query.stop()

    timer = threading.Timer(timeout, expire)
    timer.daemon = True
    timer.start()
    try:
        query.processAllAvailable()
    except Exception:
        if not expired.is_set():
            raise
    finally:
        timer.cancel()
        query.stop()
    if expired.is_set():
        raise TimeoutError(f"stream not drained within {timeout} s")
    return query


def completed_batches(query: StreamingQuery) -> set[int]:
    """The latest micro-batches that read at least one row; a query only remembers some."""
    return {p["batchId"] for p in query.recentProgress if p.get("numInputRows", 0) > 0}


def stop_after(query: StreamingQuery, batches: int, timeout: float = float("inf")) -> StreamingQuery:
    """Let ``batches`` non-empty micro-batches complete, then stop the query."""
    deadline = time.monotonic() + timeout
    done: set[int] = set()
    while len(done := done | completed_batches(query)) < batches:
        if query.exception() is not None:
            query.stop()
            raise RuntimeError(f"streaming query failed: {query.exception()}")
        if not query.isActive:
            break
        if time.monotonic() > deadline:
            query.stop()
            raise TimeoutError(f"{batches} batches not done within {timeout} s")
        time.sleep(0.2)
    query.stop()
    return query
