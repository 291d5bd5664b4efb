"""Remove every byte string of a given length that occurred earlier in the corpus.

Equal suffixes are brought together bucket by bucket, as in the blockwise
construction of a suffix array from a difference cover.  The cover is a sample
of positions such that two equal windows always hold a sampled position at the
same offset: of each window, the one whose following bytes hash lowest.  A
suffix belongs to the bucket of its window's sampled position.  Neighbouring
suffixes with one sampled position form a run, and only the sampled positions
travel:

- a bucket of one position holds no repeated window and is dropped early, by a
  Bloom filter of the repeated ones;
- runs that are equal as a whole, however long the tie, are ranked together:
  all but the earliest are repeats;
- only where a bucket holds different runs is the earliest of each cut into
  shorter runs, whose buckets are the bytes that all their windows share, and
  where these differ again, into single windows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm import bloom
from obsflow.llm.storage import fields, saved, texts

WINDOW_BYTES = 100
SAMPLE_BYTES = 40
#: Runs that differ are cut into shorter ones of so many windows.
SHORT_RUN = 8
#: Long texts are worked on in parts of so many windows, which bounds memory.
PART_WINDOWS = 1 << 18

BASE = 0x9E3779B97F4A7C15
MIXER = np.uint64(0xFF51AFD7ED558CCD)
HIGH_HALF = np.uint64(0xFFFFFFFF00000000)
SLICES_PER_STEP = 1500
PLACE = ("_row", "_text_hash", "first")


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the base and of its inverse, modulo 2^64."""
    steps = [np.full(length, x, np.uint64) for x in (BASE, pow(BASE, -1, 1 << 64))]
    for step in steps:
        step[0] = 1
    return np.cumprod(steps[0]), np.cumprod(steps[1])


def _mix(x: np.ndarray) -> np.ndarray:
    for shift in (32, 29):
        x = (x ^ (x >> np.uint64(shift))) * MIXER
    return x ^ (x >> np.uint64(32))


class ByteHashes:
    """Hashes of any spans of some bytes, from running sums."""

    def __init__(self, data: np.ndarray) -> None:
        powers, self.inverse = _powers(PART_WINDOWS + WINDOW_BYTES + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * powers[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return _mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts][: len(self.sums[ends])])


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def runs(text: bytes) -> Iterator[tuple[np.ndarray, ...]]:
    """The runs of a text, part by part.

    First window, number of windows, bucket, hash of the run's bytes, and where
    the sampled position lies from the first window.
    """
    whole = np.frombuffer(text, np.uint8)
    for low in range(0, len(text) - WINDOW_BYTES + 1, PART_WINDOWS):
        data = whole[low : low + PART_WINDOWS + WINDOW_BYTES - 1]
        hashes = ByteHashes(data)
        samples = hashes.of(slice(0, len(data) - SAMPLE_BYTES + 1), slice(SAMPLE_BYTES, len(data) + 1))
        ranked = (samples & HIGH_HALF) | np.arange(len(samples), dtype=np.uint64)
        chosen = (_least(ranked, WINDOW_BYTES - SAMPLE_BYTES + 1) & ~HIGH_HALF).astype(np.int64)
        first = np.concatenate(([0], np.flatnonzero(np.diff(chosen)) + 1))
        count = np.diff(np.concatenate((first, [len(chosen)])))
        at = chosen[first]
        run = _mix(hashes.of(first, first + count + WINDOW_BYTES - 1) + (at - first).astype(np.uint64))
        yield first + low, count, samples[at], run, at - first


def _joined(found: list[tuple[np.ndarray, ...]], columns: int) -> list[np.ndarray]:
    return [np.concatenate(c) for c in zip(*found, strict=True)] or [np.zeros(0, np.uint64)] * columns


def _place_hashes(row: np.ndarray, text_hash: np.ndarray, first: np.ndarray) -> np.ndarray:
    found = _mix(row.view(np.uint64) ^ (text_hash.astype(np.int64).view(np.uint64) << np.uint64(20)))
    return _mix(found + first.astype(np.uint64))


def _rows(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    whole = texts(documents, keep)
    return whole.withColumns({"_row": F.coalesce("doc_id", F.xxhash64("_text")).cast("long"), "_text_hash": F.hash("_text")})


def repeated_buckets(documents: DataFrame) -> bloom.BloomFilter:
    """A filter of the buckets that hold more than one position."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets = [part[2] for text in batch.column("_text").to_pylist() for part in runs(text)]
            hashes, times = np.unique(np.concatenate(buckets or [np.zeros(0, np.uint64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(np.minimum(times, 2).astype(np.int8))], ["hash", "times"])

    counts = texts(documents).select("_text").mapInArrow(count, "hash long, times byte")
    repeated = saved(counts.groupBy("hash").agg(F.sum("times").alias("times")).where("times > 1").select("hash"), "repeated-buckets")
    return bloom.build(repeated, repeated.count())


def candidate_runs(documents: DataFrame) -> DataFrame:
    """The runs that lie in repeated buckets: _row, _text_hash, first, windows, bucket, run."""
    repeated = documents.sparkSession.sparkContext.broadcast(repeated_buckets(documents))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, owner = [], []
            for i, text in enumerate(batch.column("_text").to_pylist()):
                for part in runs(text):
                    kept = repeated.value.may_hold(part[2])
                    found.append(tuple(column[kept] for column in part[:4]))
                    owner.append(np.full(len(found[-1][0]), i))
            first, count, bucket, run = _joined(found, 4)
            rows = pa.array(np.concatenate(owner or [np.zeros(0, np.int64)]))
            arrays = [batch.column("_row").take(rows), batch.column("_text_hash").take(rows), pa.array(first.astype(np.int32))]
            arrays += [pa.array(count.astype(np.int8)), pa.array(bucket.view(np.int64)), pa.array(run.view(np.int64))]
            yield pa.RecordBatch.from_arrays(arrays, [*PLACE, "windows", "bucket", "run"])

    rows = _rows(documents).select("_row", "_text_hash", "_text")
    return rows.mapInArrow(find, "_row long, _text_hash int, first int, windows byte, bucket long, run long")


def ranked(found: DataFrame, name: str, extra: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Rank runs: those that an earlier equal run makes repeats, and the earliest of each kind where a bucket has several."""
    source = F.min(F.struct(*PLACE, "windows", *extra)).alias("source")
    # Written first, each aggregate is joined through an exchange of its own, in which Spark can split a hot key.
    kinds = saved(found.groupBy("bucket", "run").agg(source, F.count("*").alias("copies")), f"kinds-of-{name}")
    later = (
        found.join(kinds.where("copies > 1").select("bucket", "run", "source"), ["bucket", "run"])
        .where(F.struct(*PLACE) != F.struct(*[f"source.{c}" for c in PLACE]))
        .select(*PLACE, "windows")
    )
    mixed = kinds.groupBy("bucket").agg(F.count("*").alias("kinds")).where("kinds > 1").select("bucket")
    return later, kinds.join(saved(mixed, f"mixed-{name}"), "bucket").select("source.*")


def run_bytes(documents: DataFrame, sources: DataFrame) -> DataFrame:
    """The bytes of the given runs, read at their places: _row, _text_hash, first, windows, sample, data.

    A Bloom filter tells each document which of its runs are asked for; the few
    others that pass do no harm.
    """

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_place_hashes(*(batch.column(c).to_numpy() for c in PLACE)).view(np.int64))], ["hash"])

    places = saved(sources.select(*PLACE).mapInArrow(hashes, "hash long"), "asked-runs")
    asked = documents.sparkSession.sparkContext.broadcast(bloom.build(places, places.count()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owner, found, data = [], [], []
            rows, text_hashes = batch.column("_row").to_numpy(), batch.column("_text_hash").to_numpy()
            for i, text in enumerate(batch.column("_text").to_pylist()):
                for first, count, _, _, sample in runs(text):
                    kept = asked.value.may_hold(_place_hashes(rows[i : i + 1], text_hashes[i : i + 1], first))
                    found.append((first[kept], count[kept], sample[kept]))
                    owner.append(np.full(len(found[-1][0]), i))
                    data += [text[at : at + n + WINDOW_BYTES - 1] for at, n in zip(first[kept].tolist(), count[kept].tolist(), strict=True)]
            first, count, sample = _joined(found, 3)
            at = np.concatenate(owner or [np.zeros(0, np.int64)])
            arrays = [pa.array(rows[at]), pa.array(text_hashes[at]), pa.array(first.astype(np.int32))]
            arrays += [pa.array(count.astype(np.int8)), pa.array(sample.astype(np.int8)), pa.array(data, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, [*PLACE, "windows", "sample", "data"])

    rows = _rows(documents).select("_row", "_text_hash", "_text")
    return rows.mapInArrow(read, "_row long, _text_hash int, first int, windows byte, sample byte, data binary")


def shorter_runs(slices: DataFrame, size: int) -> DataFrame:
    """Cut runs into ones of at most ``size`` windows, at fixed distances from the sampled position.

    ``slices``: as ``run_bytes`` gives them, with from_window and to_window, the
    part of each run that is wanted.  Result: _row, _text_hash, first, windows,
    skipped (windows of the longer run before this one), bucket, run.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for low in range(0, whole.num_rows, SLICES_PER_STEP):
                batch = whole.slice(low, SLICES_PER_STEP)
                first, sample, begin, end = (batch.column(c).to_numpy().astype(np.int64) for c in ("first", "sample", "from_window", "to_window"))
                data = batch.column("data").to_pylist()
                hashes = ByteHashes(np.frombuffer(b"".join(data), np.uint8))
                offset = np.cumsum([0, *map(len, data)])[:-1]
                count = end - begin
                owner = np.repeat(np.arange(len(data)), count)
                window = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + begin[owner]
                block = (window - sample[owner]) // size
                heads = np.flatnonzero(np.diff(owner * 1000 + block, prepend=-(10**9)))
                length = np.diff(np.append(heads, len(owner)))
                owner, window, block = owner[heads], window[heads], block[heads]
                core = offset[owner] + sample[owner] + block * size  # where the full block's first window begins
                shared = hashes.of(core + size - 1, core + WINDOW_BYTES)
                begins = offset[owner] + window
                bytes_of_run = hashes.of(begins, begins + length + WINDOW_BYTES - 1)
                bucket, run = _mix(shared + block.astype(np.uint64)), _mix(bytes_of_run + (begins - core).astype(np.uint64))
                rows = pa.array(owner)
                arrays = [batch.column("_row").take(rows), batch.column("_text_hash").take(rows), pa.array((first[owner] + window).astype(np.int32))]
                arrays += [pa.array(length.astype(np.int8)), pa.array(window.astype(np.int8)), pa.array(bucket.view(np.int64)), pa.array(run.view(np.int64))]
                yield pa.RecordBatch.from_arrays(arrays, [*PLACE, "windows", "skipped", "bucket", "run"])

    return slices.mapInArrow(cut, "_row long, _text_hash int, first int, windows byte, skipped byte, bucket long, run long")


def later_windows(documents: DataFrame) -> DataFrame:
    """Windows whose bytes occurred earlier: _row, _text_hash and ``marks``, a list of (first, windows)."""
    later, sources = ranked(saved(candidate_runs(documents), "candidate-runs"), "runs")
    slices = saved(run_bytes(documents, sources), "run-bytes")
    all_windows = slices.select("*", F.lit(0).alias("from_window"), F.col("windows").alias("to_window"))
    short = saved(shorter_runs(all_windows, SHORT_RUN), "short-runs")
    later_short, sources = ranked(short, "short-runs", ["skipped"])
    asked = sources.select("_row", "_text_hash", (F.col("first") - F.col("skipped")).alias("first"), F.col("skipped").alias("from_window"), (F.col("skipped") + F.col("windows")).alias("to_window"))
    single = saved(shorter_runs(slices.join(asked, list(PLACE)), 1), "single-windows")
    marks = later.union(later_short).union(ranked(single, "windows")[0])
    return marks.groupBy("_row", "_text_hash").agg(F.collect_list(F.struct("first", "windows")).alias("marks"))


def covered(length: int, first: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Which bytes lie in a marked window."""
    change = np.bincount(first, minlength=length + 1)
    change -= np.bincount(first + windows + (WINDOW_BYTES - 1), minlength=length + 1)
    return np.cumsum(change[:-1]) > 0


def split_by_marks(rows: DataFrame, marks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose texts may have marks, compressed for the join that brings these, and all others as they are.

    ``marks`` has the columns _row and _text_hash.  A Bloom filter tells the
    rows apart; each is in exactly one part, and all with marks in the first.
    """
    key = F.xxhash64("_row", "_text_hash")
    marked = rows.sparkSession.sparkContext.broadcast(bloom.build(marks.select(key.alias("hash")), marks.count()))

    def chosen(batch: pa.RecordBatch, with_marks: bool) -> pa.RecordBatch:
        held = marked.value.may_hold(batch.column("_key").to_numpy().view(np.uint64))
        return batch.filter(pa.array(held == with_marks)).drop_columns("_key")

    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for whole in batches:
            batch = chosen(whole, True)
            small = pa.array(map(compress, batch.column("_text").to_pylist()), pa.binary())
            yield batch.set_column(batch.schema.get_field_index("_text"), "_text", small)

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield chosen(batch, False)

    keyed = rows.withColumn("_key", key)
    return keyed.mapInArrow(shrink, rows.schema), keyed.mapInArrow(others, rows.schema)


def remove_later_copies(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Remove every byte covered by a 100-byte string that also starts earlier.

    Earlier means in a document with a smaller doc_id, or before it in the same
    one; overlapping strings count, and all are judged on the input.  One row
    per input row: doc_id, the columns named in ``keep``, n_bytes, n_removed,
    n_spans (maximal removed runs) and kept (binary, as a cut may fall inside a
    character).  Null texts are empty.  Rows equal in doc_id and text count as
    one document; texts without a doc_id are ordered by a hash of theirs.
    """
    marks = saved(later_windows(documents).withColumnRenamed("marks", "_marks"), "marked-windows")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expand = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            sizes, removed, spans, kept = [], [], [], []
            for text, marked in zip(map(expand, batch.column("_text").to_pylist()), batch.column("_marks"), strict=True):
                gone = np.zeros(0, bool)
                if marked.is_valid:
                    gone = covered(len(text), *(a.to_numpy() for a in marked.values.flatten()))
                sizes.append(len(text))
                removed.append(int(gone.sum()))
                spans.append(int(gone[:1].sum() + (gone[1:] > gone[:-1]).sum()))
                kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes() if removed[-1] else text)
            names = ["doc_id", *keep]
            counts = [pa.array(c, pa.int64()) for c in (sizes, removed, spans)]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), *counts, pa.array(kept, pa.binary())], [*names, "n_bytes", "n_removed", "n_spans", "kept"])

    schema = f"{fields(documents, keep)}, n_bytes long, n_removed long, n_spans long, kept binary"
    marked, others = split_by_marks(_rows(documents, keep), marks)
    whole = others.select("doc_id", *keep, F.octet_length("_text").cast("long").alias("n_bytes"), *[F.lit(0).cast("long").alias(c) for c in ("n_removed", "n_spans")], F.col("_text").alias("kept"))
    return marked.join(marks, ["_row", "_text_hash"], "left").mapInArrow(remove, schema).union(whole)
