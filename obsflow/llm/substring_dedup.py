"""Find and remove long word spans that occur more than once in a corpus.

A span counts as repeated if a window of ``window`` words occurs at two places
or more.  Every window is assigned to one of its k-mers, the one with the
smallest hash; since that depends on the window's words alone, equal windows
have equal k-mers.  These k-mers are the edges of a sparse De Bruijn graph.
Consecutive windows with the same k-mer form a path, and the corpus is reduced
to one row per path:

- a k-mer that occurs once cannot lie in a repeated window: its path is unique;
- a k-mer that all its occurrences continue alike does not branch: its path is
  compacted and repeated as a whole;
- at a branching k-mer, the windows of its different paths are compared one by
  one.

One occurrence of every repeated path is read again at its source coordinates,
and each other one counts as repeated only if its own words prove the same.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.llm.storage import fields, saved, small_batches, texts

WINDOW_WORDS = 35
KMER_WORDS = 8
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
ROW = ("_row", "_text_hash")

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
LOW_HALF = np.uint64(0xFFFFFFFF)
MIXER = np.uint64(0xFF51AFD7ED558CCD)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all others."""
    for _ in range(2):
        x = (x ^ (x >> np.uint64(32))) * MIXER
    return x ^ (x >> np.uint64(29))


class SpanHashes:
    """Hashes of any spans of one text's words, from running sums."""

    def __init__(self, words: list[bytes]) -> None:
        n = len(words)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, n)
        powers = np.cumprod(np.full(n, BASE)) if n else hashes
        self.inverse = np.cumprod(np.concatenate(([np.uint64(1)], np.full(n, INVERSE))))
        self.sums = np.concatenate(([np.uint64(0)], np.cumsum(hashes * powers)))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts])


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :])


def paths(words: list[bytes], window: int, kmer: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The paths of a text: first window, number of windows, k-mer hash, hash of the path's words."""
    if len(words) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    spans = SpanHashes(words)
    at = np.arange(len(words) - kmer + 1)
    grams = spans.of(at, at + kmer)
    ranked = (grams & ~LOW_HALF) | at.astype(np.uint64)  # by hash, then by place
    anchors = (_sliding_min(ranked, window - kmer + 1) & LOW_HALF).astype(np.int64)
    first = np.concatenate(([0], np.flatnonzero(np.diff(anchors)) + 1))
    count = np.diff(np.concatenate((first, [len(anchors)])))
    place = (anchors[first] - first).astype(np.uint64)
    path = _mix(spans.of(first, first + count + window - 1) + place)
    return first, count, grams[anchors[first]].view(np.int64), path.view(np.int64)


def _rows(documents: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``texts`` with row and text_hash, which tell texts apart even where doc_id is null or repeated."""
    whole = texts(documents, keep)
    return whole.withColumns({"_row": F.coalesce("doc_id", F.xxhash64("_text")).cast("long"), "_text_hash": F.hash("_text")})


def corpus_paths(documents: DataFrame, window: int, kmer: int) -> DataFrame:
    """One row per path of each document: _row, _text_hash, first, windows, kmer, path."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found = [paths(text.split(), window, kmer) for text in batch.column("_text").to_pylist()]
            columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 4
            times = [len(f[0]) for f in found]
            rows = [pa.array(np.repeat(batch.column(c).to_numpy(), times)) for c in ROW]
            arrays = [*rows, *(pa.array(c.astype(np.int32)) for c in columns[:2]), *map(pa.array, columns[2:])]
            yield pa.RecordBatch.from_arrays(arrays, [*ROW, "first", "windows", "kmer", "path"])

    return _rows(documents).mapInArrow(find, "_row long, _text_hash int, first int, windows int, kmer long, path long")


def span_digests(words: list[bytes], first: np.ndarray, windows: np.ndarray, window: int) -> np.ndarray:
    """Digests of the words of some paths, read at their places; independent of the hashes that found the paths."""
    ends = first + windows + window - 1
    spans = (b" ".join(words[a:b]) for a, b in zip(first.tolist(), ends.tolist(), strict=True))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, spans), np.uint64, len(first)).view(np.int64)


def _source_words(documents: DataFrame, sources: DataFrame, window: int) -> DataFrame:
    """The source occurrences of paths, read from their documents.

    ``sources``: _row, _text_hash, first, windows, kmer, path, copies, branches.
    Result: kmer, path, branches, copies, place and words.  At place -1, words is
    the digest of the whole path; a path of a branching k-mer also has a row for
    each of its windows, with the window's hash.
    """
    columns = ["first", "windows", "kmer", "path", "copies", "branches"]
    asked = sources.groupBy(*ROW).agg(F.collect_list(F.struct(*columns)).alias("asked"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            out: list[tuple[np.ndarray, ...]] = []
            lists = batch.column("asked")
            for i, text in enumerate(batch.column("_text").to_pylist()):
                first, windows, kmer, path, copies, branches = (a.to_numpy(zero_copy_only=False) for a in lists[i].values.flatten())
                words = text.split()
                digests = span_digests(words, first, windows, window)
                out.append((kmer, path, branches, copies, np.full(len(first), -1, np.int32), digests))
                if branches.any():
                    first, windows, kmer, path, copies = (a[branches] for a in (first, windows, kmer, path, copies))
                    owner = np.repeat(np.arange(len(first)), windows)
                    place = np.arange(len(owner)) - (np.cumsum(windows) - windows)[owner]
                    start = first[owner] + place
                    hashes = SpanHashes(words).of(start, start + window).view(np.int64)
                    out.append((kmer[owner], path[owner], np.ones(len(owner), bool), copies[owner], place.astype(np.int32), hashes))
            arrays = [pa.array(np.concatenate(c)) for c in zip(*out, strict=True)]
            if arrays:
                yield pa.RecordBatch.from_arrays(arrays, ["kmer", "path", "branches", "copies", "place", "words"])

    return (
        _rows(documents)
        .join(asked, list(ROW))
        .select("_text", "asked")
        .mapInArrow(read, "kmer long, path long, branches boolean, copies long, place int, words long")
    )


def repeated_windows(documents: DataFrame, window: int = WINDOW_WORDS, kmer: int = KMER_WORDS) -> DataFrame:
    """Where repeated windows begin: _row, _text_hash and ``marks``, a list of (first, windows, repeated, digest).

    Each mark is a path of ``windows`` windows from word ``first`` on.  Bit i of
    ``repeated`` stands for the window that begins at word ``first`` + i.  A
    mark holds only if the path's words have that digest (``span_digests``).
    Documents without a repeated window have no row.
    """
    if not kmer <= window < kmer + 64:
        raise ValueError("a window must hold 1 to 64 k-mers")
    found = saved(corpus_paths(documents, window, kmer), "paths")
    # Written first, each aggregate below is joined through an exchange of its own, in which Spark can split a hot key.
    kmers = (
        found.groupBy("kmer")
        .agg(F.count("*").alias("copies"), F.min("path").alias("least"), F.max("path").alias("most"))
        .where("copies > 1")
        .select("kmer", F.expr("least != most").alias("branches"))
    )
    repeated = saved(found.join(saved(kmers, "repeated-kmers"), "kmer"), "repeated-paths")
    sources = repeated.groupBy("kmer", "path", "branches").agg(
        F.count("*").alias("copies"), F.min(F.struct(*ROW, "first", "windows")).alias("source")
    )
    sources = sources.select("source.*", "kmer", "path", "copies", "branches")
    words = saved(_source_words(documents, sources, window), "source-words")

    windows = words.where("place >= 0")
    shared = windows.groupBy("kmer", "words").agg(F.sum("copies").alias("copies")).where("copies > 1").drop("copies")
    bits = (
        windows.join(saved(shared, "shared-windows"), ["kmer", "words"])
        .groupBy("kmer", "path")
        .agg(F.bit_or(F.expr("shiftleft(1L, place)")).alias("repeated"))
    )
    # A document row that is repeated as a whole is read once for each copy.
    whole = words.where("place < 0").groupBy("kmer", "path").agg(F.min("branches").alias("branches"), F.min("words").alias("digest"))
    # All windows of a path are repeated where its k-mer does not branch.
    judged = whole.join(bits, ["kmer", "path"], "left").where("repeated is not null or not branches")
    judged = saved(judged.select("kmer", "path", "digest", F.coalesce("repeated", F.lit(-1)).alias("repeated")), "judged-paths")
    mask: Column = F.when(F.col("windows") < 64, F.expr("shiftleft(1L, windows) - 1")).otherwise(F.lit(-1).cast("long"))
    mark = F.struct("first", "windows", F.col("repeated").bitwiseAND(mask).alias("repeated"), "digest")
    return repeated.drop("branches").join(judged, ["kmer", "path"]).groupBy(*ROW).agg(F.collect_set(mark).alias("marks"))


def covered(n_words: int, first: np.ndarray, windows: np.ndarray, window: int) -> np.ndarray:
    """Which words lie in a marked window."""
    row, bit = np.nonzero((windows[:, None].view(np.uint64) >> np.arange(64, dtype=np.uint64)) & np.uint64(1))
    change = np.zeros(n_words + 1, np.int64)
    np.add.at(change, first[row] + bit, 1)
    np.add.at(change, first[row] + bit + window, -1)
    return np.cumsum(change[:-1]) > 0


def without_words(text: bytes, gone: np.ndarray) -> bytes:
    """A text without some of its words, the layout of the others unchanged."""
    starts = [word.start() for word in WORD.finditer(text)]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], gone, [True])).astype(np.int8))).tolist()
    starts.append(len(text))
    return b"".join(text[starts[a] : starts[b]] for a, b in zip(edges[::2], edges[1::2], strict=True))


def remove_repeats(
    documents: DataFrame, window: int = WINDOW_WORDS, kmer: int = KMER_WORDS, keep: Sequence[str] = ()
) -> DataFrame:
    """Remove every word that lies in a repeated window of ``window`` words.

    One row per input row: doc_id, the columns named in ``keep``, n_words,
    n_removed and kept_text (null and empty texts have no words).  All
    occurrences are removed, the first included, and windows are judged on the
    input texts.
    """
    marks = repeated_windows(documents, window, kmer).withColumnRenamed("marks", "_marks")

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            marked = batch.column("_marks")
            counts, removed, kept = [], [], []
            for i, text in enumerate(batch.column("_text").to_pylist()):
                words = text.split()
                counts.append(len(words))
                removed.append(0)
                if marked[i].is_valid:
                    first, windows, repeated, digest = (a.to_numpy() for a in marked[i].values.flatten())
                    same = span_digests(words, first, windows, window) == digest
                    gone = covered(counts[-1], first[same], repeated[same], window)
                    removed[-1] = int(gone.sum())
                    text = without_words(text, gone) if removed[-1] else text
                kept.append(text)
            names = ["doc_id", *keep]
            made = [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), *made], [*names, "n_words", "n_removed", "kept_text"])

    schema = f"{fields(documents, keep)}, n_words long, n_removed long, kept_text string"
    return _rows(documents, keep).join(marks, list(ROW), "left").mapInArrow(remove, schema)
