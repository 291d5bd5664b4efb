"""Group spelling variants: words at one edit from a far more frequent one.

Every word's edits are generated as hashes and probed against Bloom filters of
the vocabulary, one for each word length.  Only the edits that pass become text
and are looked up in the vocabulary itself, which removes false positives.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm import bloom
from obsflow.llm.storage import saved, texts

MIN_CHARACTERS = 6
MIN_OCCURRENCES = 5
#: A form is so many times as frequent as its variant.
FORM_RATIO = 5
COUNTED_WORDS = 500_000
WORDS_PER_STEP = 4096

#: A word's characters in Latin-1, one byte each: lower-case a-z, and U+00C0 to U+00FF as they are.
ALPHABET = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint64)
LETTERS = bytes(c | 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))

BASE = 0x9E3779B97F4A7C15
INVERSE = np.uint64(pow(BASE, -1, 1 << 64))
MIXER = np.uint64(0xFF51AFD7ED558CCD)

Change = Callable[[int | None, list[bytes]], dict[int, bytes]]


def split_words(text: bytes) -> list[bytes]:
    """The runs of letters of a UTF-8 text, as lower-case Latin-1."""
    return text.decode().encode("latin-1", "replace").translate(LETTERS).split()


def count_words(documents: DataFrame, change: Change | None = None) -> DataFrame:
    """How often each word of at least six characters occurs: word, n.

    ``change`` may replace words of one document, given its doc_id and distinct
    words: it returns the new word by the old one's place.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            long = {w: n for w, n in total.items() if len(w) >= MIN_CHARACTERS and n}
            words = pa.array([w.decode("latin-1") for w in long], pa.string())
            total.clear()
            return pa.RecordBatch.from_arrays([words, pa.array(long.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("_text").to_pylist(), strict=True):
                words = split_words(text)
                total.update(words)
                if change and words:
                    distinct = list(set(words))
                    for place, new in change(doc_id, distinct).items():
                        times = words.count(distinct[place])
                        total[distinct[place]] -= times
                        total[new] += times
                if len(total) > COUNTED_WORDS:
                    yield counted()
        yield counted()

    counts = texts(documents).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= MIN_OCCURRENCES)


def drop_letters(one_in: int) -> Change:
    """Spelling errors at a fixed rate: of about one in so many words of a document, one letter is left out.

    A checksum of the document's id and the word decides, so a word is always
    misspelt alike in one document.
    """

    def change(doc_id: int | None, words: list[bytes]) -> dict[int, bytes]:
        start = zlib.crc32(f"{'' if doc_id is None else doc_id}:".encode())
        encoded = [w if w.isascii() else w.decode("latin-1").encode() for w in words]
        sums = np.fromiter(map(zlib.crc32, encoded, repeat(start)), np.int64, len(words))
        changed = {}
        for place in np.flatnonzero(sums % one_in == 0).tolist():
            word, at = words[place], int(sums[place]) % len(words[place])
            changed[place] = word[:at] + word[at + 1 :]
        return changed

    return change


def _mix(x: np.ndarray) -> np.ndarray:
    for shift in (32, 29):
        x = (x ^ (x >> np.uint64(shift))) * MIXER
    return x ^ (x >> np.uint64(32))


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length together: their places, and their characters as one row each."""
    encoded = [w.encode("latin-1") for w in words]
    lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
    for length in np.unique(lengths).tolist():
        places = np.flatnonzero(lengths == length)
        for i in range(0, len(places), WORDS_PER_STEP):
            some = places[i : i + WORDS_PER_STEP]
            yield some, np.frombuffer(b"".join([encoded[p] for p in some.tolist()]), np.uint8).reshape(len(some), length)


def _powers(length: int) -> np.ndarray:
    steps = np.full(length, BASE, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def word_hashes(characters: np.ndarray) -> np.ndarray:
    """A hash of each row of characters; changing one changes the sum behind it by a known amount."""
    return _mix((characters.astype(np.uint64) * _powers(characters.shape[1])).sum(axis=1, dtype=np.uint64))


def edits(characters: np.ndarray, filters: dict[int, bloom.BloomFilter]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The deletions and replacements of words that may be words: places in the batch, characters.

    Insertions are the deletions of the longer word, and of two words that
    differ by a replacement, the one with the smaller character finds the other.
    """
    length = characters.shape[1]
    powers = _powers(length)
    values = characters.astype(np.uint64)
    parts = values * powers
    sums = parts.sum(axis=1, dtype=np.uint64)
    before = np.zeros(len(values), np.uint64)
    for at in range(length):
        if length - 1 in filters:
            fewer = before + (sums - before - parts[:, at]) * INVERSE
            found = filters[length - 1].may_hold(_mix(fewer))
            if at:  # of equal neighbours, only the first one is deleted
                found &= characters[:, at] != characters[:, at - 1]
            rows = np.flatnonzero(found)
            yield rows, np.delete(characters[rows], at, axis=1)
        if length in filters:
            other = sums[:, None] + (ALPHABET[None, :] - values[:, at, None]) * powers[at]
            found = (ALPHABET[None, :] > values[:, at, None]) & filters[length].may_hold(_mix(other))
            rows, letters = np.nonzero(found)
            replaced = characters[rows]
            replaced[:, at] = ALPHABET[letters]
            yield rows, replaced
        before = before + parts[:, at]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced character, in both directions.

    ``vocabulary``: word, n.  Result: word, n, near, near_n.
    """

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, characters in _by_length(batch.column("word").to_pylist()):
                found = pa.array(word_hashes(characters).view(np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), characters.shape[1], np.int32)), found], ["length", "hash"])

    keys = saved(vocabulary.select("word").mapInArrow(hashes, "length int, hash long"), "word-hashes")
    # One filter for each length up to 32, and one for each further power of two: a bounded number.
    shard = F.when(F.col("length") <= 32, F.col("length")).otherwise(F.ceil(F.log2("length")).cast("int") + 32)
    sizes = {row.shard: (row.n, row.lengths) for row in keys.groupBy(shard.alias("shard")).agg(F.count("*").alias("n"), F.collect_set("length").alias("lengths")).collect()}
    filters: dict[int, bloom.BloomFilter] = {}
    for number, (n, lengths) in sizes.items():
        filters |= dict.fromkeys(lengths, bloom.build(keys.where(shard == number), n))
    shared = vocabulary.sparkSession.sparkContext.broadcast(filters)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, characters in _by_length(batch.column("word").to_pylist()):
                for rows, found in edits(characters, shared.value):
                    if len(rows):
                        length = found.shape[1]
                        data = found.tobytes().decode("latin-1")
                        near = pa.array([data[i : i + length] for i in range(0, len(data), length)], pa.string())
                        asking = batch.take(pa.array(places[rows]))
                        yield pa.RecordBatch.from_arrays([*asking.columns, near], ["word", "n", "near"])

    asked = vocabulary.select("word", "n").repartition("word").mapInArrow(probe, "word string, n long, near string")
    known = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    pairs = saved(asked.join(known, "near").select("word", "n", "near", "near_n"), "near-words")
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``forms`` (word, form) with ``root``, the last word that forms lead to from each one.

    Each round doubles the steps followed.  A form is several times as frequent
    as its word, so there are no cycles and few rounds.
    """
    steps = saved(forms.where("form is not null").select("word", F.col("form").alias("root")), "form-steps")
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = saved(steps.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "form-steps")
        steps = further.select("word", "root")
        if further.where("moved").isEmpty():
            return forms.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(documents: DataFrame, change: Change | None = None) -> DataFrame:
    """Each frequent word with its more frequent form: word, form, root, n, n_near, form_n.

    Words are runs of Latin letters of at least six characters that occur five
    times or more in all texts; null texts have none.  A word's form is the
    most frequent word at one edit from it, if that is at least five times as
    frequent (ties: the first in code-point order), and its root the last form
    of the chain.  See ``count_words`` for ``change``.
    """
    vocabulary = saved(count_words(documents, change), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best)
    joined = vocabulary.join(saved(near, "nearest-words"), "word", "left")
    is_form = -F.col("best.rank") >= FORM_RATIO * F.col("n")
    forms = joined.select(
        "word", F.when(is_form, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, -F.col("best.rank")).alias("form_n")
    )
    return follow_forms(saved(forms, "forms")).select("word", "form", "root", "n", "n_near", "form_n")
