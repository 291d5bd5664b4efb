"""Align the tokens of two tokenizers over a corpus.

The byte offsets where tokens of both end cut a text into groups.  Most groups
hold one token of each tokenizer with the same bytes; these are counted in one
vector as long as the first vocabulary, through a table made beforehand that
maps its ids to the other's ids of the same bytes.  Links of other groups are
counted as pairs of ids.  The counts of the most frequent ones are sent to every
task, so only rare links are shuffled once more to be looked up.

Neither tokenizer's tokens reach over the beginning of a word, a space before
another character, so texts are cut there and each distinct word is encoded and
aligned once, and remembered up to a fixed number of bytes.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm.storage import saved, texts

FIRST_FILE = "byte_bpe_50k.json"
SECOND_FILE = "piece_bpe_32k.model"
REMEMBERED_BYTES = 160 << 20
ENTRY_BYTES = 420
WORDS_PER_CALL = 2000
TEXTS_PER_CALL = 500
#: So many links at most are looked up in memory, about 25 MB.
FREQUENT_LINKS = 1 << 20

WORD_START = re.compile(r"(?<! ) (?=\S)")
#: Where a text does not simply consist of words with one space between them.
UNEVEN = re.compile(r"^ | \s| \Z")
SPACE_MARK = "▁"

Word = tuple[str, bytes, bytes, bytes]  # groups as text, the four counts, ids of equal tokens, other links
NOTHING = np.zeros(0, np.int64)


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary: printable ones for themselves, then U+0100 onward."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Aligner:
    """Aligns words with a byte-level BPE (a tokenizers file) and a sentencepiece model."""

    def __init__(self, first: str, second: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        import sentencepiece
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_file(first)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_file=second)
        letters = byte_letters()
        vocabulary = self.first.get_vocab()
        self.bytes_a = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes_a[i] = bytes(map(letters.get, token)) if set(token) <= letters.keys() else token.encode()
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces):
            raise ValueError(f"{second}: some tokens reach over the beginning of a word")
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace(SPACE_MARK, " ").encode() for i, piece in enumerate(pieces)
        ]
        self.lengths = [np.array(list(map(len, tokens)), np.int64) for tokens in (self.bytes_a, self.bytes_b)]
        by_bytes = {data: i for i, data in reversed(list(enumerate(self.bytes_b)))}
        self.same = np.array([by_bytes.get(data, -1) for data in self.bytes_a], np.int64)
        self.known: dict[str, Word | None] = {}
        self.room = REMEMBERED_BYTES

    def align(self, words: list[str]) -> list[Word | None]:
        """The alignment of each word with a space before it; None if its tokens do not give back these bytes."""
        text = " ".join(words)
        data = f" {text}".encode()
        a = np.array(self.first.encode(f" {text}", add_special_tokens=False).ids, np.int64)
        b = np.array(self.second.encode(text), np.int64)
        if b"".join(map(self.bytes_a.__getitem__, a.tolist())) != data or b"".join(map(self.bytes_b.__getitem__, b.tolist())) != data:
            return [None] if len(words) == 1 else [self.align([word])[0] for word in words]
        ends_a, ends_b = np.cumsum(self.lengths[0][a]), np.cumsum(self.lengths[1][b])
        # Between two neighbouring token ends of either side lies one link.
        cuts = np.union1d(ends_a, ends_b)
        link_a, link_b = np.searchsorted(ends_a, cuts), np.searchsorted(ends_b, cuts)
        groups = np.intersect1d(ends_a, ends_b)
        group_a, group_b, group_link = (np.searchsorted(groups, ends) for ends in (ends_a, ends_b, cuts))
        single = (np.bincount(group_link) == 1)[group_link]
        ids_a, ids_b = a[link_a], b[link_b]
        equal = single & (self.same[ids_a] == ids_b)
        codes = (ids_a << 32) | ids_b
        # The text of the groups: ids of both sides in order of group, side and place, each followed by its separator.
        last_a = np.append(np.diff(group_a) > 0, True)
        last_b = np.append(np.diff(group_b) > 0, True)
        order = np.argsort(np.concatenate((2 * group_a, 2 * group_b + 1)), kind="stable")
        ids = list(map(str, np.concatenate((a, b))[order].tolist()))
        marks = np.concatenate((last_a, 2 * last_b))[order].tolist()
        told = [number + ",|;"[mark] for number, mark in zip(ids, marks, strict=True)]
        word_ends = np.cumsum([len(word.encode()) + 1 for word in words])
        to_a, to_b, to_group, to_link = (np.searchsorted(ends, word_ends, side="right") for ends in (ends_a, ends_b, groups, cuts))
        counts = np.diff(np.stack((to_a, to_b, to_group, to_link)), axis=1, prepend=0).T.astype("<i8")
        equal_ids, other_codes = ids_a[equal].astype("<i8").tobytes(), codes[~equal].astype("<i8").tobytes()
        to_equal = np.concatenate(([0], np.cumsum(equal)))[to_link]
        to_told, equal_at, other_at = (np.concatenate(([0], at)).tolist() for at in (to_a + to_b, 8 * to_equal, 8 * (to_link - to_equal)))
        return [
            ("".join(told[to_told[i] : to_told[i + 1]]), counts[i].tobytes(), equal_ids[equal_at[i] : equal_at[i + 1]], other_codes[other_at[i] : other_at[i + 1]])
            for i in range(len(words))
        ]

    def _look_up(self, words: set[str]) -> dict[str, Word | None]:
        plain = [w for w in words if not w[0].isspace() and w[-1] != " " and SPACE_MARK not in w]
        found = {w: self.align([w])[0] for w in words.difference(plain)}
        for i in range(0, len(plain), WORDS_PER_CALL):
            some = plain[i : i + WORDS_PER_CALL]
            found.update(zip(some, self.align(some), strict=True))
        return found

    def texts(self, some: list[str]) -> Iterator[list[Word | None]]:
        """The alignments of each text's words, in order.

        New words stay remembered while there is room; frequent ones come early.
        """
        split = [split_words(text) for text in some]
        new = self._look_up(set().union(*split).difference(self.known))
        self.known.update(new)
        for words in split:
            yield list(map(self.known.__getitem__, words))
        size = sum(len(w) + (sum(map(len, found)) if found else 0) for w, found in new.items()) + ENTRY_BYTES * len(new)
        if size <= self.room:
            self.room -= size
        else:
            for word in new:
                del self.known[word]


def split_words(text: str) -> list[str]:
    """The words of a text with a space before it, each without the space that it begins with."""
    if not UNEVEN.search(text):
        return text.split(" ") if text else []
    before, *words = WORD_START.split(f" {text}")
    return [before[1:], *words] if before else words


@lru_cache(maxsize=1)
def aligner(first: str, second: str) -> Aligner:
    """This Python process's aligner for two tokenizer files."""
    return Aligner(first, second)


def _sums(values: np.ndarray, lists: pa.ListArray) -> np.ndarray:
    """The sum of the values of each list."""
    ends = np.concatenate(([0], np.cumsum(values)))
    offsets = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    return ends[offsets[1:]] - ends[offsets[:-1]]


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate(([0], np.cumsum(list(map(len, parts))))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([NOTHING, *parts])))


ALIGNED = "doc_id long, row long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
LINKS = "same array<long>, same_times array<long>, other array<long>, other_times array<long>"


def aligned_documents(documents: DataFrame, first: str, second: str) -> DataFrame:
    """Each text's counts, a digest of its groups, and its distinct links with how often each occurs.

    ``same`` lists first ids linked to the token of the same bytes, ``other``
    all further links as first id * 2^32 + second id.
    """
    names = [field.split()[0] for field in f"{ALIGNED}, {LINKS}".split(", ")]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for whole in batches:
            for i in range(0, whole.num_rows, TEXTS_PER_CALL):
                batch = whole.slice(i, TEXTS_PER_CALL)
                counts, digests, links = [], [], []
                for words in aligner(first, second).texts([text.decode() for text in batch.column("_text").to_pylist()]):
                    told, numbers, same, other = ("", b"", b"", b"") if not words or None in words else map(_join, zip(*words, strict=True))
                    counts.append(np.frombuffer(numbers, np.int64).reshape(-1, 4).sum(axis=0))
                    digests.append(hashlib.sha256(told[:-1].encode()).hexdigest() if told else "")
                    links.append([c for ids in (same, other) for c in np.unique(np.frombuffer(ids, np.int64), return_counts=True)])
                columns = [batch.column("doc_id"), pa.array(np.arange(row, row + batch.num_rows))]
                columns += [pa.array(c) for c in np.stack(counts).T] + [pa.array(digests, pa.string())]
                row += batch.num_rows
                yield pa.RecordBatch.from_arrays([*columns, *map(_lists, zip(*links, strict=True))], names)

    return texts(documents).mapInArrow(align, f"{ALIGNED}, {LINKS}")


def _join(parts: tuple) -> str | bytes:
    return parts[0][:0].join(parts)


def link_counts(aligned: DataFrame, same: np.ndarray) -> DataFrame:
    """How often each pair of ids is linked in the corpus: code, second, n, and whether both have the same bytes.

    Links of equal tokens are summed in one vector per task.
    """

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(len(same), np.int64)
        for batch in batches:
            ids, times = (batch.column(c).flatten().to_numpy() for c in ("same", "same_times"))
            vector += np.bincount(ids, times, len(same)).astype(np.int64)
        ids = np.flatnonzero(vector)
        yield pa.RecordBatch.from_arrays([pa.array((ids << 32) | same[ids]), pa.array(vector[ids])], ["code", "n"])

    equal = aligned.select("same", "same_times").mapInArrow(total, "code long, n long").withColumn("equal", F.lit(True))
    other = aligned.select(F.explode(F.arrays_zip("other", "other_times")).alias("link")).select(
        F.col("link.other").alias("code"), F.col("link.other_times").alias("n"), F.lit(False).alias("equal")
    )
    counts = equal.union(other).groupBy("code").agg(F.sum("n").alias("n"), F.max("equal").alias("equal"))
    return counts.withColumn("second", F.col("code").bitwiseAND((1 << 32) - 1))


def frequent_from(links: DataFrame, most: int) -> int:
    """The least count ``n`` that at most ``most`` links reach."""
    tally = links.groupBy("n").agg(F.count("*").alias("links")).toArrow()
    n, times = (tally[c].to_numpy() for c in ("n", "links"))
    order = np.argsort(-n)
    return int(n[order][np.cumsum(times[order]) <= most].min(initial=np.iinfo(np.int64).max))


def align_tokenizers(documents: DataFrame, first: str | None = None, second: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers correspond in each text and in the corpus.

    Per input row: doc_id; n_a, n_b (tokens); n_groups; n_links (pairs of
    tokens whose bytes overlap); n_best (links to which no first id is linked
    more often, corpus-wide, with the same second id); count_sum (over the
    links, how often their ids are linked corpus-wide); groups_sha256 (of the
    ids, as ``a1,a2|b1;a3|b2,b3``).  The first tokenizer reads the text with a
    space before it, the second adds one.  Null and empty texts, and those that
    a tokenizer changes, have no tokens: zeros and an empty digest.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    first, second = first or os.path.join(folder, FIRST_FILE), second or os.path.join(folder, SECOND_FILE)
    same = aligner(first, second).same
    aligned = saved(aligned_documents(documents, first, second), "aligned-documents")
    counts = saved(link_counts(aligned, same), "link-counts")
    # Both reach the driver as one number for each entry of a vocabulary.
    equal = np.zeros(len(same), np.int64)
    highest = counts.groupBy("second").agg(F.max("n").alias("most"))
    of_second = highest.toArrow()
    most = np.zeros(max([*of_second["second"].to_pylist(), same.max()]) + 1, np.int64)
    most[of_second["second"].to_numpy()] = of_second["most"].to_numpy()
    of_equal = counts.where("equal").select("code", "n").toArrow()
    equal[of_equal["code"].to_numpy() >> 32] = of_equal["n"].to_numpy()
    best = equal == most[same]

    told = saved(counts.join(F.broadcast(highest), "second").select("code", "n", (F.col("n") == F.col("most")).alias("best")), "rated-links")
    least = frequent_from(told, FREQUENT_LINKS)
    table = told.where(F.col("n") >= least).toArrow().sort_by("code")
    # A last entry that no link has, so that every search ends at one.
    codes, times_linked, best_linked = (np.append(table[c].to_numpy(), last) for c, last in (("code", np.iinfo(np.int64).max), ("n", 0), ("best", False)))
    frequent = documents.sparkSession.sparkContext.broadcast((codes, times_linked.astype(np.int64), best_linked.astype(bool)))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, linked, best_link = frequent.value
        for batch in batches:
            lists, others = batch.column("same"), batch.column("other")
            ids, times, other, other_times = (batch.column(c).flatten().to_numpy() for c in ("same", "same_times", "other", "other_times"))
            at = np.searchsorted(codes, other)
            rare = codes[at] != other
            found = np.where(rare, 0, other_times)
            sums = [
                pa.array(_sums(times * of_same, lists) + _sums(found * of_other[at], others))
                for of_same, of_other in ((best[ids], best_link), (equal[ids], linked))
            ]
            offsets = pa.array(np.concatenate(([0], np.cumsum(_sums(rare, others)))).astype(np.int32))
            rest = [pa.ListArray.from_arrays(offsets, pa.array(values[rare])) for values in (other, other_times)]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *sums, *rest], [*kept, "n_best", "count_sum", "rare", "rare_times"])

    kept = [field.split()[0] for field in ALIGNED.split(", ")]
    schema = f"{ALIGNED}, n_best long, count_sum long, rare array<long>, rare_times array<long>"
    rated = saved(aligned.mapInArrow(rate, schema), "rated-documents")
    rare = rated.select("row", F.explode(F.arrays_zip("rare", "rare_times")).alias("link")).select("row", F.col("link.rare").alias("code"), F.col("link.rare_times").alias("times"))
    rest = rare.join(told.where(F.col("n") < least), "code").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("rare_best"), F.sum(F.col("times") * F.col("n")).alias("rare_sum")
    )
    zero = F.lit(0).cast("long")
    return rated.join(rest, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("rare_best", zero)).alias("n_best"),
        (F.col("count_sum") + F.coalesce("rare_sum", zero)).alias("count_sum"),
        "groups_sha256",
    )
