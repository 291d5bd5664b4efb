"""Near-duplicate documents by SimHash fingerprints at a small Hamming distance.

Links are found by joining a binary trie of the fingerprints with itself.  Node
pairs descend together, eight levels a step; a pair is dropped as soon as its
two bit paths differ in more bits than allowed.  To begin with few pairs, the
fingerprint is cut into blocks and stored in one trie for each choice of blocks
that may come first: two near fingerprints agree in all the first blocks of at
least one trie, so each trie is only descended from equal nodes below them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm.components import connected_components
from obsflow.llm.storage import fields, saved, small_batches, texts

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
BLOCK_BITS = 16
LEVELS = 8

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
LANES = np.uint64(0x0101010101010101)


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles; 0 if it has no word."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    spans = zip(starts[: 1 - shingle_words or None].tolist(), ends[shingle_words - 1 :].tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], np.uint64)
    # Each byte of a lane counts one bit of up to 255 hashes.
    lanes = (hashes[:, None] >> np.arange(8, dtype=np.uint64)) & LANES
    sums = np.add.reduceat(lanes, np.arange(0, len(hashes), 255), axis=0)
    counts = sums.view(np.uint8).reshape(-1, 8, 8).sum(axis=0, dtype=np.int64).T.ravel()
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, keep: Sequence[str] = ()) -> DataFrame:
    """doc_id, the columns to keep and ``_bits``, the fingerprint of the whole text as a signed long."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            bits = np.array([fingerprint(t, shingle_words) for t in batch.column("_text").to_pylist()], np.uint64)
            names = ["doc_id", *keep]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(bits.view(np.int64))], [*names, "_bits"])

    return texts(documents, keep).mapInArrow(compute, f"{fields(documents, keep)}, _bits long")


def _tries(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Each fingerprint once per trie, its leading blocks first: trie, key, node."""
    count = 64 // BLOCK_BITS
    blocks = [F.shiftrightunsigned("bits", BLOCK_BITS * i).bitwiseAND((1 << BLOCK_BITS) - 1) for i in range(count)]
    keys = []
    for trie, leading in enumerate(combinations(range(count), count - max_bits)):
        key = F.lit(0).cast("long")
        for block in [*leading, *(i for i in range(count) if i not in leading)]:
            key = F.shiftleft(key, BLOCK_BITS).bitwiseOR(blocks[block])
        keys.append(F.struct(F.lit(trie).alias("trie"), key.alias("key")))
    return nodes.select(F.explode(F.array(*keys)).alias("at"), "node").select("at.trie", "at.key", "node")


def near_links(nodes: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between all nodes whose fingerprints differ in 1 to ``max_bits`` bits.

    ``nodes`` has distinct fingerprints: bits, node.  Each step joins a pair
    with at most 256 children a side, whatever the number of fingerprints.
    """
    if not 1 <= max_bits < 64 // BLOCK_BITS:
        raise ValueError(f"max_bits must be from 1 to {64 // BLOCK_BITS - 1}")
    depth = BLOCK_BITS * (64 // BLOCK_BITS - max_bits)
    leaves = _tries(nodes, max_bits).withColumn("root", F.shiftrightunsigned("key", 64 - depth))
    roots = leaves.groupBy("trie", "root").agg(F.count("*").alias("size")).where("size > 1").drop("size")
    leaves = saved(leaves.join(roots, ["trie", "root"]), "trie-leaves")
    pairs = leaves.select("trie", F.col("root").alias("a"), F.col("root").alias("b")).distinct()
    while depth < 64:
        depth += LEVELS
        parent, child = F.shiftrightunsigned("key", 64 - depth + LEVELS), F.shiftrightunsigned("key", 64 - depth)
        children = leaves.groupBy("trie", parent.alias("parent"), child.alias("child")).agg(
            F.count("*").alias("size"), F.min("node").alias("node")
        )
        left = children.select("trie", F.col("parent").alias("a"), F.col("child").alias("next_a"), "size", F.col("node").alias("node_a"))
        right = children.select("trie", F.col("parent").alias("b"), F.col("child").alias("next_b"), F.col("node").alias("node_b"))
        pairs = (
            pairs.join(left, ["trie", "a"])
            .join(right, ["trie", "b"])
            .where(F.bit_count(F.col("next_a").bitwiseXOR(F.col("next_b"))) <= max_bits)
            .where("a != b or next_a < next_b or next_a = next_b and size > 1")
            .select("trie", F.col("next_a").alias("a"), F.col("next_b").alias("b"), "node_a", "node_b")
        )
        if depth < 64:
            pairs = pairs.drop("node_a", "node_b")
    return pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))


def near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, keep: Sequence[str] = ()
) -> DataFrame:
    """Each document's fingerprint and the smallest doc_id that near links reach from it.

    One row per input row: doc_id, the columns named in ``keep``, fingerprint
    (16 hex digits), component_id.
    Equal fingerprints and those at ``max_bits`` or fewer differing bits are
    linked.  Texts without a word, null ones included, have fingerprint zero
    and are linked like any other.
    """
    marked = saved(fingerprints(documents, shingle_words, keep), "fingerprints")
    nodes = saved(marked.groupBy(F.col("_bits").alias("bits")).agg(F.min("doc_id").alias("node")), "fingerprint-nodes")
    components = connected_components(near_links(nodes, max_bits))
    classes = nodes.join(components, "node", "left").select(F.col("bits").alias("_bits"), F.coalesce("component", "node").alias("component_id"))
    return marked.join(classes, "_bits").select(
        "doc_id", *keep, F.lpad(F.lower(F.hex("_bits")), 16, "0").alias("fingerprint"), "component_id"
    )
