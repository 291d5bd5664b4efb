"""Count the tokens of documents, huge ones chunk by chunk.

A text longer than a chunk is encoded in overlapping chunks with offsets.  Two
neighbouring chunks are spliced at the last offset in their overlap where both
begin a word right after white space: no token spans white space, so neither
what comes before nor what comes after can change the ids on the other side.
Where an overlap holds no such offset, it is widened until it does.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from obsflow.llm.storage import texts
from obsflow.llm.tokens import default_tokenizer, encoder

CHUNK_BYTES = 1 << 15
OVERLAP_BYTES = 1 << 8

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[32, 9, 10, 11, 12, 13]] = True

Encode = Callable[[list[list[bytes]]], list[list[bytes]]]

TEXTS_PER_CALL = 500


def _character_start(data: bytes, at: int) -> int:
    """The start of the UTF-8 character that covers this offset."""
    while 0 < at < len(data) and data[at] & 0xC0 == 0x80:
        at -= 1
    return at


def _encode_chunk(data: bytes, low: int, high: int, encode: Encode) -> tuple[np.ndarray, np.ndarray]:
    """Offsets in the whole text of the chunk's words, and their token counts."""
    chunk = data[low:high]
    space = WHITE_SPACE[np.frombuffer(chunk, np.uint8)]
    starts = np.flatnonzero(~space & np.concatenate(([True], space[:-1]))) if len(chunk) else np.zeros(0, np.int64)
    counts = np.fromiter((len(ids) // 4 for ids in encode([chunk.split()])[0]), np.int64, len(starts))
    return starts + low, counts


def count_tokens(data: bytes, encode: Encode, chunk: int = CHUNK_BYTES, overlap: int = OVERLAP_BYTES) -> int:
    """The number of tokens of one UTF-8 text, never encoding it in one piece if it is long."""
    total, done = 0, 0  # tokens counted, and the offset up to which they reach
    high = _character_start(data, chunk)
    starts, counts = _encode_chunk(data, 0, high, encode)
    while high < len(data):
        width = overlap
        while True:
            low = _character_start(data, max(done, high - width))
            next_high = _character_start(data, min(len(data), high + max(chunk, width)))
            next_starts, next_counts = _encode_chunk(data, low, next_high, encode)
            common = np.intersect1d(starts[starts > max(low, done)], next_starts, assume_unique=True)
            if len(common):
                splice = common[-1]
                total += int(counts[(starts >= done) & (starts < splice)].sum())
                done = int(splice)
                break
            if low == done:  # the whole of this chunk is one word: go on with the longer chunk
                break
            width *= 4
        starts, counts, high = next_starts, next_counts, next_high
    return total + int(counts[starts >= done].sum())


def count_all(texts: list[bytes], encode: Encode) -> list[int]:
    """The number of tokens of each text."""
    counts = []
    for i in range(0, len(texts), TEXTS_PER_CALL):
        some = texts[i : i + TEXTS_PER_CALL]
        short = iter(encode([text.split() for text in some if len(text) <= CHUNK_BYTES]))
        counts += [sum(map(len, next(short))) // 4 if len(t) <= CHUNK_BYTES else count_tokens(t, encode) for t in some]
    return counts


def token_counts(documents: DataFrame, max_tokens: int, tokenizer: str | None = None) -> DataFrame:
    """Bytes and tokens of each whole text, and whether it has over ``max_tokens``.

    One row per input row: doc_id, n_bytes, n_tokens, over_limit.  Null and
    empty texts have no tokens.  Strings of special tokens inside a text count
    as the tokenizers library reads them by default.
    """
    path = tokenizer or default_tokenizer()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode
        for batch in batches:
            data = batch.column("_text").to_pylist()
            counts = count_all(data, encode)
            n_bytes = pa.array(map(len, data), pa.int64())
            tokens = pa.array(counts, pa.int64())
            over = pa.array([n > max_tokens for n in counts], pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), n_bytes, tokens, over], ["doc_id", "n_bytes", "n_tokens", "over_limit"]
            )

    return texts(documents).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
