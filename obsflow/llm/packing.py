"""Pack documents into training sequences of several context sizes.

Every document's tokens end with one end-of-document id.  Documents are routed
to the smallest context size (tier) that holds them; longer ones give full
windows of the largest size first, and their rest is routed.  The tiers are
packed from the largest down.  Gaps in long windows are filled with whole
documents from shorter tiers, then with the beginning of one that is cut.
Full windows are dealt to step groups of equal token counts.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from obsflow.llm.storage import texts
from obsflow.llm.tokens import default_tokenizer, encoder

TIERS = (256, 512, 1024, 2048)
STEP_TOKENS = 8 * 2048
END_OF_DOCUMENT = 1
TEXTS_PER_CALL = 500

Piece = tuple[int, int, int]  # length, document, start

SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, sequence_tokens long, step_group long"
)


def pack(pieces: list[Piece], tiers: tuple[int, ...] = TIERS) -> tuple[list[list[Piece]], list[Piece]]:
    """Windows that are exactly full, and the pieces left over for one last window.

    ``tiers`` are the window sizes in rising order.  A left-over window is
    shorter than the largest tier.
    """
    top = tiers[-1]
    shelves: dict[int, list[Piece]] = {tier: [] for tier in tiers}
    windows: list[list[Piece]] = []

    def shelve(piece: Piece) -> None:
        insort(shelves[next(tier for tier in tiers if piece[0] <= tier)], piece)

    for length, document, start in sorted(pieces):
        while length >= top:
            windows.append([(top, document, start)])
            length, start = length - top, start + top
        if length:
            shelves[next(tier for tier in tiers if length <= tier)].append((length, document, start))
    for shelf in shelves.values():
        shelf.sort()
    rest: list[Piece] = []
    for tier in reversed(tiers):
        while shelves[tier]:
            window = [shelves[tier].pop()]
            gap = tier - window[0][0]
            while gap:
                below = [shelves[t] for t in reversed(tiers) if t <= tier and shelves[t]]
                if not below:
                    break
                fitting = next(((shelf, at) for shelf in below if (at := bisect_right(shelf, (gap, 1 << 62, 0)))), None)
                if fitting:
                    piece = fitting[0].pop(fitting[1] - 1)
                else:
                    length, document, start = below[-1].pop()
                    piece = (gap, document, start)
                    shelve((length - gap, document, start + gap))
                window.append(piece)
                gap -= piece[0]
            if gap:
                rest += window
            else:
                windows.append(window)
    return windows, rest


def pack_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Pieces of all documents with their places in sequences of at most 2048 tokens.

    One row per piece: the piece is ``length`` ids of its document from
    ``start`` on, lying at ``offset`` of sequence ``sequence_id``.  Each id of
    each document lies in exactly one piece.  ``ids_crc32`` is the checksum of
    the piece's ids as little-endian unsigned 32-bit numbers, ``doc_tokens``
    the document's length with its end id, ``sequence_tokens`` the sequence's
    filled length.  Sequences of one ``step_group`` have one context size and
    16,384 tokens together (the last group of a size may have fewer).

    Each partition is packed by itself without a shuffle, and only its last
    sequence may be partly empty.  Null and empty texts have just the end id.
    """
    path = tokenizer or default_tokenizer()
    end = END_OF_DOCUMENT.to_bytes(4, "little")

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(path).encode
        number = TaskContext.get().partitionId() << 32
        group = number
        filled: dict[int, tuple[int, int]] = {}  # by context size: the open step group and its tokens
        waiting: list[tuple[int, int, bytes, int]] = []  # doc_id, start, ids, doc_tokens

        def laid(windows: list[list[Piece]], held: list[tuple[int, int, bytes, int]]) -> pa.RecordBatch:
            nonlocal number, group
            out: list[tuple[int, ...]] = []
            for window in windows:
                size = sum(piece[0] for piece in window)
                step, tokens = filled.get(size, (-1, STEP_TOKENS))
                if tokens + size > STEP_TOKENS:
                    step, tokens, group = group, 0, group + 1
                filled[size] = step, tokens + size
                offset = 0
                for length, document, start in window:
                    doc_id, base, ids, doc_tokens = held[document]
                    crc = zlib.crc32(memoryview(ids)[4 * start : 4 * (start + length)])
                    out.append((doc_id, base + start, length, crc, doc_tokens, number, offset, size, step))
                    offset += length
                number += 1
            columns = [pa.array(c, pa.int64()) for c in zip(*out, strict=True)] or [pa.array([], pa.int64())] * 9
            return pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in SCHEMA.split(", ")])

        for batch in batches:
            held = waiting
            for i in range(0, batch.num_rows, TEXTS_PER_CALL):
                some = batch.slice(i, TEXTS_PER_CALL)
                coded = encode([text.split() for text in some.column("_text").to_pylist()])
                for doc_id, words in zip(some.column("doc_id").to_pylist(), coded, strict=True):
                    ids = b"".join(words) + end
                    held.append((doc_id, 0, ids, len(ids) // 4))
            windows, rest = pack([(len(ids) // 4, i, 0) for i, (_, _, ids, _) in enumerate(held)])
            yield laid(windows, held)
            waiting = [
                (held[i][0], held[i][1] + start, held[i][2][4 * start : 4 * (start + length)], held[i][3])
                for length, i, start in rest
            ]
        if waiting:
            yield laid([[(len(ids) // 4, i, 0) for i, (_, _, ids, _) in enumerate(waiting)]], waiting)

    return texts(documents).mapInArrow(rows, SCHEMA)
