"""Byte-level BPE encoding and decoding with recursive SQL in each partition.

A text is split into words by the tokenizer's pattern.  Each partition gives
its distinct words to an in-process DuckDB as one row per word and byte
position.  A recursive query joins neighbouring tokens with the merge table and
contracts each word's leftmost pair of the lowest rank, until no word has a
pair left.  Ordered aggregation joins the token bytes again when decoding.
"""

from __future__ import annotations

import base64
import hashlib
import os
import tempfile
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from obsflow.llm.storage import texts

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
#: How the tokenizer splits a text into words before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

REMEMBERED_WORDS = 1_000_000
TEXTS_PER_CALL = 1000
#: The states of a word's merges are all kept while it is encoded, so longer words take the query that overwrites them.
SHORT_WORD_BYTES = 64

ENCODE_SQL = """
WITH RECURSIVE state(round, word, pos, id) AS (
    SELECT 0, word, pos, id FROM bytes
    UNION ALL (
        WITH pairs AS (
            SELECT round, word, pos, id,
                   lead(id) OVER side AS next_id, lag(pos) OVER side AS last_pos
            FROM state WINDOW side AS (PARTITION BY word ORDER BY pos)
        ), best AS (
            SELECT word, min(merged::BIGINT << 32 | pos) AS choice
            FROM pairs JOIN merges ON id = left_id AND next_id = right_id GROUP BY word
        )
        SELECT round + 1, word, pos, CASE WHEN pos = choice & 4294967295 THEN (choice >> 32)::INTEGER ELSE id END
        FROM pairs JOIN best USING (word)
        WHERE last_pos IS DISTINCT FROM choice & 4294967295
    )
), done AS (SELECT word, max(round) AS round FROM state GROUP BY word)
SELECT word, list(id ORDER BY pos) AS ids FROM state JOIN done USING (word, round) GROUP BY word
"""

#: Merges all pairs of the lowest rank in a round, but of pairs that overlap only every other one.  The round ends with a
#: pair whose new token forms one of a still lower rank with a neighbour, since that comes next.
ENCODE_LONG_SQL = """
WITH RECURSIVE state(word, pos, id) USING KEY (word, pos) AS (
    SELECT word, pos, id FROM bytes
    UNION (
        WITH pairs AS (
            SELECT word, pos, id, lead(id) OVER side AS next_id, lead(pos) OVER side AS next_pos,
                   row_number() OVER side AS place, lag(id) OVER side AS before_id, lead(id, 2) OVER side AS after_id
            FROM recurring.state WHERE id IS NOT NULL AND word IN (SELECT word FROM state)
            WINDOW side AS (PARTITION BY word ORDER BY pos)
        ), ranked AS (
            SELECT word, pos, next_pos, place, merged, before_id, after_id
            FROM pairs JOIN merges ON id = left_id AND next_id = right_id
            QUALIFY merged = min(merged) OVER (PARTITION BY word)
        ), judged AS (
            SELECT ranked.*, b.merged IS NOT NULL OR a.merged IS NOT NULL OR t.merged IS NOT NULL AS last
            FROM ranked
            LEFT JOIN lower_merges b ON b.left_id = before_id AND b.right_id = ranked.merged
            LEFT JOIN lower_merges a ON a.left_id = ranked.merged AND a.right_id = after_id
            LEFT JOIN lower_merges t ON t.left_id = ranked.merged AND t.right_id = ranked.merged
        ), numbered AS (
            SELECT *, place - row_number() OVER every AS row_of_pairs,
                   count(*) FILTER (last) OVER (every ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ended
            FROM judged WINDOW every AS (PARTITION BY word ORDER BY pos)
        ), best AS (
            SELECT word, pos, next_pos, merged FROM numbered
            WHERE ended = 0
            QUALIFY row_number() OVER (PARTITION BY word, row_of_pairs ORDER BY pos) % 2 = 1
        )
        SELECT word, unnest([pos, next_pos]), unnest([merged, NULL]) FROM best
    )
)
SELECT word, list(id ORDER BY pos) AS ids FROM state WHERE id IS NOT NULL GROUP BY word
"""

DECODE_SQL = """
SELECT word, string_agg(hex(bytes), '' ORDER BY place) AS bytes
FROM (SELECT word, unnest(ids) AS id, generate_subscripts(ids, 1) AS place FROM coded) JOIN tokens USING (id)
GROUP BY word
"""


def default_ranks() -> str:
    """The multilingual rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


class SqlBpe:
    """Encodes and decodes words with the ranks of one vocabulary file."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        merges = [
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        self.byte_ids = [ranks[bytes([b])] for b in range(256)]
        self.split = regex.compile(PATTERN).findall
        self.ids: dict[str, str] = {}
        self.decoded: dict[str, bytes] = {}
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "600MB", "temp_directory": tempfile.gettempdir()})
        left, right, merged = (pa.array(column, pa.int32()) for column in zip(*merges, strict=True))
        merge_rows = pa.table({"left_id": left, "right_id": right, "merged": merged})
        token_rows = pa.table({"id": pa.array(ranks.values(), pa.int32()), "bytes": pa.array(ranks.keys(), pa.binary())})
        self.db.register("merge_rows", merge_rows)
        self.db.register("token_rows", token_rows)
        self.db.execute("CREATE TABLE merges AS FROM merge_rows; CREATE TABLE tokens AS FROM token_rows")
        self.db.execute("CREATE TABLE lower_merges AS FROM merges WHERE merged < greatest(left_id, right_id)")

    def merge(self, words: list[bytes], sql: str) -> pa.Table:
        """The token ids of words, as rows of word (its place in the list) and ids."""
        ids, places, at = [], [], []
        for place, word in enumerate(words):
            ids += map(self.byte_ids.__getitem__, word)
            places += [place] * len(word)
            at += range(len(word))
        rows = {"word": pa.array(places, pa.int32()), "pos": pa.array(at, pa.int32()), "id": pa.array(ids, pa.int32())}
        self.db.register("bytes", pa.table(rows))
        return self.db.sql(sql).to_arrow_table()

    def decode(self, coded: pa.Table) -> dict[int, bytes]:
        """The bytes of each row's ids."""
        self.db.register("coded", coded)
        return {word: bytes.fromhex(data) for word, data in self.db.execute(DECODE_SQL).fetchall()}

    def look_up(self, words: set[str]) -> tuple[dict[str, str], dict[str, bytes]]:
        """For each word its ids as decimal text joined by commas, and the bytes that they decode to."""
        ids, data = {}, {}
        for sql, some in (
            (ENCODE_SQL, [w for w in words if len(w.encode()) <= SHORT_WORD_BYTES]),
            (ENCODE_LONG_SQL, [w for w in words if len(w.encode()) > SHORT_WORD_BYTES]),
        ):
            if some:
                coded = self.merge([w.encode() for w in some], sql)
                data.update((some[place], text) for place, text in self.decode(coded).items())
                for place, numbers in zip(coded["word"].to_pylist(), coded["ids"].to_pylist(), strict=True):
                    ids[some[place]] = ",".join(map(str, numbers))
        return ids, data

    def encode(self, some: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each text's ids as decimal text joined by commas, and the bytes that they decode to.

        Words are remembered until there are ``REMEMBERED_WORDS``.
        """
        split = [self.split(text) for text in some]
        words = set().union(*split)
        ids, decoded = self.look_up({w for w in words if w not in self.ids})
        if len(self.ids) + len(ids) <= REMEMBERED_WORDS:
            self.ids.update(ids)
            self.decoded.update(decoded)
            ids, decoded = self.ids, self.decoded
        else:
            known = [w for w in words if w not in ids]
            ids.update((w, self.ids[w]) for w in known)
            decoded.update((w, self.decoded[w]) for w in known)
        for text in split:
            yield ",".join(map(ids.__getitem__, text)), b"".join(map(decoded.__getitem__, text))


@lru_cache(maxsize=1)
def codec(path: str) -> SqlBpe:
    """This Python process's codec for a vocabulary file."""
    return SqlBpe(path)


def encode_and_decode(documents: DataFrame, ranks: str | None = None) -> DataFrame:
    """Encode every whole text, decode the ids, and return digests of both.

    One row per input row: doc_id, n_tokens, ids_sha256 (of the decimal ids
    joined by commas) and decoded_sha256 (of the decoded bytes).  Null and
    empty texts have no ids.  Strings of special tokens are ordinary text.
    """
    path = ranks or default_ranks()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(path)
        for whole in batches:
            for i in range(0, whole.num_rows, TEXTS_PER_CALL):
                batch = whole.slice(i, TEXTS_PER_CALL)
                counts, ids, decoded = [], [], []
                for numbers, data in bpe.encode([text.decode() for text in batch.column("_text").to_pylist()]):
                    counts.append(numbers.count(",") + 1 if numbers else 0)
                    ids.append(hashlib.sha256(numbers.encode()).hexdigest())
                    decoded.append(hashlib.sha256(data).hexdigest())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return texts(documents).mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
