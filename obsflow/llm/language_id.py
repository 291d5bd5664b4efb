"""Identify a text's language by how well known texts help to compress it.

Each language has a zstandard dictionary of raw content: pieces of labelled
texts.  A text is compressed block by block with every dictionary, and the
language of the smallest result wins.  Where the runner-up is almost as small,
the text is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow.llm.storage import fields, small_batches, texts

#: The classifier learns from at most so many labelled texts per language, from one piece of each.
SAMPLE_TEXTS = 300
SAMPLE_CHARS = 400
BLOCK_BYTES = 4096
LEVEL = 6
#: Labelled texts that the dictionaries had not seen had margins of 0.048 and more where the language was right;
#: texts of random letters stay below 0.03.
MIN_MARGIN = 0.03
UNDETERMINED = "und"
NOT_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str) -> bytes:
    """A text's words in lower case, without digits, punctuation and layout, which say little about its language."""
    return NOT_LETTERS.sub(" ", text.lower()).encode()


def learn_dictionaries(labelled: DataFrame, sample_texts: int = SAMPLE_TEXTS) -> dict[str, bytes]:
    """Dictionary content by language, from rows of doc_id, text and lang.

    Rows with a null text or lang are passed over.  The sample is bounded per
    language, taken in the order of a hash of doc_id, and each text gives one
    piece from a place that also depends on the hash.
    """
    order = F.xxhash64(F.col("doc_id"))
    room = F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(0)) + 1
    pieces = labelled.where("text is not null and lang is not null").select(
        "lang", order.alias("order"), F.substring("text", F.pmod(order, room).cast("int") + 1, SAMPLE_CHARS).alias("piece")
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("order", "piece"))
    content: dict[str, list[str]] = {}
    for row in pieces.withColumn("rank", rank).where(F.col("rank") <= sample_texts).orderBy("lang", "rank").collect():
        content.setdefault(row.lang, []).append(row.piece)
    return {lang: letters("\n".join(some)) for lang, some in content.items()}


class Classifier:
    """Compares a text's compressed sizes under the languages' dictionaries."""

    def __init__(self, dictionaries: dict[str, bytes]) -> None:
        self.compressors = []
        for lang, content in sorted(dictionaries.items()):
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            self.compressors.append((lang, zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False)))

    def classify(self, text: str) -> tuple[str, float]:
        """The language, and by which share its size is below the runner-up's."""
        if not self.compressors or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        data = letters(text)
        blocks = [data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]
        sizes = sorted((sum(len(c.compress(block)) for block in blocks), lang) for lang, c in self.compressors)
        return sizes[0][1], 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0


def identify_languages(
    documents: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN, keep: Sequence[str] = ()
) -> DataFrame:
    """The language of each whole text, from the text alone.

    One row per input row: doc_id, the columns named in ``keep``, lang_pred, score (the margin over the next
    language, 0 to 1) and accepted (false where the margin is under
    ``min_margin``).  Null texts and texts without a letter are ``und``, with
    score 0, and not accepted.
    """

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = Classifier(dictionaries)
        for batch in small_batches(batches):
            found = [classifier.classify(text.decode()) for text in batch.column("_text").to_pylist()]
            langs, scores = pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())
            accepted = pa.array([f[0] != UNDETERMINED and f[1] >= min_margin for f in found], pa.bool_())
            names = ["doc_id", *keep]
            columns = [*map(batch.column, names), langs, scores, accepted]
            yield pa.RecordBatch.from_arrays(columns, [*names, "lang_pred", "score", "accepted"])

    schema = fields(documents, keep)
    return texts(documents, keep).mapInArrow(classify, f"{schema}, lang_pred string, score double, accepted boolean")
