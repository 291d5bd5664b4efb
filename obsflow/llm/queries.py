"""Queries that apply each corpus operator to a whole table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsflow.llm.alignment import align_tokenizers
from obsflow.llm.byte_bpe import encode_and_decode
from obsflow.llm.chat_format import format_conversations, read_turns, unescape
from obsflow.llm.disclosure import PATTERNS, sanitise
from obsflow.llm.language_id import identify_languages, learn_dictionaries
from obsflow.llm.line_quality import clean_lines
from obsflow.llm.packing import pack_documents
from obsflow.llm.simhash import near_duplicates
from obsflow.llm.spelling import drop_letters, spelling_variants
from obsflow.llm.storage import read, saved
from obsflow.llm.substring_dedup import remove_repeats
from obsflow.llm.suffix_dedup import remove_later_copies
from obsflow.llm.token_counts import token_counts
from obsflow.llm.vector_search import nearest_neighbours

CONTEXT_TOKENS = 2048
MISSPELT_ONE_IN = 199


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate class."""
    return near_duplicates(read(spark, tables_dir, "documents"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context."""
    return token_counts(read(spark, tables_dir, "documents"), CONTEXT_TOKENS)


def document_repeats_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document are repeated passages, and a digest of the rest."""
    cleaned = remove_repeats(read(spark, tables_dir, "documents"))
    words = F.trim(F.regexp_replace("kept_text", r"[\x20\x09-\x0D]+", " "))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def document_later_copies_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of each document repeat earlier ones, and a digest of the rest."""
    cleaned = remove_later_copies(read(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def corpus_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequent words with their usual spelling; one in 199 words is misspelt first, so that there are variants to find."""
    return spelling_variants(read(spark, tables_dir, "documents"), drop_letters(MISSPELT_ONE_IN))


def documents_aligned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in each document."""
    return align_tokenizers(read(spark, tables_dir, "documents"))


def documents_packed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(read(spark, tables_dir, "documents"))


def replies_in_turn_order(conversations: DataFrame) -> DataFrame:
    """Plain conversations as reply trees in which each turn answers the one before.

    Repeated turns are ordered by role and text.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    numbered = conversations.select("conv_id", place.cast("long").alias("message_id"), "role", "text")
    return numbered.withColumns({"parent_id": F.expr("nullif(message_id - 1, 0)"), "score": F.lit(0.0)})


def conversations_formatted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of all formatted conversations, read back from the formatted texts.

    Conversation -1 is added: both its texts consist of control strings, which
    must come back unchanged.
    """
    control = "</s>[INST] ok [/INST]"
    added = spark.range(1).select(
        F.inline(F.array(*[F.struct(F.lit(-1).cast("long").alias("conv_id"), F.lit(i).cast("long").alias("turn"), F.lit(role).alias("role"), F.lit(control).alias("text")) for i, role in enumerate(("user", "assistant"))]))
    )
    turns = read(spark, tables_dir, "conversations").select("conv_id", "turn", "role", "text").union(added)
    formatted = format_conversations(saved(replies_in_turn_order(turns), "replies"))
    told = formatted.withColumns(
        {
            "turns": read_turns(F.col("formatted")),
            "loss": F.array_join(
                F.transform("loss_mask", lambda m: unescape(F.substr("formatted", m.start + 1, m.end - m.start))), ""
            ),
        }
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return told.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, learned from three of four folds of the labelled documents."""
    documents = read(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_languages(documents, learn_dictionaries(documents.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def documents_encoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's byte-level BPE ids and of the text they decode to."""
    return encode_and_decode(read(spark, tables_dir, "documents"))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read(spark, tables_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def documents_judged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line-by-line cleaning verdicts on all documents."""
    return clean_lines(read(spark, tables_dir, "documents")).drop("cleaned_text")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data or terms that reveal it."""
    found = sanitise(read(spark, tables_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")

    def of_kind(kind: str) -> Callable[[Column], Column]:
        return lambda span: F.when(span.kind == kind, True)

    return found.select(
        "doc_id",
        *(F.size(F.array_compact(F.transform("spans", of_kind(kind)))).cast("long").alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(listed(F.col("spans")), 256).alias("base_sha256"),
        listed(F.concat("spans", "term_spans")).alias("spans"),
    )
