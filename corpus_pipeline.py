"""Turn raw documents into packed training sequences, stage by stage.

Each stage takes the documents that the last one kept and returns them in the
same columns (doc_id, text, lang, source, n_chars), as written and read again
between stages.  The last stage returns pieces of sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.llm.disclosure import sanitise
from obsflow.llm.language_id import identify_languages, learn_dictionaries
from obsflow.llm.packing import pack_documents
from obsflow.llm.simhash import near_duplicates
from obsflow.llm.storage import read, saved
from obsflow.llm.substring_dedup import remove_repeats

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a letter, and those that no language fits clearly."""
    found = identify_languages(docs, learn_dictionaries(docs), keep=COLUMNS[1:])
    return found.where("accepted").select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate class, once if its row is repeated."""
    rows = docs.withColumn("row_hash", F.xxhash64(*COLUMNS))
    found = near_duplicates(rows, keep=["row_hash"]).where("doc_id <=> component_id")
    first = found.groupBy("doc_id", "fingerprint").agg(F.min("row_hash").alias("row_hash"))
    return rows.join(first, "row_hash", "left_semi").dropDuplicates(["doc_id", "row_hash"]).select(COLUMNS)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut long passages that occur more than once out of the texts."""
    cleaned = remove_repeats(docs, keep=["lang", "source"]).withColumnRenamed("kept_text", "text")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(COLUMNS)


def remove_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data and terms that reveal it."""
    cleaned = sanitise(docs, keep=["lang", "source"]).withColumnRenamed("clean_text", "text")
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Lay the documents' tokens out in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("personal data", remove_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
