"""Streaming sources: message topics, CSV folders and text folders.

A topic is read with Spark's Kafka source when ``fmt="kafka"``; the broker
list and any other consumer settings are passed in ``options``.  Any other
format reads a folder of topic exports in the same envelope (for instance
Parquet files written by a topic archiver), one file or more per micro-batch,
which is how jobs run where no broker is reachable.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from obsflow.functions.parsing import as_text
from obsflow.schemas import CONSUMPTION_TEXT, MESSAGE


def topic_names(topics: str) -> list[str]:
    """The names in a comma-separated topic list, blanks dropped."""
    return [t.strip() for t in topics.split(",") if t.strip()]


def kafka_options(
    topics: str,
    bootstrap_servers: str | None = None,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
    extra: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Options of Spark's Kafka source for subscribing to a topic list.

    ``extra`` (security settings, ``minPartitions``...) is applied last, so
    it can override any default here.
    """
    options = {"subscribe": ",".join(topic_names(topics)), "startingOffsets": starting_offsets}
    if bootstrap_servers:
        options["kafka.bootstrap.servers"] = bootstrap_servers
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    options.update(dict(extra or {}))
    return options


def read_topic_stream(
    spark: SparkSession,
    topics: str,
    fmt: str = "kafka",
    options: Mapping[str, str] | None = None,
    path: str | None = None,
    starting_offsets: str = "earliest",
    max_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the records of a comma-separated list of topics.

    With Kafka, ``startingOffsets`` applies to a query's first run only; a
    restarted query resumes from its checkpoint, and the broker address goes
    in ``options`` as ``kafka.bootstrap.servers``.  ``max_per_trigger`` caps
    a micro-batch (offsets for Kafka, files for a folder of exports).
    """
    if fmt == "kafka":
        opts = kafka_options(topics, None, starting_offsets, max_per_trigger, options)
        return spark.readStream.format("kafka").options(**opts).load()
    reader = spark.readStream.format(fmt).schema(MESSAGE).options(**dict(options or {}))
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    stream = reader.load(path) if path is not None else reader.load()
    return stream.where(F.col("topic").isin(topic_names(topics)))


def exported_topic_stream(
    spark: SparkSession,
    folder: str,
    topics: str,
    pattern: str | None = None,
    max_bytes_per_trigger: int = 1 << 30,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream over Parquet exports of a topic in ``folder``.

    ``pattern`` restricts what is read to the files, and the folders of files,
    whose name matches it.  A micro-batch takes about ``max_bytes_per_trigger``
    (one file at least), or a number of files if that is given.
    """
    path = f"{folder}/{pattern}" if pattern else folder
    options = {} if max_files_per_trigger else {"maxBytesPerTrigger": str(max_bytes_per_trigger)}
    return read_topic_stream(
        spark, topics, fmt="parquet", options=options, path=path,
        max_per_trigger=max_files_per_trigger,
    )


def decode_messages(stream: DataFrame, keep_envelope: bool = False) -> DataFrame:
    """Key and value bytes decoded as UTF-8 text; null stays null."""
    decoded = [as_text("key").alias("key"), as_text("value").alias("value")]
    if keep_envelope:
        return stream.select(*decoded, "topic", "partition", "offset", "timestamp", "timestampType")
    return stream.select(*decoded)


def csv_folder_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType = CONSUMPTION_TEXT,
    max_files_per_trigger: int | None = None,
    options: Mapping[str, str] | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """New headerless CSV files arriving in a folder, read with a fixed schema.

    One row per line that is not empty; a line of blanks gives a row too.
    Double quotes group a field; missing fields are null and extra fields
    are dropped.  Sub-folders are searched too.
    """
    lines = text_folder_stream(spark, folder, max_files_per_trigger, max_bytes_per_trigger).where("value != ''")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    fields = F.from_csv("value", columns, {"mode": "PERMISSIVE", **dict(options or {})})
    return lines.select(fields.alias("fields")).select("fields.*")


def text_folder_stream(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """The lines of text files arriving in a folder, one row per line.

    Line endings (``\\n`` or ``\\r\\n``) are not part of ``value``.  A micro-batch
    takes all new files, or up to a number of files or bytes.  Many small files
    are better limited by bytes: each micro-batch looks up its files one by one.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.text(folder).select(F.regexp_replace("value", "\r$", "").alias("value"))
