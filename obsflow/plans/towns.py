"""Exploration of the towns list: previews, top-k lists, histograms, lookups.

Sorting compares text by code point exactly as stored and always breaks
ties on the unique ``town_id``, so every list is deterministic.  Top-k lists
keep only k rows per task before merging; histograms are partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions.text import first_letter as initial_of
from obsflow.functions.text import round_to_bucket as bucket_of
from obsflow.operators.aggregates import counts_by, top_k
from obsflow.operators.indexing import with_row_index
from obsflow.operators.joins import id_text
from obsflow.plans.scoring import read_store
from obsflow.sources.tables import read_table

TOWN_COLUMNS = ["town_id", "name", "pop", "lat"]

FILTER_COMPARE_SQL = "SELECT town_id, name, pop, lat FROM towns WHERE pop < 10000"
TOWNS_PREVIEW_SQL = "SELECT town_id, name, pop, lat FROM towns ORDER BY town_id LIMIT 20"
SORT_BY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY name NULLS FIRST, town_id) AS BIGINT) AS pos,
       town_id, name, pop, lat
FROM towns
"""
TOP_TOWNS_BY_NAME_SQL = """
SELECT CAST(row_number() OVER (ORDER BY name NULLS FIRST, town_id) AS INTEGER) AS pos,
       town_id, name, pop, lat
FROM towns ORDER BY name NULLS FIRST, town_id LIMIT 20
"""
SMALL_TOWNS_LOWEST_LAT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY lat NULLS FIRST, town_id) AS INTEGER) AS pos,
       town_id, name, pop, lat
FROM towns WHERE pop < 10000 ORDER BY lat NULLS FIRST, town_id LIMIT 20
"""
ROUND_TO_BUCKET_SQL = """
SELECT town_id, pop, CAST(round(pop / 10000.0) * 10000 AS INTEGER) AS pop_10k FROM towns
"""
FIRST_LETTER_SQL = "SELECT town_id, substring(name, 1, 1) AS initial FROM towns"
COUNT_BY_INITIAL_SQL = """
SELECT substring(name, 1, 1) AS name_first_letter, count(*) AS count
FROM towns GROUP BY 1 ORDER BY 1 NULLS FIRST LIMIT 26
"""
HISTOGRAM_ROUNDED_SQL = """
SELECT CAST(round(pop / 10000.0) * 10000 AS INTEGER) AS pop_10k, count(*) AS count
FROM towns GROUP BY 1 ORDER BY 1 NULLS FIRST LIMIT 100
"""
JOIN_KEY_LOOKUP_SQL = """
SELECT t.town_id, s.yyyy, s.mm, s.dd, s.dr, s.tg, s.ug
FROM towns t JOIN obs_store s ON s.loc = CAST(t.town_id AS VARCHAR)
"""


def read_towns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The towns list: id, name, population and latitude."""
    return read_table(spark, tables_dir, "towns")


def small_towns(towns: DataFrame, bound: int = 10000) -> DataFrame:
    """Towns with a population strictly below ``bound``; a null population drops out."""
    return towns.where(F.col("pop") < F.lit(bound))


def filter_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Towns with fewer than 10,000 inhabitants."""
    return small_towns(read_towns(spark, tables_dir))


def towns_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 towns with the lowest ids."""
    return top_k(read_towns(spark, tables_dir), ["town_id"], 20).select(*TOWN_COLUMNS)


def sort_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every town numbered by name order (nulls first, ties by id), from 1."""
    towns = read_towns(spark, tables_dir)
    indexed = with_row_index(towns, ["name", "town_id"])
    return indexed.select((F.col("idx") + 1).alias("pos"), *TOWN_COLUMNS)


def top_towns_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 towns by name, numbered 1 to 20."""
    return top_k(read_towns(spark, tables_dir), ["name", "town_id"], 20)


def small_towns_lowest_lat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Among towns below 10,000 inhabitants, the 20 with the lowest latitude."""
    return top_k(small_towns(read_towns(spark, tables_dir)), ["lat", "town_id"], 20)


def round_to_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each town's population rounded to the nearest 10,000."""
    towns = read_towns(spark, tables_dir)
    return towns.select("town_id", "pop", bucket_of("pop").alias("pop_10k"))


def first_letter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first character of each town's name."""
    towns = read_towns(spark, tables_dir)
    return towns.select("town_id", initial_of("name").alias("initial"))


def count_by_initial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Towns per first character of the name, ascending, the first 26 groups."""
    towns = read_towns(spark, tables_dir)
    return counts_by(towns, initial_of("name"), "name_first_letter", limit=26)


def histogram_rounded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Towns per population rounded to 10,000, ascending, the first 100 buckets."""
    towns = read_towns(spark, tables_dir)
    return counts_by(towns, bucket_of("pop"), "pop_10k", limit=100)


def join_key_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored observations looked up by every town id as a probe key.

    A probe matches stored rows whose ``loc`` is the id's decimal text.  The
    probe side is broadcast where Spark finds it small, so the store is then not
    shuffled and its hot location cannot overload one task.
    """
    store = read_store(spark, tables_dir)
    probes = read_towns(spark, tables_dir).select("town_id", id_text("town_id").alias("_probe"))
    joined = store.join(probes, store["loc"] == probes["_probe"])
    return joined.select("town_id", "yyyy", "mm", "dd", "dr", "tg", "ug")


def exploration_reports(towns: DataFrame) -> dict[str, DataFrame]:
    """The five exploration views of a towns table, by name."""
    return {
        "preview": top_k(towns, ["town_id"], 20),
        "by_name": top_k(towns, ["name", "town_id"], 20),
        "small_by_lat": top_k(small_towns(towns), ["lat", "town_id"], 20),
        "initials": counts_by(towns, initial_of("name"), "name_first_letter", limit=26),
        "pop_10k": counts_by(towns, bucket_of("pop"), "pop_10k", limit=100),
    }


def show_exploration(towns: DataFrame) -> None:
    """Print the five exploration views without truncating cells."""
    for name, report in exploration_reports(towns).items():
        print(f"== {name}")
        report.show(100, truncate=False)


def explore_towns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five exploration views of the towns list as one long table.

    ``section`` names the view and ``pos`` numbers its rows from 1.  List
    views fill the town columns; histogram views fill ``bucket`` (the
    initial, or the rounded population as text) and ``count``.
    """
    reports = exploration_reports(read_towns(spark, tables_dir))
    lists = [
        reports[name].select(
            F.lit(name).alias("section"), F.col("pos").cast("int").alias("pos"), *TOWN_COLUMNS,
            F.lit(None).cast("string").alias("bucket"), F.lit(None).cast("long").alias("count"),
        )
        for name in ("preview", "by_name", "small_by_lat")
    ]
    hists = []
    for name, col in (("initials", "name_first_letter"), ("pop_10k", "pop_10k")):
        report = top_k(reports[name], [col], 100)
        hists.append(
            report.select(
                F.lit(name).alias("section"), F.col("pos").cast("int").alias("pos"),
                F.lit(None).cast("long").alias("town_id"), F.lit(None).cast("string").alias("name"),
                F.lit(None).cast("int").alias("pop"), F.lit(None).cast("double").alias("lat"),
                F.col(col).cast("string").alias("bucket"), F.col("count"),
            )
        )
    result = lists[0]
    for part in lists[1:] + hists:
        result = result.unionByName(part)
    return result
