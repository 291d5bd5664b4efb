"""Jobs over the keyed observation store: scans, typing, indexing, layout.

Each job takes the session and the folder holding the tables and returns a
DataFrame; SQL constants state the same results for DuckDB where SQL can.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions import scoring as S
from obsflow.functions.dates import counter_date
from obsflow.operators.aggregates import count_rows as count_all
from obsflow.operators.aggregates import top_k
from obsflow.operators.approx import approx_quantiles
from obsflow.operators.indexing import lookup_by_index, with_row_index
from obsflow.operators.regression import least_squares
from obsflow.plans.scoring import read_store, score_rows
from obsflow.schemas import MEASURES, OBSERVATION, OBSERVATION_COLUMNS, OBSERVATION_KEY
from obsflow.sources.tables import scan_typed_columns as bind_columns
from obsflow.sources.tables import source_range as integers
from obsflow.sources.tables import write_clustered
from obsflow.workspace import scratch_path

KEY = list(OBSERVATION_KEY)
ROW_ORDER = list(OBSERVATION_COLUMNS)

SCAN_TABLE_SQL = "SELECT loc, yyyy, mm, dd, dr, tg, ug FROM obs_store"
SCAN_TYPED_COLUMNS_SQL = SCAN_TABLE_SQL
WRITE_STORE_BY_KEY_SQL = SCAN_TABLE_SQL
COUNT_ROWS_SQL = "SELECT count(*) AS rows FROM obs_store"
SOURCE_RANGE_SQL = "SELECT range AS id FROM range(1, (SELECT count(*) FROM obs_store) + 1)"
MAP_INCREMENT_SQL = (
    "SELECT range + 1 AS number FROM range(1, (SELECT count(*) FROM obs_store) + 1)"
)
PROJECT_TYPED_SQL = """
SELECT loc, coalesce(yyyy, 0) AS yyyy, coalesce(mm, 0) AS mm, coalesce(dd, 0) AS dd,
       coalesce(dr, 0) AS dr, coalesce(tg, 0) AS tg, coalesce(ug, 0) AS ug
FROM obs_store
"""
KEY_BY_SQL = """
SELECT {'loc': loc, 'yyyy': yyyy, 'mm': mm, 'dd': dd} AS key, dr, tg, ug FROM obs_store
"""
_ORDERED = "ORDER BY loc NULLS FIRST, yyyy NULLS FIRST, mm NULLS FIRST, dd NULLS FIRST, dr NULLS FIRST, tg NULLS FIRST, ug NULLS FIRST"
ROW_INDEX_SQL = f"""
SELECT CAST(row_number() OVER ({_ORDERED}) - 1 AS BIGINT) AS idx, loc, yyyy, mm, dd, dr, tg, ug
FROM obs_store
"""
LOOKUP_BY_INDEX_SQL = f"SELECT * FROM ({ROW_INDEX_SQL}) WHERE idx >= 1"
PREVIEW_LIMIT_SQL = f"""
SELECT CAST(row_number() OVER ({_ORDERED}) AS INTEGER) AS pos, loc, yyyy, mm, dd, dr, tg, ug
FROM obs_store {_ORDERED} LIMIT 20
"""
REPAIR_COUNTER_DATES_SQL = """
SELECT loc, yyyy, mm, dd,
       CASE WHEN mm BETWEEN 1 AND 12 AND dd >= 1
                 AND make_date(yyyy, mm, 1) + (dd - 1) BETWEEN DATE '0001-01-01' AND DATE '9999-12-31'
            THEN make_date(yyyy, mm, 1) + (dd - 1) END AS obs_date
FROM obs_store
"""
FIT_SCORE_COEFFICIENTS_SQL = """
SELECT * FROM (VALUES ('intercept', 0.0008124e0), ('dr', 0.01457e0), ('tg', 0.00154e0),
                      ('ug', 0.01457e0)) t(term, coef)
"""


def scan_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row as it is, copies and nulls included."""
    return read_store(spark, tables_dir)


def scan_typed_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store's columns bound by name to the observation record.

    Only the chosen columns reach the Parquet scan's read schema.
    """
    return bind_columns(read_store(spark, tables_dir), OBSERVATION_COLUMNS, OBSERVATION)


def project_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store bound to the typed record, a null number becoming 0."""
    return bind_columns(read_store(spark, tables_dir), OBSERVATION_COLUMNS, OBSERVATION, fill_nulls=True)


def key_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored row with its composite key attached as a struct."""
    store = read_store(spark, tables_dir)
    return store.select(F.struct(*KEY).alias("key"), *MEASURES)


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The number of stored rows."""
    return count_all(read_store(spark, tables_dir))


def source_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The integers 1 to n, n being the number of stored rows."""
    n = read_store(spark, tables_dir).count()
    return integers(spark, n, "id")


def map_increment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The integers 1 to n (n = stored rows), each increased by one."""
    n = read_store(spark, tables_dir).count()
    return integers(spark, n, "number").select((F.col("number") + 1).alias("number"))


def row_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row numbered from 0 in full-row order, nulls first."""
    indexed = with_row_index(read_store(spark, tables_dir), ROW_ORDER)
    return indexed.select("idx", *ROW_ORDER)


def lookup_rows_by_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored rows with index 1 to n-1: every row but the first."""
    return lookup_by_index(row_index(spark, tables_dir), low=1)


def preview_limit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 stored rows in full-row order, numbered 1 to 20."""
    return top_k(read_store(spark, tables_dir), ROW_ORDER, 20)


def write_store_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the store clustered by ``loc`` then ``yyyy`` and read it back."""
    path = scratch_path(spark, "store-by-key")
    write_clustered(read_store(spark, tables_dir), path)
    return spark.read.parquet(path)


def repair_counter_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored date as a calendar date, a day past month end read as a counter."""
    store = read_store(spark, tables_dir)
    return store.select(*KEY, counter_date().alias("obs_date"))


def daily_precipitation(store: DataFrame) -> DataFrame:
    """The daily precipitation of a store: one value per location and calendar date.

    That ``dr`` is precipitation is an assumption; the store does not say what
    it measures.  -1 marks a trace amount, counted as 0.  A day past the month
    end belongs to the calendar date that it counts to.  Rows of one date are
    versions of one reading, not further rain, so ``precip`` is the greatest of
    them (null if none has a value).  ``readings`` = distinct amounts,
    ``trace`` = whether any is marked -1.  Rows whose month is none have a null
    ``obs_date``.
    """
    amount = F.when(F.col("dr") == -1, F.lit(0.0)).otherwise(F.col("dr"))
    return store.groupBy("loc", counter_date().alias("obs_date")).agg(
        F.max(amount).alias("precip"),
        F.count_distinct(F.col("dr")).alias("readings"),
        F.coalesce(F.max(F.col("dr") == -1), F.lit(False)).alias("trace"),
    )


def daily_aggregate_precip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill the daily precipitation aggregate table from the store.

    The table is written to a new location, clustered by location and year,
    and read back from there.
    """
    path = scratch_path(spark, "daily-aggregate-precip")
    write_clustered(daily_precipitation(read_store(spark, tables_dir)), path, clustering_key=["obs_date"], sort_rest=[])
    return spark.read.parquet(path)


def approx_score_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles 0.01, 0.25, 0.5, 0.75 and 0.99 of the score."""
    scores = score_rows(read_store(spark, tables_dir))
    return approx_quantiles(scores, "score", [0.01, 0.25, 0.5, 0.75, 0.99], name="score")


def fit_score_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recover the linear predictor's coefficients by least squares.

    The target is the predictor computed from the store (null measures as 0);
    an exact fit gives back the formula's own literals, reported to 12
    significant digits.
    """
    store = read_store(spark, tables_dir)
    filled = store.select(
        *[S.zero_if_null(m).alias(m) for m in MEASURES],
        S.linear_predictor_filled().alias("x"),
    )
    return least_squares(filled, "x", list(MEASURES), significant_digits=12)
