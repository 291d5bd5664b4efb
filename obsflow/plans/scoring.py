"""Batch scoring of the keyed observation store.

The project's batch job gives every stored observation a score: the linear
predictor ``x`` of its three measures, transformed by ``1 / (1 + ln x)``.
It is one projection over the store: no index, no join and no data on the
driver, so it runs as a single scan-and-project stage at any size.  The
other jobs here report the formula's parts, the ratio formula, a true
logistic and the scores with their town attached.

Each job takes the session and the folder holding the tables.  SQL constants
next to the jobs state the same results for DuckDB over the same tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from obsflow.functions import scoring as S
from obsflow.operators.indexing import with_row_index
from obsflow.operators.joins import id_text, join_on_index
from obsflow.schemas import MEASURES, OBSERVATION_COLUMNS, OBSERVATION_KEY
from obsflow.sources.tables import read_table, scan_table, table_path, write_table
from obsflow.workspace import scratch_path

KEY = list(OBSERVATION_KEY)

# The linear predictor in SQL, null measures counting as 0, additions in order.
_X_SQL = (
    "((coalesce(dr, 0) * 0.01457e0 + coalesce(tg, 0) * 0.00154e0)"
    " + coalesce(ug, 0) * 0.01457e0) + 0.0008124e0"
)

SCORE_OBSERVATIONS_SQL = f"""
WITH s AS (SELECT loc, yyyy, mm, dd, {_X_SQL} AS x FROM obs_store)
SELECT loc, yyyy, mm, dd,
       CASE WHEN x > 0 AND 1 + ln(x) <> 0 THEN 1 / (1 + ln(x)) END AS score
FROM s
"""

LINEAR_PREDICTOR_SQL = f"SELECT loc, yyyy, mm, dd, {_X_SQL} AS x FROM obs_store"

LOG_RESPONSE_SQL = f"""
WITH s AS (SELECT loc, yyyy, mm, dd, {_X_SQL} AS x FROM obs_store)
SELECT loc, yyyy, mm, dd, x,
       CASE WHEN x < 0 THEN 'NaN'::DOUBLE
            WHEN x = 0 THEN -0.0::DOUBLE
            WHEN 1 + ln(x) = 0 THEN 'Infinity'::DOUBLE
            ELSE 1 / (1 + ln(x)) END AS response
FROM s
"""

RATIO_PREDICTOR_SQL = """
WITH s AS (
  SELECT loc, yyyy, mm, dd, dr, tg, ug,
         0.15461e0 * tg + 0.8954e0 * ug AS num,
         0.0000451e0 * dr + 0.0004487e0 AS den
  FROM obs_store)
SELECT loc, yyyy, mm, dd,
       CASE WHEN dr IS NULL OR tg IS NULL OR ug IS NULL THEN NULL
            WHEN den <> 0 THEN num / den
            WHEN num > 0 THEN 'Infinity'::DOUBLE
            WHEN num < 0 THEN '-Infinity'::DOUBLE
            ELSE 'NaN'::DOUBLE END AS ratio
FROM s
"""

RATIO_REPORT_SQL = """
WITH s AS (
  SELECT yyyy, mm, dd, loc,
         0.15461e0 * coalesce(tg, 0) + 0.8954e0 * coalesce(ug, 0) AS num,
         0.0000451e0 * coalesce(dr, 0) + 0.0004487e0 AS den
  FROM obs_store)
SELECT yyyy, mm, dd, loc, CASE WHEN den <> 0 THEN num / den END AS pred_factor
FROM s
"""

SIGMOID_SCORE_SQL = f"""
SELECT loc, yyyy, mm, dd, 1 / (1 + exp(-({_X_SQL}))) AS sigmoid FROM obs_store
"""

SCORES_BY_TOWN_SQL = f"""
WITH s AS (SELECT loc, yyyy, mm, dd, {_X_SQL} AS x FROM obs_store)
SELECT s.loc, s.yyyy, s.mm, s.dd,
       CASE WHEN x > 0 AND 1 + ln(x) <> 0 THEN 1 / (1 + ln(x)) END AS score,
       t.name, t.lat
FROM s LEFT JOIN towns t ON s.loc = CAST(t.town_id AS VARCHAR)
"""


def read_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed observation store, with the schema it holds."""
    return scan_table(spark, "parquet", path=table_path(tables_dir, "obs_store"))


def score_rows(
    store: DataFrame,
    coefficients: S.LinearCoefficients = S.LINEAR,
    undefined: str = "null",
) -> DataFrame:
    """``(loc, yyyy, mm, dd, score)`` for every row of a store, copies included."""
    return store.select(*KEY, S.score(coefficients, undefined).alias("score"))


def write_scores(
    scores: DataFrame,
    path: str | None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    mode: str = "errorifexists",
) -> None:
    """Store score rows in a result table."""
    write_table(scores, fmt, options, mode, path)


def score_observations(
    spark: SparkSession,
    tables_dir: str,
    path: str | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    mode: str = "errorifexists",
) -> DataFrame:
    """Score every stored observation and keep the scores in a result table.

    The table is a path, or one that the data source's options name; with
    neither, the scores go to a new folder under the session's checkpoint
    folder.  They are read back from where they were written.
    """
    if path is None and not options:
        path = scratch_path(spark, "scores")
    write_scores(score_rows(read_store(spark, tables_dir)), path, fmt, options, mode)
    return scan_table(spark, fmt, options, path)


def sink_results(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Store the scores in a result table, replacing what an earlier run left there."""
    return score_observations(spark, tables_dir, path or scratch_path(spark, "score-results"), mode="overwrite")


def linear_predictor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The linear predictor ``x`` of every stored observation."""
    store = read_store(spark, tables_dir)
    return store.select(*KEY, S.linear_predictor_filled().alias("x"))


def log_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``x`` and its response ``1 / (1 + ln x)``, with IEEE values at the edges."""
    store = read_store(spark, tables_dir)
    with_x = store.select(*KEY, S.linear_predictor_filled().alias("x"))
    return with_x.select(*KEY, "x", S.log_response("x", undefined="ieee").alias("response"))


def ratio_predictor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ratio formula over the measures as stored, with IEEE division."""
    store = read_store(spark, tables_dir)
    return store.select(*KEY, S.ratio_predictor(undefined="ieee").alias("ratio"))


def ratio_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ratio prediction factor for every stored row, null measures as 0.

    A zero denominator gives null.  Every row is scored, the first included.
    """
    store = read_store(spark, tables_dir)
    dr, tg, ug = (S.zero_if_null(m) for m in MEASURES)
    factor = S.ratio_predictor(dr, tg, ug, undefined="null")
    return store.select("yyyy", "mm", "dd", "loc", factor.alias("pred_factor"))


def sigmoid_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A true logistic ``1 / (1 + exp(-x))`` of the linear predictor."""
    store = read_store(spark, tables_dir)
    return store.select(*KEY, S.sigmoid(S.linear_predictor_filled()).alias("sigmoid"))


def scores_by_town(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored observation's score with its town's name and latitude.

    A town matches when its id, as decimal text, equals ``loc`` exactly.  The
    towns side is broadcast where Spark finds it small.
    """
    scores = score_rows(read_store(spark, tables_dir))
    towns = read_table(spark, tables_dir, "towns").select(
        id_text("town_id").alias("_town"), "name", "lat"
    )
    joined = scores.join(towns, scores["loc"] == towns["_town"], "left")
    return joined.select(*KEY, "score", "name", "lat")


def join_scores_on_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each row's key joined to its score through a shared row index.

    The result equals :func:`score_rows`; the index join is kept as the
    explicit operator it demonstrates.  Each side carries only its own
    columns through the shuffle on the index.
    """
    indexed = with_row_index(read_store(spark, tables_dir), OBSERVATION_COLUMNS)
    keys = indexed.select("idx", *KEY)
    scores = indexed.select("idx", S.score().alias("score"))
    return join_on_index(keys, scores).select(*KEY, "score")


JOIN_ON_INDEX_SQL = SCORE_OBSERVATIONS_SQL
SINK_RESULTS_SQL = SCORE_OBSERVATIONS_SQL
