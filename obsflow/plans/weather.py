"""Reports on the stored weather itself: gaps, dry spells and monthly normals.

A stored date counts days from the first of its month, so a day past the month
end belongs to a later month.  Rows that give no calendar date take no part.
A location may hold a large share of the store, so its days are worked on year
by year.
"""

from __future__ import annotations

from functools import reduce
from operator import add, or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsflow.functions.dates import counter_date
from obsflow.operators.asof import last_known
from obsflow.plans.scoring import read_store
from obsflow.schemas import MEASURES, OBSERVATION_COLUMNS

_DATED_SQL = """
SELECT *, CASE WHEN mm BETWEEN 1 AND 12 AND dd >= 1
                    AND make_date(yyyy, mm, 1) + (dd - 1) BETWEEN DATE '0001-01-01' AND DATE '9999-12-31'
               THEN make_date(yyyy, mm, 1) + (dd - 1) END AS day
FROM obs_store
"""
_BEFORE = "OVER (PARTITION BY loc ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
FILL_MISSING_MEASURES_SQL = f"""
WITH dated AS ({_DATED_SQL}),
days AS (SELECT loc, day, max(dr) AS dr, max(tg) AS tg, max(ug) AS ug FROM dated WHERE day IS NOT NULL GROUP BY ALL),
known AS (SELECT loc, day, last_value(dr IGNORE NULLS) {_BEFORE} AS dr, last_value(tg IGNORE NULLS) {_BEFORE} AS tg,
                 last_value(ug IGNORE NULLS) {_BEFORE} AS ug FROM days)
SELECT d.loc, d.yyyy, d.mm, d.dd, coalesce(d.dr, k.dr) AS dr, coalesce(d.tg, k.tg) AS tg, coalesce(d.ug, k.ug) AS ug,
       CAST((d.dr IS NULL AND k.dr IS NOT NULL)::INT + (d.tg IS NULL AND k.tg IS NOT NULL)::INT
            + (d.ug IS NULL AND k.ug IS NOT NULL)::INT AS INTEGER) AS filled
FROM dated d LEFT JOIN known k ON d.loc = k.loc AND d.day = k.day
"""
DRY_SPELLS_SQL = f"""
WITH dry AS (SELECT loc, day FROM ({_DATED_SQL}) WHERE day IS NOT NULL GROUP BY ALL HAVING bool_and(coalesce(dr = 0, false))),
runs AS (SELECT loc, day, day - CAST(row_number() OVER (PARTITION BY loc ORDER BY day) AS INTEGER) AS run FROM dry)
SELECT loc, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS days FROM runs GROUP BY loc, run
"""
MONTHLY_WEATHER_ANOMALIES_SQL = f"""
WITH months AS (SELECT loc, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
                       avg(dr) AS dr, avg(tg) AS tg, avg(ug) AS ug
                FROM (SELECT DISTINCT * FROM ({_DATED_SQL})) WHERE day IS NOT NULL GROUP BY ALL)
SELECT *, avg(dr) OVER same AS dr_normal, avg(tg) OVER same AS tg_normal, avg(ug) OVER same AS ug_normal
FROM months WINDOW same AS (PARTITION BY loc, month)
"""


def dated_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored rows with ``day``, their calendar date or null."""
    return read_store(spark, tables_dir).select(*OBSERVATION_COLUMNS, counter_date().alias("day"))


def fill_missing_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored row with its missing measures filled from the location's last earlier day that has them.

    If that day has several values, the greatest is taken.  ``filled`` counts
    the measures filled.  Complete rows are passed on without a shuffle.
    """
    rows = dated_store(spark, tables_dir)
    gap = F.col("day").isNotNull() & reduce(or_, [F.col(m).isNull() for m in MEASURES])
    days = rows.where("day is not null").groupBy("loc", "day").agg(*[F.max(m).alias(m) for m in MEASURES], F.max(gap).alias("gap"))
    known = last_known(days, ["loc"], F.year("day"), ["day"], MEASURES).where("gap")
    known = known.select("loc", "day", *[f"last_{m}" for m in MEASURES])
    filled = reduce(add, [(F.col(m).isNull() & F.col(f"last_{m}").isNotNull()).cast("int") for m in MEASURES])
    mended = rows.where(gap).join(known, ["loc", "day"]).select(
        "loc", "yyyy", "mm", "dd", *[F.coalesce(m, f"last_{m}").alias(m) for m in MEASURES], filled.alias("filled")
    )
    return rows.where(~gap).select(*OBSERVATION_COLUMNS, F.lit(0).alias("filled")).union(mended)


def dry_spells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's runs of consecutive days without precipitation, single days included.

    A day is dry if all rows stored for it have ``dr`` = 0.  Runs are found
    within each year; those that meet at its end are then joined.
    """
    rows = dated_store(spark, tables_dir).where("day is not null")
    dry = rows.groupBy("loc", F.unix_date("day").alias("day")).agg(F.every(F.coalesce(F.col("dr") == 0, F.lit(False))).alias("dry")).where("dry")
    year = F.year(F.date_from_unix_date("day")).alias("year")
    place = F.row_number().over(Window.partitionBy("loc", year).orderBy("day"))
    parts = dry.select("loc", year, "day", (F.col("day") - place).alias("run")).groupBy("loc", "year", "run").agg(
        F.min("day").alias("first"), F.max("day").alias("last")
    )
    in_order = Window.partitionBy("loc").orderBy("first")
    begins = F.coalesce(F.col("first") != F.lag("last").over(in_order) + 1, F.lit(True)).cast("int")
    numbered = parts.withColumn("begins", begins).withColumn("spell", F.sum("begins").over(in_order))
    spells = numbered.groupBy("loc", "spell").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return spells.select(
        "loc",
        F.date_from_unix_date("first").alias("first_day"),
        F.date_from_unix_date("last").alias("last_day"),
        (F.col("last") - F.col("first") + 1).alias("days"),
    )


def monthly_weather_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's monthly means beside what is normal there in that month of the year.

    A normal is the mean of the monthly means of all years.  Exact copies of a
    row count once.
    """
    rows = dated_store(spark, tables_dir).where("day is not null").distinct()
    months = rows.groupBy("loc", F.year("day").alias("year"), F.month("day").alias("month")).agg(*[F.avg(m).alias(m) for m in MEASURES])
    same = Window.partitionBy("loc", "month")
    return months.withColumns({f"{m}_normal": F.avg(m).over(same) for m in MEASURES})
