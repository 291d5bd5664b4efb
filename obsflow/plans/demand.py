"""Yearly water demand: totals, a trend line and per-series forecasts.

Consumption arrives as lines of headerless ``Year,Consumption`` CSV files.
A line counts when both fields are plain integers; a trailing carriage
return is dropped and empty lines are skipped.  Every job is a partial
aggregate, so one very long series costs no more than many short ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsflow.functions.parsing import consumption_fields, strip_carriage_return
from obsflow.functions.scoring import zero_if_null
from obsflow.operators.regression import UndeterminedFit, grouped_line_forecast, least_squares, line_fit
from obsflow.sources.tables import read_table
from obsflow.workspace import scratch_path

# Demand lines parsed in SQL with the same rules as consumption_lines.
CONSUMPTION_LINES_SQL = """
WITH l AS (SELECT file, line_no, regexp_replace(line, '\\r$', '') AS t FROM demand_lines),
s AS (SELECT file, line_no, string_split(t, ',') AS f FROM l WHERE t <> '')
SELECT file, line_no,
       CASE WHEN regexp_full_match(f[1], '[+-]?[0-9]+') THEN TRY_CAST(f[1] AS INTEGER) END AS "Year",
       CASE WHEN regexp_full_match(f[2], '[+-]?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS "Consumption"
FROM s
"""
DEMAND_BY_YEAR_SQL = f"""
SELECT "Year", CAST(sum("Consumption") AS BIGINT) AS consumption, count(*) AS lines
FROM ({CONSUMPTION_LINES_SQL}) WHERE "Year" IS NOT NULL AND "Consumption" IS NOT NULL
GROUP BY "Year"
"""
FIT_DEMAND_TREND_SQL = f"""
SELECT regr_intercept("Consumption", "Year") AS intercept,
       regr_slope("Consumption", "Year") AS slope,
       CAST(regr_count("Consumption", "Year") AS BIGINT) AS n
FROM ({CONSUMPTION_LINES_SQL})
"""
FORECAST_YEARLY_DEMAND_SQL = f"""
SELECT file, CAST(max("Year") + 1 AS INTEGER) AS year,
       regr_intercept("Consumption", "Year") + regr_slope("Consumption", "Year") * (max("Year") + 1) AS forecast
FROM ({CONSUMPTION_LINES_SQL}) WHERE "Year" IS NOT NULL AND "Consumption" IS NOT NULL
GROUP BY file HAVING min("Year") < max("Year")
"""
BACKTEST_DEMAND_FORECAST_SQL = f"""
WITH valid AS (SELECT * FROM ({CONSUMPTION_LINES_SQL}) WHERE "Year" IS NOT NULL AND "Consumption" IS NOT NULL),
years AS (SELECT file, "Year", avg("Consumption") AS actual FROM valid GROUP BY file, "Year")
SELECT y.file, y."Year" AS year, y.actual,
       regr_intercept(v."Consumption", v."Year") + regr_slope(v."Consumption", v."Year") * y."Year" AS forecast
FROM years y JOIN valid v ON v.file = y.file AND v."Year" < y."Year"
GROUP BY y.file, y."Year", y.actual HAVING count(DISTINCT v."Year") >= 2
"""

WEATHER = ("dr", "tg", "ug")


def consumption_lines(lines: DataFrame) -> DataFrame:
    """``(file, Year, Consumption)`` per non-empty line; unparsable fields are null."""
    kept = lines.where(strip_carriage_return("line") != "")
    return kept.select("file", *consumption_fields("line"))


def valid_consumption(lines: DataFrame) -> DataFrame:
    """The lines whose year and consumption both parse; repeated lines stay."""
    parsed = consumption_lines(lines)
    return parsed.where(F.col("Year").isNotNull() & F.col("Consumption").isNotNull())


def read_demand_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the consumption files: ``(file, line_no, line)``."""
    return read_table(spark, tables_dir, "demand_lines")


def demand_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total consumption and counted lines per year over all files."""
    valid = valid_consumption(read_demand_lines(spark, tables_dir))
    return valid.groupBy("Year").agg(
        F.sum("Consumption").cast("long").alias("consumption"),
        F.count(F.lit(1)).alias("lines"),
    )


def fit_demand_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The least-squares line of consumption against year over all files."""
    return line_fit(consumption_lines(read_demand_lines(spark, tables_dir)), "Consumption", "Year")


def forecast_yearly_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next year's consumption per file, from the file's own trend line."""
    valid = valid_consumption(read_demand_lines(spark, tables_dir))
    return grouped_line_forecast(valid, ["file"], "Consumption", "Year", ahead=1)


def backtest_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each year's actual consumption per file beside what the trend of its earlier years forecast.

    Years with fewer than two earlier ones have no forecast and no row.  Lines
    are reduced to sums per file and year first, so a long file brings one row
    per year to the running sums.  These are exact decimals: they grow large
    and are subtracted from each other.
    """
    valid = valid_consumption(read_demand_lines(spark, tables_dir))
    years = valid.groupBy("file", F.col("Year").alias("year")).agg(
        F.avg("Consumption").alias("actual"),
        F.count("*").cast("decimal(12,0)").alias("n"),
        F.sum("Consumption").cast("decimal(20,0)").alias("total"),
    )
    earlier = Window.partitionBy("file").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    x = F.col("year").cast("decimal(10,0)")
    sums = {"years": F.lit(1), "n_all": F.col("n"), "x": F.col("n") * x, "y": F.col("total"), "xx": F.col("n") * x * x, "xy": F.col("total") * x}
    before = years.select("file", "year", "actual", *(F.sum(v).over(earlier).alias(f"_{k}") for k, v in sums.items()))
    slope = F.expr("double(_n_all * _xy - _x * _y) / double(_n_all * _xx - _x * _x)")
    forecast = (F.col("_y").cast("double") + slope * (F.col("_n_all") * x - F.col("_x")).cast("double")) / F.col("_n_all").cast("double")
    return before.where("_years >= 2").select("file", "year", "actual", forecast.alias("forecast"))


def forecast_demand_from_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored year's demand, and its forecast from that year's mean weather.

    The formula is fitted by least squares over the years that have both
    weather and demand.  If these don't determine it, there is no forecast.
    """
    valid = valid_consumption(read_demand_lines(spark, tables_dir))
    demand = valid.groupBy(F.col("Year").alias("year")).agg(F.avg("Consumption").alias("demand"))
    store = read_table(spark, tables_dir, "obs_store")
    weather = store.groupBy(F.col("yyyy").alias("year")).agg(*(F.avg(zero_if_null(m)).alias(m) for m in WEATHER))
    path = scratch_path(spark, "weather-and-demand")
    weather.join(demand, "year", "left").write.parquet(path)  # one row per year, read by each pass of the fit
    years = spark.read.parquet(path)
    try:
        terms = least_squares(years.where("demand is not null"), "demand", WEATHER).collect()
    except UndeterminedFit:
        forecast = F.lit(None).cast("double")
    else:
        coefficients = {row.term: row.coef for row in terms}
        forecast = sum((F.col(m) * coefficients[m] for m in WEATHER), F.lit(coefficients["intercept"]))
    return years.select("year", "demand", forecast.alias("forecast"))
