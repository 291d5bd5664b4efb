"""Live views of the weather topic: weekly averages, silent locations, population when a record was sent.

Each micro-batch adds its part to tables under the view's folder, so a later
call with the same folder goes on where the last one ended, and records count
whatever their age and order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from obsflow.functions.dates import counter_date
from obsflow.functions.parsing import parse_populations
from obsflow.operators.asof import last_known
from obsflow.operators.upsert import latest_by_key
from obsflow.plans.messages import PARSED_MESSAGES_SQL
from obsflow.schemas import MEASURES, MESSAGE_POSITION, OBSERVATION_KEY, WRITE_ORDER
from obsflow.sources.tables import read_table, spread
from obsflow.streaming import ingest as I
from obsflow.streaming.jobs import population_stream, weather_stream
from obsflow.streaming.runner import drain
from obsflow.streaming.sinks import start_batches
from obsflow.workspace import scratch_path

KEY = list(OBSERVATION_KEY)
ORDER = list(WRITE_ORDER)
POSITION = list(MESSAGE_POSITION)

SILENT_DAYS = 30
DAY_MICROS = 86_400_000_000

_ORDER_FIELDS = "timestamp timestamp, partition int, offset long"
WEEK_LOG = f"loc string, yyyy int, mm int, dd int, dr double, tg double, ug double, {_ORDER_FIELDS}, week_start date, batch_id long, year int"
WEEKS = "loc string, week_start date, observations long, dr double, tg double, ug double, batch_id long"
SPANS = "loc string, span long, first long, last long, batch_id long"
CLOCK = "latest long, batch_id long"
SENT = f"topic string, {_ORDER_FIELDS}, loc string, yyyy int, mm int, dd int, batch_id long"
POPULATIONS = f"{_ORDER_FIELDS}, loc string, pop int, batch_id long"

WEEKLY_WEATHER_STREAM_SQL = f"""
WITH latest AS (
    SELECT DISTINCT ON (loc, yyyy, mm, dd) * FROM ({PARSED_MESSAGES_SQL}) WHERE valid
    ORDER BY loc, yyyy, mm, dd, "timestamp" DESC, "partition" DESC, "offset" DESC
), dated AS (
    SELECT *, make_date(yyyy, mm, 1) + (dd - 1) AS day FROM latest
    WHERE mm BETWEEN 1 AND 12 AND dd >= 1
)
SELECT loc, CAST(date_trunc('week', day) AS DATE) AS week_start, count(*) AS observations,
       avg(dr) AS dr, avg(tg) AS tg, avg(ug) AS ug
FROM dated WHERE day BETWEEN DATE '0001-01-01' AND DATE '9999-12-31' GROUP BY ALL
"""
SILENT_LOCATIONS_SQL = f"""
WITH seen AS (SELECT loc, "timestamp" AS last_seen, lead("timestamp") OVER (PARTITION BY loc ORDER BY "timestamp") AS back_at
              FROM ({PARSED_MESSAGES_SQL}) WHERE valid)
SELECT * FROM seen
WHERE coalesce(back_at, (SELECT max("timestamp") FROM obs_messages)) > last_seen + INTERVAL {SILENT_DAYS * 24} HOUR
"""
POPULATION_AT_MESSAGE_TIME_SQL = f"""
WITH weather AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", loc, yyyy, mm, dd FROM ({PARSED_MESSAGES_SQL}) WHERE valid),
records AS (
    SELECT decode(key) AS loc, regexp_extract(decode(value), '(?s)^.*,([+-]?[0-9]+)?,([+-]?[0-9]+([.][0-9]+)?)$', ['pop', 'lat']) AS f,
           "timestamp", "partition", "offset"
    FROM pop_messages
), changes AS (
    SELECT loc, TRY_CAST(f.pop AS INTEGER) AS pop, "timestamp", "partition", "offset" FROM records
    WHERE f.lat <> '' AND (f.pop = '' OR TRY_CAST(f.pop AS INTEGER) IS NOT NULL)
), known AS (
    SELECT w.topic, w."partition", w."offset", arg_max({{'pop': c.pop}}, (c."timestamp", c."partition", c."offset")) AS found
    FROM weather w JOIN changes c ON c.loc = w.loc AND c."timestamp" <= w."timestamp" GROUP BY ALL
)
SELECT w.topic, w."partition", w."offset", w.loc, w.yyyy, w.mm, w.dd,
       CASE WHEN k.topic IS NULL THEN t.pop ELSE k.found.pop END AS pop
FROM weather w LEFT JOIN known k ON (k.topic, k."partition", k."offset") = (w.topic, w."partition", w."offset")
LEFT JOIN towns t ON CAST(t.town_id AS VARCHAR) = w.loc
"""


def weekly_weather_stream(
    spark: SparkSession, tables_dir: str, view_dir: str | None = None, messages: DataFrame | None = None
) -> DataFrame:
    """Weekly averages per location, updated with every batch of observations and corrections.

    Only a key's latest valid record counts.  A batch adds its latest records
    to a log laid out by year and works out the averages of the weeks that it
    touches again, reading only the years of those weeks.  Weeks begin on Monday.
    """
    root = view_dir or scratch_path(spark, "weekly-weather")
    monday = F.date_sub("day", F.weekday("day"))

    def update(batch: DataFrame, batch_id: int) -> None:
        writes = I.batch_writes(I.parse_batch(batch)).withColumn("day", counter_date())
        latest = latest_by_key(writes, KEY, ORDER, [*MEASURES, *ORDER, "day"]).where("day is not null")
        dated = latest.withColumns({"week_start": monday, "year": F.year(monday)}).drop("day")
        I.write_batch_partition(dated.hint("rebalance", "year"), f"{root}/log", batch_id, ["year"])
        log = I.read_batch_table(batch.sparkSession, f"{root}/log", WEEK_LOG)
        touched = log.where(F.col(I.BATCH) == batch_id).select("loc", "week_start", "year").distinct()
        years = [row.year for row in touched.select("year").distinct().collect()]  # at most 9,999
        again = log.where(F.col("year").isin(years)).join(touched.drop("year"), ["loc", "week_start"], "left_semi")
        current = latest_by_key(again, KEY, ORDER, [*MEASURES, "week_start"])
        weeks = current.groupBy("loc", "week_start").agg(F.count("*").alias("observations"), *[F.avg(m).alias(m) for m in MEASURES])
        I.write_batch_partition(weeks, f"{root}/weeks", batch_id)

    drain(start_batches(weather_stream(spark, tables_dir) if messages is None else messages, update, f"{root}/checkpoint"))
    weeks = I.read_batch_table(spark, f"{root}/weeks", WEEKS)
    return latest_by_key(weeks, ["loc", "week_start"], [I.BATCH], ["observations", *MEASURES])


def silences(spark: SparkSession, view_dir: str) -> DataFrame:
    """The silences known so far, also while the stream runs: loc, last_seen, back_at (null if still silent)."""
    spans = I.read_batch_table(spark, f"{view_dir}/spans", SPANS)
    spans = spans.groupBy("loc", "span").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    now = I.read_batch_table(spark, f"{view_dir}/clock", CLOCK).agg(F.max("latest")).first()[0]
    back = F.lead("first").over(Window.partitionBy("loc").orderBy("span"))
    silent = spans.withColumn("back", back).where(F.coalesce("back", F.lit(now)) - F.col("last") > SILENT_DAYS * DAY_MICROS)
    return silent.select("loc", F.timestamp_micros("last").alias("last_seen"), F.timestamp_micros("back").alias("back_at"))


def silent_locations(
    spark: SparkSession, tables_dir: str, view_dir: str | None = None, messages: DataFrame | None = None
) -> DataFrame:
    """When each location stopped sending for over 30 days, and when it came back.

    Time is cut into spans of 30 days.  Within one a location cannot fall
    silent, so its first and last record there say all; a batch adds just
    these.  The topic's latest record tells the time: a location is reported
    without waiting for its next record, and a late record mends the report.
    """
    root = view_dir or scratch_path(spark, "silent-locations")
    at = F.unix_micros("timestamp")

    def update(batch: DataFrame, batch_id: int) -> None:
        seen = I.parse_batch(batch).where("valid").select("loc", at.alias("at"))
        span = F.floor(F.col("at") / (SILENT_DAYS * DAY_MICROS)).alias("span")
        I.write_batch_partition(seen.groupBy("loc", span).agg(F.min("at").alias("first"), F.max("at").alias("last")), f"{root}/spans", batch_id)
        I.write_batch_partition(batch.agg(F.max(at).alias("latest")), f"{root}/clock", batch_id)

    drain(start_batches(weather_stream(spark, tables_dir) if messages is None else messages, update, f"{root}/checkpoint"))
    return silences(spark, root)


def population_at_message_time(
    spark: SparkSession,
    tables_dir: str,
    view_dir: str | None = None,
    messages: DataFrame | None = None,
    populations: DataFrame | None = None,
) -> DataFrame:
    """Each valid weather record with the population that its town had when it was sent.

    That is the town's latest valid population record stamped no later, or
    else the towns table's entry.  Both topics are kept in logs and matched on
    reading, month by month, so it does not matter which one is ahead.
    """
    root = view_dir or scratch_path(spark, "population-at-time")

    def keep_weather(batch: DataFrame, batch_id: int) -> None:
        valid = I.parse_batch(batch).where("valid").select("topic", *ORDER, *KEY)
        I.write_batch_partition(valid, f"{root}/weather", batch_id)

    def keep_populations(batch: DataFrame, batch_id: int) -> None:
        valid = parse_populations(spread(batch), keep=tuple(ORDER)).where("valid").select(*ORDER, "loc", "pop")
        I.write_batch_partition(valid, f"{root}/populations", batch_id)

    weather = weather_stream(spark, tables_dir) if messages is None else messages
    drain(start_batches(weather, keep_weather, f"{root}/weather-checkpoint"))
    drain(start_batches(population_stream(spark, tables_dir) if populations is None else populations, keep_populations, f"{root}/population-checkpoint"))
    sent = I.read_batch_table(spark, f"{root}/weather", SENT).drop(I.BATCH).dropDuplicates(POSITION)
    known = I.read_batch_table(spark, f"{root}/populations", POPULATIONS)
    changes = known.select("loc", *ORDER, F.lit(0).alias("asks"), F.struct("pop").alias("known"))
    rows = changes.unionByName(sent.withColumn("asks", F.lit(1)), allowMissingColumns=True)
    month = F.floor(F.unix_micros("timestamp") / (30 * DAY_MICROS))
    told = last_known(rows, ["loc"], month, ["timestamp", "asks", "partition", "offset"], ["known"]).where("asks = 1")
    towns = read_table(spark, tables_dir, "towns").select(F.col("town_id").cast("string").alias("loc"), F.col("pop").alias("listed"))
    pop = F.when(F.col("last_known").isNotNull(), F.col("last_known.pop")).otherwise(F.col("listed"))
    return told.join(towns, "loc", "left").select(*POSITION, *KEY, pop.alias("pop"))
