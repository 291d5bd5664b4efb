"""Every job whose result SQL can state returns the same rows as DuckDB.

The SQL constants live next to the jobs; DuckDB runs them over the same
Parquet tables, registered as views under their names.
"""

from __future__ import annotations

import pytest

from obsflow.plans import demand, messages, people, scoring, store, towns, weather
from obsflow.streaming import jobs as streams
from obsflow.streaming import live
from oracle import assert_same_rows

CASES = [
    (scoring.score_observations, scoring.SCORE_OBSERVATIONS_SQL),
    (scoring.linear_predictor, scoring.LINEAR_PREDICTOR_SQL),
    (scoring.log_response, scoring.LOG_RESPONSE_SQL),
    (scoring.ratio_predictor, scoring.RATIO_PREDICTOR_SQL),
    (scoring.ratio_report, scoring.RATIO_REPORT_SQL),
    (scoring.sigmoid_score, scoring.SIGMOID_SCORE_SQL),
    (scoring.scores_by_town, scoring.SCORES_BY_TOWN_SQL),
    (scoring.sink_results, scoring.SINK_RESULTS_SQL),
    (scoring.join_scores_on_index, scoring.JOIN_ON_INDEX_SQL),
    (store.scan_table, store.SCAN_TABLE_SQL),
    (store.scan_typed_columns, store.SCAN_TYPED_COLUMNS_SQL),
    (store.project_typed, store.PROJECT_TYPED_SQL),
    (store.key_by, store.KEY_BY_SQL),
    (store.count_rows, store.COUNT_ROWS_SQL),
    (store.source_range, store.SOURCE_RANGE_SQL),
    (store.map_increment, store.MAP_INCREMENT_SQL),
    (store.row_index, store.ROW_INDEX_SQL),
    (store.lookup_rows_by_index, store.LOOKUP_BY_INDEX_SQL),
    (store.preview_limit, store.PREVIEW_LIMIT_SQL),
    (store.write_store_by_key, store.WRITE_STORE_BY_KEY_SQL),
    (store.repair_counter_dates, store.REPAIR_COUNTER_DATES_SQL),
    (store.fit_score_coefficients, store.FIT_SCORE_COEFFICIENTS_SQL),
    (messages.split_fields, messages.SPLIT_FIELDS_SQL),
    (messages.cast_fields, messages.CAST_FIELDS_SQL),
    (messages.group_by_key, messages.GROUP_BY_KEY_SQL),
    (messages.count_distinct_keys, messages.COUNT_DISTINCT_KEYS_SQL),
    (messages.latest_by_key, messages.LATEST_BY_KEY_SQL),
    (messages.latest_by_loc_year, messages.LATEST_BY_LOC_YEAR_SQL),
    (messages.redelivered_messages, messages.REDELIVERED_MESSAGES_SQL),
    (messages.corrected_observations, messages.CORRECTED_OBSERVATIONS_SQL),
    (weather.fill_missing_measures, weather.FILL_MISSING_MEASURES_SQL),
    (weather.dry_spells, weather.DRY_SPELLS_SQL),
    (weather.monthly_weather_anomalies, weather.MONTHLY_WEATHER_ANOMALIES_SQL),
    (messages.arrival_delay_report, messages.ARRIVAL_DELAY_REPORT_SQL),
    (messages.quarantine_malformed, messages.QUARANTINE_MALFORMED_SQL),
    (messages.compact_upsert_log, messages.COMPACT_UPSERT_LOG_SQL),
    (towns.filter_compare, towns.FILTER_COMPARE_SQL),
    (towns.towns_preview, towns.TOWNS_PREVIEW_SQL),
    (towns.sort_by, towns.SORT_BY_SQL),
    (towns.top_towns_by_name, towns.TOP_TOWNS_BY_NAME_SQL),
    (towns.small_towns_lowest_lat, towns.SMALL_TOWNS_LOWEST_LAT_SQL),
    (towns.round_to_bucket, towns.ROUND_TO_BUCKET_SQL),
    (towns.first_letter, towns.FIRST_LETTER_SQL),
    (towns.count_by_initial, towns.COUNT_BY_INITIAL_SQL),
    (towns.histogram_rounded, towns.HISTOGRAM_ROUNDED_SQL),
    (towns.join_key_lookup, towns.JOIN_KEY_LOOKUP_SQL),
    (people.project_columns, people.PROJECT_COLUMNS_SQL),
    (demand.demand_by_year, demand.DEMAND_BY_YEAR_SQL),
    (demand.fit_demand_trend, demand.FIT_DEMAND_TREND_SQL),
    (demand.forecast_yearly_demand, demand.FORECAST_YEARLY_DEMAND_SQL),
    (demand.backtest_demand_forecast, demand.BACKTEST_DEMAND_FORECAST_SQL),
    (messages.repair_store_from_topic, messages.REPAIR_STORE_FROM_TOPIC_SQL),
]

STREAM_CASES = [
    (streams.stream_topic_strings, streams.STREAM_TOPIC_STRINGS_SQL),
    (streams.stream_topic_raw, streams.STREAM_TOPIC_RAW_SQL),
    (streams.stream_decode, streams.STREAM_DECODE_SQL),
    (streams.population_stream_console, streams.POPULATION_STREAM_CONSOLE_SQL),
    (streams.stream_microbatch, streams.STREAM_MICROBATCH_SQL),
    (streams.stream_parse, streams.STREAM_PARSE_SQL),
    (streams.stream_upsert, streams.STREAM_UPSERT_SQL),
    (streams.stream_checkpoint, streams.STREAM_CHECKPOINT_SQL),
    (streams.ingest_observations, streams.INGEST_OBSERVATIONS_SQL),
    (live.weekly_weather_stream, live.WEEKLY_WEATHER_STREAM_SQL),
    (live.silent_locations, live.SILENT_LOCATIONS_SQL),
    (live.population_at_message_time, live.POPULATION_AT_MESSAGE_TIME_SQL),
    (streams.compact_store_with_log, streams.COMPACT_STORE_WITH_LOG_SQL),
    (messages.backfill_store, messages.BACKFILL_STORE_SQL),
    (streams.run_score_then_ingest, streams.RUN_SCORE_THEN_INGEST_SQL),
    (streams.score_ingested_observations, streams.SCORE_INGESTED_OBSERVATIONS_SQL),
    (streams.update_towns_from_topic, streams.UPDATE_TOWNS_FROM_TOPIC_SQL),
]


def _id(case):
    return case[0].__name__


@pytest.mark.parametrize("case", CASES, ids=_id)
def test_batch_job_matches_sql(spark, sf001, case):
    job, sql = case
    assert_same_rows(job(spark, sf001), sf001, sql, digits=9)


@pytest.mark.parametrize("case", CASES, ids=_id)
def test_batch_job_matches_sql_on_odd_tables(spark, odd_dir, case):
    job, sql = case
    assert_same_rows(job(spark, odd_dir), odd_dir, sql, digits=9)


@pytest.mark.parametrize("case", STREAM_CASES, ids=_id)
def test_stream_job_matches_sql(spark, sf001, case):
    job, sql = case
    assert_same_rows(job(spark, sf001), sf001, sql, digits=9)


@pytest.mark.parametrize(
    "job,sql",
    [(getattr(towns, n), getattr(towns, f"{n.upper()}_SQL"))
     for n in ("towns_preview", "top_towns_by_name", "small_towns_lowest_lat",
               "count_by_initial", "histogram_rounded")]
    + [(store.preview_limit, store.PREVIEW_LIMIT_SQL)],
)
def test_ordered_results_keep_their_order(spark, sf001, job, sql):
    df = job(spark, sf001)
    first = df.columns[0]
    assert_same_rows(df.orderBy(first) if first == "pos" else df, sf001, sql, digits=9, ordered=True)
