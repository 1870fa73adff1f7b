"""Compare every query that has an exact result against its reference SQL."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from isotherm.analytics import sql as analytics
from isotherm.audits import sql as audits
from isotherm.catalog import QUERIES
from isotherm.plans import sql as plans
from isotherm.serving import sql as serving
from isotherm.streaming import sql as streaming
from tests.comparison import assert_same_rows
from tests.samples import values

EXPECTED = {
    "gold_hourly_refresh": plans.HOURLY_GOLD,
    "gold_hourly_full_history": plans.COMBINED_HOURLY_GOLD,
    "gold_hourly_listed_names": plans.HOURLY_GOLD_WITH_CANONICAL_NAMES,
    "gold_hourly_repaired": plans.HOURLY_GOLD_AFTER_REPAIRS,
    "gold_hourly_incremental": plans.CAUGHT_UP_HOURLY_GOLD,
    "gold_database_export": plans.EXPORTED_DATES,
    "gold_daily_refresh": plans.GATED_DAILY_GOLD,
    "gold_daily_gate_block": plans.BLOCKING_GROUPS,
    "gold_daily_incremental": plans.CAUGHT_UP_DAILY_GOLD,
    "silver_purge_bad_rows": plans.PURGED_HOURS,
    "silver_retention": plans.RETAINED_DATES,
    "silver_dedup_latest": plans.OBSERVATIONS_WITH_DUPLICATE_STATS,
    "silver_temperature_repairs": plans.TEMPERATURE_REPAIRS,
    "silver_unify_layouts": plans.UNIFIED_SILVER,
    "silver_merge_new_events": plans.MERGED_SILVER,
    "decode_topic_events": plans.BRONZE_EVENTS,
    "topic_dead_letters": plans.DEAD_LETTERS,
    "backfill_wind_and_pressure": plans.FULL_OBSERVATIONS,
    "backfill_service_alerts": plans.SERVICE_ALERTS,
    "backfill_poll_list": plans.ENRICHED_POLL_LIST,
    "publish_responses_to_topic": plans.PUBLISHED_RESPONSES,
    "raw_files_to_silver": plans.PASSING_RUN_ROWS,
    "raw_files_archive_or_quarantine": plans.ROUTED_OBJECTS,
    "raw_files_to_daily_gold": plans.DAILY_GOLD_WITH_PASSING_RUNS,
    "quarantine_recovery": plans.QUARANTINE_OUTCOMES,
    "stream_gated_silver": streaming.GATED_EVENTS,
    "stream_restart_recovery": streaming.ROWS_BY_RUN,
    "responses_to_hourly_gold": streaming.HOURLY_GOLD_FROM_RESPONSES,
    "stream_dedup_events": streaming.DEDUPLICATED_OBSERVATIONS,
    "stream_raw_file_ingest": streaming.FILES_BY_DESTINATION,
    "stream_event_log": streaming.LOG_LINES,
    "stream_topic_health": streaming.HEALTH_COUNTERS,
    "stream_feed_sessions": streaming.FEED_SESSIONS,
    "stream_current_conditions": streaming.LIVE_CONDITIONS,
    "stream_hourly_gold": streaming.HOURLY_GOLD_FROM_TOPIC,
    "stream_sliding_country_temperature": streaming.COUNTRY_WINDOWS,
    "stream_frost_alerts": streaming.FROST_ALERTS,
    "stream_city_outliers": streaming.CITY_OUTLIERS,
    "dashboard_kpis": serving.SUMMARY_METRICS,
    "dashboard_trend_pivot": serving.TOP_CITIES_TREND,
    "dashboard_latest_first": serving.LATEST_DAYS_FIRST,
    "dashboard_from_hourly_gold": serving.HOURLY_GOLD_DASHBOARD,
    "gold_hourly_ranking": serving.HOURLY_RANKING,
    "gold_daily_from_hourly": serving.DAILY_FROM_HOURLY,
    "gold_date_range_read": serving.LAST_WEEK_BY_CITY,
    "gold_folder_union": serving.COMBINED_GOLD,
    "city_current_conditions": serving.CURRENT_CONDITIONS,
    "fetch_failures_by_status": audits.FAILED_POLLS,
    "poll_outages": audits.POLL_OUTAGES,
    "poll_yield_by_city": audits.POLL_YIELD,
    "topic_offset_gaps": audits.OFFSET_GAPS,
    "raw_schema_drift": audits.SCHEMA_DRIFT,
    "batch_stream_parity": audits.PATH_PARITY,
    "silver_rule_violations": audits.RULE_VIOLATIONS,
    "silver_quality_profile": audits.QUALITY_PROFILE,
    "silver_batch_verdicts": audits.BATCH_VERDICTS,
    "gate_culprit_cities": audits.GATE_CULPRITS,
    "ingest_lag_profile": audits.LAG_PROFILE,
    "poll_completeness": audits.COMPLETENESS,
    "unlisted_city_spellings": audits.UNLISTED_SPELLINGS,
    "silver_gold_reconciliation": audits.STALE_DATES,
    "gold_hourly_revisions": audits.REVISED_HOURS,
    "reporting_gaps": audits.SILENCES,
    "stuck_sensor_runs": audits.STUCK_RUNS,
    "temperature_spikes": audits.SPIKES,
    "robust_city_limits": audits.CLIPPED_LIMITS,
    "hourly_gap_fill": analytics.FILLED_HOURS,
    "rolling_day_temperature": analytics.ROLLING_TEMPERATURE,
    "local_hour_profile": analytics.TYPICAL_DAY,
    "sky_condition_durations": analytics.SKY_DURATIONS,
    "daily_anomaly_vs_baseline": analytics.DAILY_ANOMALIES,
    "monthly_climate_summary": analytics.MONTHLY_SUMMARY,
    "city_temperature_trend": analytics.TEMPERATURE_TRENDS,
    "daily_extreme_cities": analytics.EXTREME_CITIES,
    "frost_spells": analytics.FROST_SPELLS,
    "country_week_rollup": analytics.COUNTRY_WEEKS,
    "neighbour_temperature_check": analytics.NEIGHBOUR_CHECK,
    "thermometer_level_shifts": analytics.LEVEL_SHIFTS,
    "daily_precipitation_and_wind": analytics.PRECIPITATION_AND_WIND,
    "temperature_map_grid": analytics.TEMPERATURE_GRID,
    "frost_regions": analytics.FROZEN_REGIONS,
}


def utc_now():
    return datetime.now(timezone.utc).replace(tzinfo=None)


@pytest.mark.parametrize("name", EXPECTED, scope="module")
def test_query_matches_sql(spark, data, name):
    data.assert_matches(QUERIES[name](spark, data.folder), EXPECTED[name])


def test_streamed_silver_uses_utc_processing_time(spark, data):
    started_at = utc_now().replace(microsecond=0)
    result_df = QUERIES["stream_topic_to_silver"](spark, data.folder)

    ingestion_columns = ("ingested_at", "year", "month", "day")
    data.assert_matches(
        result_df.drop(*ingestion_columns), streaming.SILVER_OBSERVATIONS
    )
    for ingested_at, *date_parts in (
        result_df.select(*ingestion_columns).distinct().collect()
    ):
        assert started_at <= ingested_at <= utc_now()
        assert date_parts == [ingested_at.year, ingested_at.month, ingested_at.day]


def test_city_report_timestamp_is_utc_run_time(spark, data):
    started_at = utc_now().replace(microsecond=0)
    result_df = QUERIES["scheduled_city_report"](spark, data.folder)

    data.assert_matches(result_df.drop("report_stamp"), plans.CITY_AVERAGES)
    for timestamp in values(result_df, "report_stamp"):
        assert started_at <= datetime.strptime(timestamp, "%Y%m%d_%H%M%S") <= utc_now()


def test_full_history_report_keeps_separate_snapshot_per_run(spark, data):
    result_df = QUERIES["scheduled_report_all_history"](spark, data.folder)

    data.assert_matches(result_df.drop("report_stamp"), plans.CITY_AVERAGES_BY_RUN)
    timestamps = list(dict(values(result_df, "run", "report_stamp")).values())
    assert timestamps == sorted(set(timestamps))


def test_replayed_events_decode_to_source_fields(spark, data):
    result_df = QUERIES["legacy_replay_to_topic"](spark, data.folder)

    data.assert_matches(result_df.drop("value"), plans.REPLAYED_FIELDS)
    for row in result_df.collect():
        event = json.loads(row.value)
        assert (event.get("name"), event.get("dt"), event["cod"]) == (
            row.name,
            row.dt,
            200,
        )
        assert (event["main"].get("temp"), event["main"]["humidity"]) == (
            row.temp,
            row.humidity,
        )
        assert event["weather"] == [{"description": row.description}]


def test_landed_json_matches_source_responses(spark, data):
    result_df = QUERIES["land_raw_files"](spark, data.folder)

    def parse_bodies(rows):
        return [(*columns, json.loads(body)) for *columns, body in rows]

    assert_same_rows(
        parse_bodies(result_df.collect()),
        parse_bodies(data.rows(plans.LANDED_RESPONSES)),
    )
    body = F.col("body")
    assert result_df.filter(~body.startswith('{\n    "') & (body != "{}")).isEmpty()


def test_full_trend_pivot_contains_all_daily_gold_averages(spark, data):
    result_df = QUERIES["dashboard_trend_all_cities"](spark, data.folder)

    cities = sorted(
        {city for (city,) in data.rows("SELECT city FROM silver_legacy")} - {None}
    )
    assert all(
        name.startswith(city)
        for name, city in zip(result_df.columns[1:], cities, strict=True)
    )
    cells = [
        (date, city, average)
        for date, *averages in result_df.collect()
        for city, average in zip(cities, averages)
        if average is not None
    ]
    assert_same_rows(cells, data.rows(serving.TREND_CELLS))


def test_trend_lines_contain_all_daily_gold_averages_in_date_order(spark, data):
    lines = QUERIES["dashboard_trend_lines"](spark, data.folder).collect()

    assert all(line.dates == sorted(line.dates) for line in lines)
    cells = [
        (date, line.city, average)
        for line in lines
        for date, average in zip(line.dates, line.avg_temps, strict=True)
    ]
    assert_same_rows(cells, data.rows(serving.TREND_CELLS))
