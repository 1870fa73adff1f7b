"""Live tables updated directly from the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isotherm.functions.clock import (
    date_of,
    from_instant,
    hour_start,
    add_seconds,
    to_instant,
)
from isotherm.operators.cities import country_or_unknown, with_city_details
from isotherm.operators.dedup import deduplicate_by_max, latest_observations
from isotherm.operators.documents import accepted_events
from isotherm.operators.frames import drop_null_rows, null_safe_join
from isotherm.operators.gold import HOURLY_KEY, hourly_stats, temperature_summary_aggs
from isotherm.operators.quality import DEFAULT_RULES
from isotherm.schemas import MEASURED_VALUES, OBSERVATION, SEND_ORDER
from isotherm.session import applying_defaults
from isotherm.sinks.table import Table
from isotherm.streaming.runtime import LARGE_STATE_CONF, Schedule
from isotherm.workspace import materialize

_CONDITIONS_SCHEMA = (
    "city string, actual_weather_time timestamp_ntz, sent_at timestamp_ntz, temperature double, "
    "humidity int, current_sky string, events bigint, bucket int"
)
_VERSION_SCHEMA = f"{OBSERVATION}, ingested_at timestamp_ntz, report_hour timestamp_ntz"
_COUNTRY_WINDOW_SCHEMA = (
    "country string, window_start timestamp_ntz, window_end timestamp_ntz, events bigint, "
    "avg_temp double, min_temp double, max_temp double, late_events bigint, window_date date"
)


def conditions_table(spark: SparkSession, path: str) -> Table:
    """Return the current conditions table: one row per city, hash-partitioned by city name."""
    return Table(spark, path, _CONDITIONS_SCHEMA, ("bucket",), ("city",))


def start_conditions(
    records: DataFrame, table: Table, schedule: Schedule, buckets: int = 16
) -> StreamingQuery:
    """Upsert the latest observation for each city, regardless of arrival order.

    Events timestamped after their send time indicate clock skew and are dropped, as they would mask
    valid observations until that time. Each micro-batch rewrites the buckets containing its cities.
    `buckets` must not change for an existing table.
    """
    events = drop_null_rows(accepted_events(records), "city")
    latest = deduplicate_by_max(
        events.filter(F.col("actual_weather_time") <= F.col("sent_at")),
        ["city"],
        ["actual_weather_time", *SEND_ORDER, *MEASURED_VALUES],
        F.count("*").alias("events"),
    )
    bucket = F.pmod(F.xxhash64("city"), F.lit(buckets))
    rows = latest.withColumnRenamed("sky_condition", "current_sky").withColumn(
        "bucket", bucket
    )
    with applying_defaults(records.sparkSession, LARGE_STATE_CONF):
        return schedule.upsert_into(rows, table, ["city"])


def start_hourly_gold(
    records: DataFrame, gold: Table, schedule: Schedule
) -> StreamingQuery:
    """Recompute the hourly gold rows affected by each micro-batch, with no lateness limit.

    A correction retracts an earlier value, which a streaming aggregation cannot do. Instead, the
    versions of all observations are stored with the checkpoint, partitioned by hour, and each
    affected city and hour is recomputed from them. A replayed batch only adds duplicate versions,
    which do not change the result.
    """
    versions = Table(
        gold.spark, f"{schedule.checkpoint}/versions", _VERSION_SCHEMA, ("report_hour",)
    )

    def upsert_hourly_stats(batch_df: DataFrame, _: int) -> None:
        latest = latest_observations(batch_df)
        incoming = materialize(
            latest.withColumn("report_hour", hour_start("actual_weather_time"))
        )
        affected_keys = incoming.select(*HOURLY_KEY).distinct()
        existing = null_safe_join(
            versions.read_touched(incoming), affected_keys, HOURLY_KEY, "left_semi"
        )
        updated_stats = materialize(hourly_stats(existing.unionByName(incoming)))
        versions.append(incoming)
        gold.upsert(updated_stats.withColumn("hour", F.hour("report_hour")), HOURLY_KEY)

    events = accepted_events(records).withColumnRenamed("sent_at", "ingested_at")
    return schedule.for_each_batch(events, upsert_hourly_stats, cache=False)


def country_window_table(spark: SparkSession, path: str) -> Table:
    """Return the table with one row per country and sliding window, partitioned by start date."""
    return Table(spark, path, _COUNTRY_WINDOW_SCHEMA, ("window_date",))


def start_country_window_stream(
    records: DataFrame,
    cities: DataFrame,
    table: Table,
    schedule: Schedule,
    lateness_seconds: int = 7200,
) -> StreamingQuery:
    """Aggregate temperature per country over one-hour windows that slide every 15 minutes.

    An event sent more than `lateness_seconds` after it was observed is excluded from the statistics
    and counted in `late_events` for the windows containing its send time. Measuring lateness by
    send time makes the result independent of batch boundaries. There is no watermark, so a lagging
    topic partition loses no data; the state grows by 96 rows per country per day.
    """
    observed_at = F.col("actual_weather_time")
    sent_at = F.col("sent_at")
    events = accepted_events(records).filter(
        DEFAULT_RULES.in_range() & (observed_at <= sent_at)
    )
    enriched = with_city_details(
        events, cities.select("city", "country"), "msg_offset", "left"
    )
    is_late = sent_at > add_seconds(observed_at, lateness_seconds)
    window_stats = (
        enriched.select(
            country_or_unknown().alias("country"),
            to_instant(F.when(is_late, sent_at).otherwise(observed_at)).alias("time"),
            F.when(~is_late, F.col("temperature")).alias("temperature"),
        )
        .groupBy("country", F.window("time", "1 hour", "15 minutes"))
        .agg(
            F.count("temperature").alias("events"),
            *temperature_summary_aggs(),
            F.count_if(F.isnull("temperature")).alias("late_events"),
        )
        .withColumns(
            {
                f"window_{bound}": from_instant(f"window.{bound}")
                for bound in ("start", "end")
            }
        )
        .withColumn("window_date", date_of("window_start"))
    )
    return schedule.upsert_into(window_stats, table, ("country", "window_start"))


def count_late_events(table: Table) -> int:
    """Count the late events so far. Each falls in exactly one window that starts on the hour."""
    hourly_windows = table.read().filter(F.minute("window_start") == 0)
    return hourly_windows.agg(F.zeroifnull(F.sum("late_events"))).first()[0]
