"""Hourly analytics.

Readings are pre-aggregated to one row per city and hour. This limits each city's window partition
to 8,784 rows per year, regardless of how many readings the city has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.clock import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    epoch,
    period_number,
    add_seconds,
    seconds_between,
)
from isotherm.functions.numbers import floor_div
from isotherm.operators.cities import with_city_details
from isotherm.operators.dedup import deduplicate_by_max
from isotherm.operators.frames import drop_null_rows
from isotherm.operators.gold import temperature_rollup_aggs, temperature_partial_aggs
from isotherm.operators.sequences import with_neighbours
from isotherm.schemas import OBSERVATION_KEY
from isotherm.workspace import materialize

UNKNOWN_SKY = "unknown"

_EVENT_TIME_COL = "actual_weather_time"


def aggregate_by_city_hour(readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute partial temperature aggregates and `avg_temp` per city and `hour` (epoch hour)."""
    return (
        readings.groupBy(
            period_number(_EVENT_TIME_COL, SECONDS_PER_HOUR).alias("hour"), "city"
        )
        .agg(*temperature_partial_aggs(), *extra_aggs)
        .withColumn("avg_temp", F.col("sum_temp") / F.col("readings"))
    )


def epoch_hour_to_timestamp(hour: Column) -> Column:
    """Convert hours since the epoch to the timestamp at the start of that hour."""
    return add_seconds(epoch(), hour * SECONDS_PER_HOUR)


def interpolate_hourly_gaps(readings: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Compute hourly means per city, filling short gaps by linear interpolation."""
    city_window = Window.partitionBy("city").orderBy("hour")
    span = F.col("span")
    step = F.col("step")
    avg_temp = F.col("avg_temp")
    hours_to_fill = F.when(span <= max_gap_hours + 1, span - 1).otherwise(0)
    is_filled = step > 0
    interpolated_temp = avg_temp + (F.col("next_temp") - avg_temp) * step / span
    return (
        aggregate_by_city_hour(readings)
        .withColumns(
            {
                "span": F.lead("hour").over(city_window) - F.col("hour"),
                "next_temp": F.lead(avg_temp).over(city_window),
            }
        )
        .withColumn("step", F.explode(F.sequence(F.lit(0), hours_to_fill)))
        .select(
            "city",
            epoch_hour_to_timestamp(F.col("hour") + step).alias("report_hour"),
            F.when(is_filled, interpolated_temp).otherwise(avg_temp).alias("avg_temp"),
            is_filled.alias("filled"),
            F.when(is_filled, 0).otherwise(F.col("readings")).alias("readings"),
        )
    )


def compute_rolling_temperature(readings: DataFrame, hours: int = 24) -> DataFrame:
    """Compute statistics over the trailing `hours` clock hours for each city-hour with readings."""
    rolling_window = (
        Window.partitionBy("city").orderBy("hour").rangeBetween(1 - hours, 0)
    )
    reading_count = F.sum("readings").over(rolling_window)
    return aggregate_by_city_hour(readings).select(
        "city",
        epoch_hour_to_timestamp(F.col("hour")).alias("report_hour"),
        reading_count.alias("readings"),
        F.count("*").over(rolling_window).alias("hours"),
        (F.sum("sum_temp").over(rolling_window) / reading_count).alias("avg_temp"),
        F.min("min_temp").over(rolling_window).alias("min_temp"),
        F.max("max_temp").over(rolling_window).alias("max_temp"),
    )


def compute_diurnal_profile(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Aggregate temperature by city and local hour, with its departure from the city's mean."""
    offsets = drop_null_rows(cities, "utc_offset_seconds").select(
        "city", "utc_offset_seconds"
    )
    local_seconds = seconds_between(epoch(), _EVENT_TIME_COL) + F.col(
        "utc_offset_seconds"
    )
    window = Window.partitionBy("city")
    weight = F.col("readings")
    city_mean = F.sum(F.col("avg_temp") * weight).over(window) / F.sum(weight).over(
        window
    )
    return (
        with_city_details(readings, offsets, spread_by=_EVENT_TIME_COL)
        .groupBy("city", floor_div(local_seconds, SECONDS_PER_HOUR).alias("hour"))
        .agg(*temperature_partial_aggs())
        .groupBy("city", F.pmod("hour", F.lit(24)).cast("int").alias("local_hour"))
        .agg(F.count("*").alias("days"), *temperature_rollup_aggs())
        .select(
            "city", "local_hour", "readings", "days", "avg_temp", "min_temp", "max_temp"
        )
        .withColumn("departure", F.col("avg_temp") - city_mean)
    )


def normalize_sky_condition() -> Column:
    """Trim and lowercase `sky_condition`, using "unknown" for null or empty values."""
    return F.coalesce(
        F.nullif(F.lower(F.trim("sky_condition")), F.lit("")), F.lit(UNKNOWN_SKY)
    )


def compute_sky_durations(
    silver: DataFrame, max_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Compute the total duration of each sky condition per city.

    An observation's duration is the time until the next observation, capped at `max_seconds`.
    """
    observations = deduplicate_by_max(
        drop_null_rows(silver, *OBSERVATION_KEY),
        OBSERVATION_KEY,
        ("ingested_at", "sky_condition"),
    )
    seconds_until_next = floor_div(F.col("next.distance"), MICROS_PER_SECOND)
    sky_totals = materialize(
        with_neighbours(observations, "city", _EVENT_TIME_COL, max_seconds)
        .groupBy("city", normalize_sky_condition().alias("sky"))
        .agg(
            F.count("*").alias("observations"),
            F.sum(F.coalesce(seconds_until_next, F.lit(max_seconds))).alias("seconds"),
            F.max(_EVENT_TIME_COL).alias("last_seen"),
        )
    )
    # A city's final observation has zero duration, so subtract the `max_seconds` assigned above.
    # `sky` is free text with unbounded cardinality, so use a join for city totals, not a window.
    city_totals = sky_totals.groupBy("city").agg(
        F.max("last_seen").alias("city_last_seen"),
        (F.sum("seconds") - max_seconds).alias("city_seconds"),
    )
    is_last = F.col("last_seen") == F.col("city_last_seen")
    seconds = F.col("seconds") - F.when(is_last, max_seconds).otherwise(0)
    return sky_totals.join(city_totals, "city").select(
        "city",
        "sky",
        "observations",
        seconds.alias("seconds"),
        F.try_divide(seconds, "city_seconds").alias("share"),
    )
