"""Gold-layer aggregations: hourly and daily statistics per city."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.clock import date_from_parts, date_of, hour_start
from isotherm.functions.numbers import finite_or_null, exact_rounded_mean
from isotherm.operators.dedup import latest_observations
from isotherm.operators.frames import drop_null_rows
from isotherm.schemas import DATE_COLUMNS

HOURLY_KEY = ("report_hour", "city")


def hourly_stats(silver: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Aggregate the latest version of each observation by city and hour.

    The result is unaffected by row order, partitioning or duplicates.
    Rows with a null city or timestamp form their own groups.

    No shuffle is needed if `silver` is partitioned by the `within` columns, which must be constant
    for each city and hour.
    """
    # `max_by` would return null for the group with a null timestamp.
    latest = F.max(F.struct("actual_weather_time", "sky_condition"))
    measures = {
        "avg_temp": exact_rounded_mean("temperature"),
        "max_temp": F.max("temperature"),
        "min_temp": F.min("temperature"),
        "max_humidity": F.max("humidity"),
        "total_measurements": F.count("*"),
        "current_sky": latest["sky_condition"],
    }
    return (
        latest_observations(silver, within=within)
        .withColumn("report_hour", hour_start("actual_weather_time"))
        .groupBy(*HOURLY_KEY, *within)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .select(
            "city",
            date_of("report_hour").alias("report_date"),
            "report_hour",
            *measures,
        )
    )


def daily_stats(silver: DataFrame) -> DataFrame:
    """Aggregate by city and the stored year, month and day columns, without deduplicating."""
    temperature = finite_or_null("temperature")
    return silver.groupBy("city", *DATE_COLUMNS).agg(
        F.avg(temperature).alias("avg_temp"),
        F.max(temperature).alias("max_temp"),
        F.min(temperature).alias("min_temp"),
        F.avg("humidity").alias("avg_humidity"),
        F.count("*").alias("measurements_count"),
    )


def temperature_summary_aggs() -> list[Column]:
    """Return aggregates for the unrounded mean, minimum and maximum of `temperature`."""
    return [
        F.avg("temperature").alias("avg_temp"),
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
    ]


def temperature_partial_aggs() -> list[Column]:
    """Return partial aggregates of `temperature` that `temperature_rollup_aggs` can merge."""
    return [
        F.count("*").alias("readings"),
        F.sum("temperature").alias("sum_temp"),
        F.min("temperature").alias("min_temp"),
        F.max("temperature").alias("max_temp"),
    ]


def temperature_rollup_aggs() -> list[Column]:
    """Return aggregates that roll up `temperature_partial_aggs`, weighting each reading equally."""
    return [
        F.sum("readings").alias("readings"),
        (F.sum("sum_temp") / F.sum("readings")).alias("avg_temp"),
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
    ]


def with_full_date(daily: DataFrame) -> DataFrame:
    """Add `full_date` from year, month and day. It is null if they are not a valid date."""
    return daily.withColumn("full_date", date_from_parts())


def valid_city_days(daily: DataFrame) -> DataFrame:
    """Add `full_date` and keep daily gold rows with a city, an average temperature and a valid date."""
    return drop_null_rows(with_full_date(daily), "city", "avg_temp", "full_date")


def sort_hourly_gold(hourly: DataFrame) -> DataFrame:
    """Sort hourly gold into reporting order."""
    return hourly.orderBy(F.desc("report_hour"), F.desc("avg_temp"), "city")


def sort_daily_gold(daily: DataFrame) -> DataFrame:
    """Sort daily gold into reporting order."""
    return daily.orderBy(*DATE_COLUMNS, "city")
