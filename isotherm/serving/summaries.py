"""Roll-ups and rankings of hourly gold."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.clock import date_parts
from isotherm.operators.frames import drop_null_rows
from isotherm.operators.ranking import with_positions
from isotherm.schemas import DATE_COLUMNS


def city_averages(hourly_df: DataFrame) -> DataFrame:
    """Compute each city's average temperature, weighted by measurement count, for the bar chart."""
    return (
        drop_null_rows(hourly_df, "city", "avg_temp")
        .groupBy("city")
        .agg(
            _weighted_mean(),
            F.count("*").alias("gold_rows"),
            F.sum("total_measurements").alias("total_measurements"),
        )
    )


def daily_from_hourly(hourly_df: DataFrame) -> DataFrame:
    """Roll up hourly gold to the daily schema that the dashboard expects."""
    return (
        hourly_df.withColumns(date_parts("report_date"))
        .groupBy("city", *DATE_COLUMNS)
        .agg(
            F.count("*").alias("hours"),
            F.sum("total_measurements").alias("measurements_count"),
            _weighted_mean(),
            *_min_max_aggs(),
        )
    )


def range_summary(
    hourly_df: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Aggregate by city from `start` to `end` inclusive, pruning partitions on persisted gold."""
    return (
        hourly_df.filter(F.col("report_date").between(start, end))
        .groupBy("city")
        .agg(
            F.count("*").alias("hours"),
            F.sum("total_measurements").alias("total_measurements"),
            F.avg("avg_temp").alias("avg_temp"),
            *_min_max_aggs(),
        )
    )


def hourly_ranking(hourly_df: DataFrame) -> DataFrame:
    """Rank rows by descending hour and average temperature, globally and within each hour."""
    averages_df = hourly_df.select("city", "report_hour", "avg_temp")
    ranked_df = with_positions(averages_df, "report_hour", "avg_temp", "hour_rank")
    return ranked_df.orderBy("position", "city")


def _weighted_mean() -> Column:
    weight = F.when(F.isnotnull("avg_temp"), F.col("total_measurements"))
    return F.try_divide(F.sum(F.col("avg_temp") * weight), F.sum(weight)).alias(
        "avg_temp"
    )


def _min_max_aggs() -> list[Column]:
    return [
        F.max("max_temp").alias("max_temp"),
        F.min("min_temp").alias("min_temp"),
        F.max("max_humidity").alias("max_humidity"),
    ]
