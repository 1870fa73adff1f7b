"""Detection of individual sensor faults that the fixed range check misses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from isotherm.functions.clock import (
    SECONDS_PER_HOUR,
    date_of,
    period_number,
    add_seconds,
    seconds_between,
)
from isotherm.operators.frames import drop_null_rows
from isotherm.operators.sequences import with_neighbours
from isotherm.schemas import OBSERVATION_KEY

_EVENT_TIME_COL = "actual_weather_time"


def find_observation_gaps(
    silver: DataFrame, threshold_seconds: int = 2 * SECONDS_PER_HOUR
) -> DataFrame:
    """Find gaps longer than `threshold_seconds` between a city's consecutive observations.

    No such gap fits inside a time bucket of that length, so only each bucket's first and last
    timestamps matter. The per-city sort is then bounded by the time range, not the row count.
    """
    buckets = (
        drop_null_rows(silver, *OBSERVATION_KEY)
        .groupBy("city", period_number(_EVENT_TIME_COL, threshold_seconds))
        .agg(
            F.min(_EVENT_TIME_COL).alias("gap_end"),
            F.max(_EVENT_TIME_COL).alias("last"),
        )
    )
    city_window = Window.partitionBy("city").orderBy("last")
    return (
        buckets.withColumn("gap_start", F.lag("last").over(city_window))
        .filter(F.col("gap_end") > add_seconds("gap_start", threshold_seconds))
        .select("city", "gap_start", "gap_end")
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
    )


def detect_spikes(
    readings: DataFrame,
    degrees: float = 8.0,
    max_gap_seconds: int = 2 * SECONDS_PER_HOUR,
) -> DataFrame:
    """Return the readings more than `degrees` above both adjacent readings or below both."""
    neighbour_temps = with_neighbours(
        readings, "city", _EVENT_TIME_COL, max_gap_seconds, ["temperature"]
    ).select(
        "city",
        _EVENT_TIME_COL,
        "temperature",
        F.col("previous.temperature").alias("previous_temp"),
        F.col("next.temperature").alias("next_temp"),
    )
    rise = F.col("temperature") - F.greatest("previous_temp", "next_temp")
    drop = F.least("previous_temp", "next_temp") - F.col("temperature")
    magnitude = F.greatest(rise, drop)
    # Rounding removes floating-point error but is slow, so the cheap comparison comes first.
    is_spike = (magnitude > degrees - 0.01) & (F.round(magnitude, 2) > degrees)
    return drop_null_rows(neighbour_temps, "previous_temp", "next_temp").filter(
        is_spike
    )


def detect_stuck_runs(
    readings: DataFrame, min_readings: int = 6, min_seconds: int = 3 * SECONDS_PER_HOUR
) -> DataFrame:
    """Find each city's long runs of consecutive readings with exactly the same temperature.

    Runs are first found within each city and date. Only those that are already long enough or touch
    a date boundary, a handful per day, are then merged across dates.
    """
    is_long_run = (F.col("readings") >= min_readings) & (
        F.col("run_end") >= add_seconds("run_start", min_seconds)
    )
    temperature = F.col("temperature")

    date_window = Window.partitionBy("city", "date").orderBy(_EVENT_TIME_COL)
    prev_temp = F.col("before")
    next_temp = F.col("after")
    daily_runs = (
        readings.withColumn("date", date_of(_EVENT_TIME_COL))
        .withColumns(
            {
                "before": F.lag(temperature).over(date_window),
                "after": F.lead(temperature).over(date_window),
            }
        )
        .filter(
            prev_temp.isNull()
            | next_temp.isNull()
            | (prev_temp == temperature)
            | (next_temp == temperature)
        )
        .withColumn("piece", _run_number(prev_temp == temperature, date_window))
        .groupBy("city", "date", "piece")
        .agg(
            F.min(_EVENT_TIME_COL).alias("run_start"),
            F.max(_EVENT_TIME_COL).alias("run_end"),
            F.min(temperature).alias("temperature"),
            F.count("*").alias("readings"),
            F.bool_or(prev_temp.isNull()).alias("opens_date"),
            F.bool_or(next_temp.isNull()).alias("closes_date"),
        )
        .filter(F.col("opens_date") | F.col("closes_date") | is_long_run)
    )

    city_window = Window.partitionBy("city").orderBy("run_start")
    prev_closing_temp = F.lag(F.when(F.col("closes_date"), temperature)).over(
        city_window
    )
    return (
        daily_runs.withColumn(
            "continues", F.col("opens_date") & (prev_closing_temp == temperature)
        )
        .withColumn("run", _run_number(F.col("continues"), city_window))
        .groupBy("city", "run")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.min(temperature).alias("temperature"),
            F.sum("readings").alias("readings"),
        )
        .filter(is_long_run)
        .drop("run")
    )


def _run_number(continues_run: Column, window: WindowSpec) -> Column:
    new_run_flag = F.when(continues_run, 0).otherwise(1)
    return F.sum(new_run_flag).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
