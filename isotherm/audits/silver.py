"""Audits of the streaming silver table, which is written without validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    date_of,
    hour_start,
    add_seconds,
    seconds_between,
)
from isotherm.functions.numbers import floor_div, exact_rounded_mean
from isotherm.operators.dedup import latest_observations
from isotherm.operators.frames import drop_null_rows, null_safe_join
from isotherm.operators.quality import DEFAULT_RULES, QualityRules
from isotherm.operators.sequences import nth_smallest, with_cumulative_counts
from isotherm.schemas import MEASURED_VALUES, OBSERVATION_KEY
from isotherm.workspace import materialize

_NULL_COUNTS = {
    "null_city": "city",
    "null_temperature": "temperature",
    "null_humidity": "humidity",
    "null_sky": "sky_condition",
    "null_time": "actual_weather_time",
}


def ingest_date() -> Column:
    """Return the date on which a row was ingested into silver."""
    return date_of("ingested_at").alias("ingest_date")


def find_rule_violations(
    silver: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return the rows that violate a rule, with their null columns and an out-of-range flag."""
    return silver.filter(rules.broken()).select(
        "city",
        *MEASURED_VALUES,
        "actual_weather_time",
        "ingested_at",
        rules.null_columns().alias("null_columns"),
        rules.out_of_range().alias("out_of_range"),
    )


def build_quality_profile(
    silver: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Count nulls, anomalies and batches that the quality gate would quarantine per ingest date."""
    batch_stats = silver.groupBy("ingested_at").agg(
        F.count("*").alias("total_rows"),
        *(
            F.count_if(F.isnull(column)).alias(name)
            for name, column in _NULL_COUNTS.items()
        ),
        *rules.violation_counts(),
    )
    has_violations = F.col("null_rows") + F.col("anomalies") > 0
    return batch_stats.groupBy(ingest_date()).agg(
        *(F.sum(name).alias(name) for name in batch_stats.columns[1:]),
        F.count("*").alias("batches"),
        F.count_if(has_violations).alias("failed_batches"),
        _sum_if(has_violations, "total_rows").alias("failed_batch_rows"),
    )


def attribute_batch_failures(
    silver: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """For each city with invalid rows, count the batches it would fail and the valid rows lost.

    A batch's valid rows aggregate into one group, so little more than the invalid rows is shuffled.
    """
    violating_city = F.when(rules.broken(), F.col("city")).alias("city")
    groups = silver.groupBy(
        "ingested_at", rules.broken().alias("broken"), violating_city
    )
    counts = materialize(groups.count())
    is_invalid = F.col("broken")
    batch_stats = counts.groupBy("ingested_at").agg(
        (F.count_if(is_invalid) == 1).alias("one_culprit"),
        _sum_if(~is_invalid, "count").alias("sound_rows"),
    )
    return (
        counts.filter(is_invalid)
        .join(batch_stats, "ingested_at")
        .groupBy("city")
        .agg(
            F.sum("count").alias("bad_rows"),
            F.count("*").alias("failed_batches"),
            F.count_if("one_culprit").alias("failed_alone"),
            _sum_if(F.col("one_culprit"), "sound_rows").alias("sound_rows_lost"),
        )
    )


def build_lag_profile(
    silver: DataFrame,
    percentiles: Sequence[int] = (50, 95, 99),
    late_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Summarize the lag in seconds from event time to ingest time for each ingest date.

    Percentiles are exact and computed from a histogram, so no task holds all of a date's rows.
    """
    lag = F.col("lag")
    is_other_day = date_of("actual_weather_time") != date_of("ingested_at")
    histogram = (
        drop_null_rows(silver, "actual_weather_time")
        .groupBy(
            ingest_date(),
            seconds_between("actual_weather_time", "ingested_at").alias("lag"),
        )
        .agg(
            F.count("*").alias("count"),
            F.count_if(is_other_day).alias("other_day_rows"),
        )
    )
    lag_days = floor_div(lag, SECONDS_PER_DAY)
    cumulative_counts = with_cumulative_counts(
        histogram, ["ingest_date"], lag_days, "lag"
    )
    return cumulative_counts.groupBy("ingest_date").agg(
        F.sum("count").alias("timed_rows"),
        F.min(lag).alias("min_lag"),
        *(
            nth_smallest("lag", floor_div(F.col("total") * pct + 99, 100)).alias(
                f"p{pct}_lag"
            )
            for pct in percentiles
        ),
        F.max(lag).alias("max_lag"),
        _sum_if(lag < 0, "count").alias("early_rows"),
        _sum_if(lag > late_seconds, "count").alias("late_rows"),
        F.sum("other_day_rows").alias("other_day_rows"),
    )


def compute_completeness(silver: DataFrame, cities: DataFrame) -> DataFrame:
    """Compare rows received with polls expected for every listed city and ingest date."""
    received_counts = (
        drop_null_rows(silver, "city")
        .groupBy("city", ingest_date())
        .agg(
            F.count("*").alias("received"),
            F.count_distinct("actual_weather_time").alias("observations"),
        )
    )
    all_dates = (
        silver.select(ingest_date())
        .distinct()
        .agg(F.collect_list("ingest_date"))
        .scalar()
    )
    polls_per_day = F.when(
        F.col("poll_seconds") > 0, SECONDS_PER_DAY / F.col("poll_seconds")
    )
    expected_counts = cities.select(
        "city", polls_per_day.alias("expected"), all_dates.alias("dates")
    )
    return (
        expected_counts.withColumn("ingest_date", F.explode("dates"))
        .join(received_counts, ["city", "ingest_date"], "left")
        .fillna(0, ["received", "observations"])
        .select("city", "ingest_date", "received", "observations", "expected")
        .withColumn("completeness", F.col("received") / F.col("expected"))
    )


def reconcile_with_gold(silver: DataFrame, hourly_gold: DataFrame) -> DataFrame:
    """Compare the observation counts in silver and hourly gold for each date."""
    silver_counts = (
        silver.groupBy(*OBSERVATION_KEY)
        .count()
        .groupBy(date_of("actual_weather_time").alias("report_date"))
        .agg(F.sum("count").alias("silver_rows"), F.count("*").alias("observations"))
    )
    gold_counts = hourly_gold.groupBy("report_date").agg(
        F.count("*").alias("gold_rows"),
        F.sum("total_measurements").alias("gold_measurements"),
    )
    missing_count = F.greatest(
        F.col("observations") - F.col("gold_measurements"), F.lit(0)
    )
    return (
        null_safe_join(silver_counts, gold_counts, ["report_date"], "left")
        .fillna(0, ["gold_rows", "gold_measurements"])
        .withColumns({"missing": missing_count, "stale": missing_count > 0})
    )


def find_revised_hours(silver: DataFrame, grace_seconds: int = 30 * 60) -> DataFrame:
    """Find the gold hours whose mean or count changed more than `grace_seconds` after they ended.

    The `first_` columns hold the values as of that cutoff. One deduplication yields both the cutoff
    version and the latest version of each observation, so silver is read once.
    """
    readings = drop_null_rows(silver, *OBSERVATION_KEY).withColumn(
        "hour", hour_start("actual_weather_time")
    )
    is_on_time = F.col("ingested_at") <= add_seconds(
        "hour", SECONDS_PER_HOUR + grace_seconds
    )
    cutoff_version = F.max(F.when(is_on_time, F.struct("ingested_at", "temperature")))
    is_mean_unchanged = F.col("first_avg_temp").eqNullSafe(F.col("avg_temp"))
    return (
        latest_observations(readings, cutoff_version.alias("first"))
        .withColumn("first_temp", F.col("first.temperature"))
        .groupBy(hour_start("actual_weather_time").alias("report_hour"), "city")
        .agg(
            exact_rounded_mean("first_temp").alias("first_avg_temp"),
            exact_rounded_mean("temperature").alias("avg_temp"),
            F.count("first").alias("first_measurements"),
            F.count("*").alias("total_measurements"),
            F.max("ingested_at").alias("last_ingested"),
        )
        .filter(
            ~is_mean_unchanged
            | (F.col("first_measurements") < F.col("total_measurements"))
        )
    )


def _sum_if(condition: Column, column_name: str) -> Column:
    return F.sum(F.when(condition, F.col(column_name)).otherwise(0))
