"""Entry points that run the audits on a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isotherm.audits import feeds, sensors, silver, sketches
from isotherm.audits.limits import SigmaClipping
from isotherm.functions.clock import date_of
from isotherm.operators.cities import find_unlisted_spellings
from isotherm.operators.dedup import valid_readings
from isotherm.operators.quality import validate_batches
from isotherm.plans.gold import refresh_hourly
from isotherm.sinks import lake
from isotherm.sources.dataset import Dataset
from isotherm.workspace import new_workspace_path


def fetch_failures_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed polls by hour, status and error message.

    Anything but status 200 is a failure, and a timeout has no status. `cities` and `share`, the
    fraction of that hour's polls, distinguish one misspelt city from a service outage.
    """
    return feeds.summarize_failed_polls(Dataset(spark, data_dir).api_responses())


def poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's runs of consecutive failed polls and when polling recovered.

    `recovered_at` is the time of the next successful poll, or null if the outage is ongoing.
    """
    return feeds.find_outages(Dataset(spark, data_dir).api_responses())


def poll_yield_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the polls per city that return a new observation, to help tune the polling interval.

    Each poll counts towards one of `observations`, `repeats` or `unusable`. `stale` counts the
    responses that were over an hour old when fetched.
    """
    return feeds.compute_poll_yield(Dataset(spark, data_dir).api_responses())


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records missing from the topic, which the stream skips silently.

    Returns one row per range of missing offsets within a partition. The send times of the records
    on either side bound the period to backfill.
    """
    return feeds.find_offset_gaps(Dataset(spark, data_dir).topic().read())


def raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields and types in the raw files with the declared schema.

    Returns one row per path, such as "weather[].description", and JSON type, with its file count
    and landing times. A `declared` path with an unexpected type becomes null in silver.
    """
    return feeds.detect_schema_drift(Dataset(spark, data_dir).raw_files())


def batch_stream_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw files with the topic before file-based ingestion is retired.

    Counts observations per date: those found in only one source, and those found in both with
    matching or differing values. Files count whether or not their run passed the quality gate.
    """
    dataset = Dataset(spark, data_dir)
    return feeds.reconcile_ingest_paths(dataset.raw_files(), dataset.topic().read())


def silver_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of the streaming silver table that fail the null check or the range check.

    The stream appends without a quality gate, so these rows can reach gold. `null_columns` lists
    the required columns that are null; `out_of_range` flags NaN and temperatures beyond +/-70 C.
    """
    return silver.find_rule_violations(Dataset(spark, data_dir).silver_stream())


def silver_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of nulls, anomalies and batches that would fail the quality gate.

    A batch is the set of rows with the same ingest time. `failed_batch_rows` is the number of rows
    that enabling the all-or-nothing gate would reject.
    """
    return silver.build_quality_profile(Dataset(spark, data_dir).silver_stream())


def silver_batch_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the quality gate on streaming silver and return each batch's counts and result.

    Identifies the batches that `silver_quality_profile` only counts. No data is moved.
    """
    return validate_batches(Dataset(spark, data_dir).silver_stream(), "ingested_at")


def gate_culprit_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cities whose invalid rows would fail the quality gate, and the valid rows lost.

    One invalid row quarantines its whole batch. `failed_alone` counts the batches in which no other
    city violated a rule, and `sound_rows_lost` counts their valid rows, which fixing that one feed
    would recover. Rows with a null city form one group.
    """
    return silver.attribute_batch_failures(Dataset(spark, data_dir).silver_stream())


def ingest_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile silver's ingest lag and count the rows that land in another day's partition.

    Returns one row per ingest date with exact percentiles of the lag in seconds. Early rows have an
    event time after their ingest time; late rows lag by more than an hour.
    """
    return silver.build_lag_profile(Dataset(spark, data_dir).silver_stream())


def poll_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare expected polls with the rows received in silver, including cities with no data.

    Returns one row per listed city and ingest date. `completeness` is rows received over polls
    expected, so duplicates can push it above 1; `observations` counts the distinct event times.
    """
    dataset = Dataset(spark, data_dir)
    return silver.compute_completeness(dataset.silver_stream(), dataset.cities())


def unlisted_city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match spelling variants in silver, which split a city's statistics, to the poll list.

    Returns one row per unlisted name. `listed_city` is the first listed name that differs from it
    only in case, leading or trailing spaces, or Unicode form; `matches` shows whether there are
    others.
    """
    dataset = Dataset(spark, data_dir)
    return find_unlisted_spellings(dataset.silver_stream(), dataset.cities())


def silver_gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly gold as of the start of the last ingest date, then find the stale dates.

    Returns one row per date comparing the observation counts in silver and stored gold. A date is
    `stale`, and needs a rebuild, if gold is missing any observations.
    """
    dataset = Dataset(spark, data_dir)
    silver_rows = dataset.silver_stream()
    gold_table = lake.hourly_gold_table(spark, new_workspace_path(spark, "hourly-gold"))
    refresh_hourly(
        silver_rows.filter(date_of("ingested_at") < dataset.last_ingest_date()),
        gold_table,
    )
    return silver.reconcile_with_gold(silver_rows, gold_table.read())


def gold_hourly_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours that late-arriving rows and corrections changed after they were reported.

    Returns one row per city and hour whose mean or count differs from its value 30 minutes after
    the hour ended. `last_ingested` shows how long consumers must wait for an hour to be final.
    """
    return silver.find_revised_hours(Dataset(spark, data_dir).silver_stream())


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of more than two hours in which a city has no observations.

    Gaps are measured in event time, so a late-arriving row can close one. The time before a city's
    first observation and after its last does not count as a gap.
    """
    return sensors.find_observation_gaps(Dataset(spark, data_dir).silver_stream())


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sensors that report a constant temperature for hours.

    Returns one row per run of at least six consecutive equal readings spanning three hours or more.
    Each value is plausible on its own, so the range check cannot detect the fault.
    """
    return sensors.detect_stuck_runs(
        valid_readings(Dataset(spark, data_dir).silver_stream())
    )


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect single readings that differ sharply from both the previous and the next reading.

    A spike is over 8 degrees above both or below both, with each neighbour within two hours. A real
    weather change differs from only one neighbour and is not reported.
    """
    return sensors.detect_spikes(
        valid_readings(Dataset(spark, data_dir).silver_stream())
    )


def robust_city_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute plausible temperature limits per city, tighter than the quality gate's fixed range.

    Values more than three standard deviations from the city's mean are removed for up to ten
    iterations, since extreme outliers mask smaller ones. The limits are the mean of the remaining
    values plus or minus three standard deviations.
    """
    return SigmaClipping().limits(Dataset(spark, data_dir).silver_stream())


def approx_temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature percentiles per city and overall.

    Used for chart bands and for reviewing the quality gate's limits, so out-of-range values and
    duplicates are included. The row with a null city covers all cities. Rank error is at most 0.1%.
    """
    return sketches.estimate_temperature_percentiles(
        Dataset(spark, data_dir).silver_stream()
    )


def approx_heavy_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter cities that skew silver's partitions.

    Returns one row per ingest date and city with at least 0.5% of that date's rows. Counts come
    from a sketch, so a city just below the threshold may also appear.
    """
    return sketches.find_heavy_hitter_cities(Dataset(spark, data_dir).silver_stream())


def approx_distinct_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct cities and observations per day and trailing week from stored sketches.

    Distinct counts are not additive across days, but daily sketches can be merged, so weekly counts
    need no second scan of silver. The standard error is under 1%; `day_rows` is exact.
    """
    summaries = sketches.summary_table(
        spark, new_workspace_path(spark, "daily-summaries")
    )
    sketches.store_daily_summaries(Dataset(spark, data_dir).silver_stream(), summaries)
    return sketches.estimate_distinct_counts(summaries.read())
