"""Deterministic deduplication of observations, based on row values rather than input order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.numbers import finite_or_null
from isotherm.operators.frames import drop_null_rows
from isotherm.operators.quality import DEFAULT_RULES
from isotherm.schemas import MEASURED_VALUES, OBSERVATION_KEY


def deduplicate_by_max(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the maximum tuple of `order_by` columns for each key. Nulls sort lowest.

    Uses an aggregation rather than a window, so each task reduces a key to one row before the
    shuffle and a hot key with a third of all rows costs no more than any other.
    """
    max_row = F.max(F.struct(*order_by)).alias("_winner")
    return (
        df.groupBy(*keys)
        .agg(max_row, *aggregates)
        .select("*", "_winner.*")
        .drop("_winner")
    )


def latest_observations(
    silver: DataFrame, *aggregates: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Return each observation's last ingested version, with NaN and infinite temperatures as null.

    Ties on ingestion time are broken by the measured values. Null keys compare equal. The `within`
    columns are added to the deduplication key.
    """
    cleaned = silver.withColumn("temperature", finite_or_null("temperature"))
    keys = (*OBSERVATION_KEY, *within)
    return deduplicate_by_max(
        cleaned, keys, ("ingested_at", *MEASURED_VALUES), *aggregates
    )


def latest_with_duplicate_stats(silver: DataFrame) -> DataFrame:
    """Return `latest_observations` with each key's row count and a flag for conflicting values."""
    values = F.struct(*MEASURED_VALUES)
    return latest_observations(
        silver,
        F.count("*").alias("copies"),
        (F.min(values) != F.max(values)).alias("conflicting"),
    ).select(
        "city",
        *MEASURED_VALUES,
        "actual_weather_time",
        "ingested_at",
        "copies",
        "conflicting",
    )


def valid_readings(
    silver: DataFrame, value_cols: Sequence[str] = ("temperature",)
) -> DataFrame:
    """Return the latest row with an in-range temperature for each city and observation time.

    Only the requested `value_cols` are read and shuffled. They also break ties, in the given order.
    """
    valid_df = drop_null_rows(silver, *OBSERVATION_KEY).filter(DEFAULT_RULES.in_range())
    return deduplicate_by_max(
        valid_df, OBSERVATION_KEY, ("ingested_at", *value_cols)
    ).drop("ingested_at")
