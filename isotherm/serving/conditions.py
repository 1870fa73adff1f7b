"""Current weather conditions per city."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.clock import seconds_between
from isotherm.functions.numbers import finite_or_null
from isotherm.operators.dedup import deduplicate_by_max
from isotherm.operators.frames import drop_null_rows
from isotherm.schemas import MEASURED_VALUES


def last_ingest_time(silver: DataFrame) -> Column:
    """Return the latest ingest time as a literal column, which is null if silver is empty."""
    (max_ingested_at,) = silver.agg(F.max("ingested_at").cast("string")).first()
    return F.lit(max_ingested_at).cast("timestamp_ntz")


def current_conditions(silver: DataFrame) -> DataFrame:
    """Return each city's latest observation and its age as of the last ingest time.

    Observations timestamped after the last ingest are invalid and are excluded.
    """
    as_of_time = last_ingest_time(silver)
    valid_df = drop_null_rows(silver, "city").filter(
        F.col("actual_weather_time") <= as_of_time
    )
    latest_df = deduplicate_by_max(
        valid_df.withColumn("temperature", finite_or_null("temperature")),
        ["city"],
        ["actual_weather_time", "ingested_at", *MEASURED_VALUES],
    )
    return latest_df.select(
        "city",
        "actual_weather_time",
        "temperature",
        "humidity",
        F.col("sky_condition").alias("current_sky"),
        seconds_between("actual_weather_time", as_of_time).alias("age_seconds"),
    )
