"""Repair temperatures that fail the range check.

The weather API returns Kelvin unless Celsius is requested, and stations report missing values with
a sentinel such as -999. Hourly gold aggregates both as is, so one such row corrupts its hour's stats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.functions.clock import date_of
from isotherm.operators.frames import drop_null_rows
from isotherm.operators.quality import DEFAULT_RULES, QualityRules
from isotherm.schemas import OBSERVATION_KEY

KELVIN_OFFSET = 273.15
FROM_KELVIN, BLANKED = "from_kelvin", "blanked"


def compute_temperature_repairs(
    silver: DataFrame, rules: QualityRules = DEFAULT_RULES, tolerance: float = 10.0
) -> DataFrame:
    """Return the out-of-range rows, repaired, with the original `reported_temp` and `repair` type.

    A value is converted from Kelvin only if the result is valid and within `tolerance` degrees of
    the range of valid readings for that city and date. Other values cannot be verified and are nulled.
    """
    dated = silver.withColumn("_date", date_of("actual_weather_time"))
    daily_ranges = (
        drop_null_rows(dated, *OBSERVATION_KEY)
        .filter(rules.in_range())
        .groupBy("city", "_date")
        .agg(F.min("temperature").alias("_low"), F.max("temperature").alias("_high"))
    )
    celsius = F.round(F.col("temperature") - KELVIN_OFFSET, 2)
    in_daily_range = celsius.between(
        F.col("_low") - tolerance, F.col("_high") + tolerance
    )
    is_kelvin = celsius.between(rules.lowest, rules.highest) & in_daily_range
    repair_columns = {
        "reported_temp": F.col("temperature"),
        "repair": F.when(is_kelvin, FROM_KELVIN).otherwise(BLANKED),
        "temperature": F.when(is_kelvin, celsius),
    }
    return (
        dated.filter(~rules.in_range())
        .join(daily_ranges, ["city", "_date"], "left")
        .withColumns(repair_columns)
        .select(*silver.columns, "reported_temp", "repair")
    )


def with_repaired_temperatures(
    silver: DataFrame, rules: QualityRules = DEFAULT_RULES
) -> DataFrame:
    """Return all silver rows with `compute_temperature_repairs` applied. Valid rows are not shuffled."""
    repairs = compute_temperature_repairs(silver, rules).select(*silver.columns)
    return silver.filter(~rules.out_of_range()).unionByName(repairs)
