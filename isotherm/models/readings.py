"""Humidity imputation and anomaly scoring for individual readings."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from isotherm.analytics.hourly import normalize_sky_condition
from isotherm.functions.clock import SECONDS_PER_HOUR, date_of, period_number
from isotherm.functions.numbers import clamp, floor_div
from isotherm.models.effects import EffectsModel
from isotherm.schemas import MEASURED_VALUES
from isotherm.workspace import materialize, materialize_to_parquet

_TIME_COLUMN = "actual_weather_time"
_HUMIDITY_MIDPOINT = 50
_HUMIDITY_LEVELS = ((), ("city",), ("sky",), ("city", "hour_of_day"))

# Lower bound on each city's residual standard deviation, in degrees and percentage points.
_MIN_SPREAD = {"temperature": 0.5, "humidity": 2.0}


def estimate_humidity(
    readings: DataFrame, learn_before: date, model_path: str
) -> DataFrame:
    """Estimate humidity from city, sky condition and hour of day.

    Trains on readings before `learn_before`. Returns the readings with missing or out-of-range
    humidity, plus all holdout readings for evaluation.
    """
    features = materialize(
        readings.select(
            "city",
            _TIME_COLUMN,
            _plausible_humidity().alias("humidity"),
            normalize_sky_condition().alias("sky"),
            F.hour(_TIME_COLUMN).alias("hour_of_day"),
        )
    )
    is_train = date_of(_TIME_COLUMN) < learn_before
    model = EffectsModel(readings.sparkSession, model_path, _HUMIDITY_LEVELS)
    model.fit(features.filter(is_train), F.col("humidity") - _HUMIDITY_MIDPOINT)
    estimate = clamp(_HUMIDITY_MIDPOINT + F.col("above_middle"), 0, 100)
    return model.predict(
        features.filter(F.isnull("humidity") | ~is_train), "above_middle"
    ).select("city", _TIME_COLUMN, "humidity", estimate.alias("estimated_humidity"))


def score_anomalies(
    readings: DataFrame, model_path: str, threshold: float = 20.0
) -> DataFrame:
    """Score each reading against its city's baselines and flag it `anomalous` above `threshold`.

    Expected temperature depends on city, hour of day and date; expected humidity on city, hour of
    day and sky condition. `score` is a negative log-likelihood: half the sum of the two squared
    z-scores, plus the rarity of the sky condition in that city.

    The model is two tables, keyed by (city, hour) and (city, sky), so scoring takes two joins.
    """
    hour = period_number(_TIME_COLUMN, SECONDS_PER_HOUR)
    features = materialize(
        readings.withColumns({"sky": normalize_sky_condition(), "hour": hour})
    )
    hourly_baselines = materialize_to_parquet(
        _compute_hourly_baselines(features), f"{model_path}/hours"
    )
    errors = {
        f"{name}_error": F.col(name) - F.col(f"usual_{name}") for name in _MIN_SPREAD
    }
    residuals = materialize(
        features.join(hourly_baselines, ["city", "hour"]).withColumns(errors)
    )
    sky_baselines = materialize_to_parquet(
        _compute_sky_baselines(residuals), f"{model_path}/skies"
    )

    humidity_error = F.col("humidity_error") - F.col("sky_humidity")
    scored = residuals.join(sky_baselines, ["city", "sky"]).select(
        "city",
        _TIME_COLUMN,
        *MEASURED_VALUES,
        (F.col("temperature_error") / F.col("temperature_spread")).alias(
            "temperature_z"
        ),
        (humidity_error / F.col("humidity_spread")).alias("humidity_z"),
        "sky_rarity",
    )
    score = F.col("sky_rarity") + sum(
        F.zeroifnull(f"{name}_z") ** 2 / 2 for name in _MIN_SPREAD
    )
    return scored.withColumns({"score": score, "anomalous": score > threshold})


def _compute_hourly_baselines(features: DataFrame) -> DataFrame:
    """Compute baselines per city and hour: the city means plus hour-of-day and date effects."""
    hourly_means = features.groupBy("city", "hour").agg(
        F.avg("temperature").alias("temperature"),
        F.avg(_plausible_humidity()).alias("humidity"),
    )
    by_city = Window.partitionBy("city")
    by_hour_of_day = Window.partitionBy("city", "hour_of_day")
    by_date = Window.partitionBy("city", floor_div(F.col("hour"), 24))

    def add_effect(name: str, window: WindowSpec) -> Column:
        # A pseudo-count of one keeps a small group from absorbing its own outlier.
        baseline = F.col(f"usual_{name}")
        error = F.col(name) - baseline
        return baseline + F.zeroifnull(F.sum(error).over(window)) / (
            F.count(error).over(window) + 1
        )

    city_means = {
        "usual_temperature": F.avg("temperature").over(by_city),
        "usual_humidity": F.coalesce(
            F.avg("humidity").over(by_city), F.lit(_HUMIDITY_MIDPOINT)
        ),
    }
    return (
        hourly_means.withColumns(
            {**city_means, "hour_of_day": F.pmod("hour", F.lit(24))}
        )
        .withColumns(
            {f"usual_{name}": add_effect(name, by_hour_of_day) for name in _MIN_SPREAD}
        )
        .withColumn("usual_temperature", add_effect("temperature", by_date))
        .select("city", "hour", *city_means)
    )


def _compute_sky_baselines(residuals: DataFrame) -> DataFrame:
    """Compute rarity and humidity effect per (city, sky), plus each city's residual spreads."""
    humidity_error = _plausible_humidity() - F.col("usual_humidity")
    humidity_count = F.count(humidity_error)
    sky_stats = materialize(
        residuals.groupBy("city", "sky").agg(
            F.count("*").alias("rows"),
            F.sum(F.abs("temperature_error")).alias("temperature_errors"),
            humidity_count.alias("humidities"),
            (F.var_pop(humidity_error) * humidity_count).alias("humidity_squares"),
            (F.zeroifnull(F.sum(humidity_error)) / (humidity_count + 1)).alias(
                "sky_humidity"
            ),
        )
    )
    spreads = {
        # Estimate a normal standard deviation from the mean absolute error, to resist outliers.
        "temperature": F.sum("temperature_errors")
        / F.sum("rows")
        * math.sqrt(math.pi / 2),
        "humidity": F.sqrt(
            F.try_divide(F.sum("humidity_squares"), F.sum("humidities"))
        ),
    }
    city_stats = sky_stats.groupBy("city").agg(
        F.sum("rows").alias("city_rows"),
        *(
            F.greatest(spread, F.lit(_MIN_SPREAD[name])).alias(f"{name}_spread")
            for name, spread in spreads.items()
        ),
    )
    rarity = F.log(F.col("city_rows") / F.col("rows")).alias("sky_rarity")
    return sky_stats.join(city_stats, "city").select(
        "city", "sky", "sky_humidity", "temperature_spread", "humidity_spread", rarity
    )


def _plausible_humidity() -> Column:
    return F.when(F.col("humidity").between(0, 100), F.col("humidity"))
