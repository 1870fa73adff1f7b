"""Short-range temperature and precipitation forecasts.

Each model is stored as tables under its `path`, so one job can train it on the full history and
another can apply it to just the last day. A forecast origin is a city and a clock `hour`.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from isotherm.analytics.hourly import (
    aggregate_by_city_hour,
    epoch_hour_to_timestamp,
    normalize_sky_condition,
)
from isotherm.functions.clock import SECONDS_PER_HOUR, period_number
from isotherm.functions.numbers import clamp
from isotherm.models.effects import EffectsModel
from isotherm.operators.frames import drop_null_rows
from isotherm.schemas import OBSERVATION_KEY
from isotherm.workspace import materialize, materialize_to_parquet

PRECIPITATION_KEYWORDS = ("rain", "snow")
HOURS_AHEAD = 3
TRAILING_HOURS = 24

_TIME_COLUMN = "actual_weather_time"
_CYCLE_KEY = ["city", "hour_of_day"]
_CYCLE_SCHEMA = (
    "city string, hour_of_day bigint, usual_change double, usual_excess double"
)
_SKY_LEVELS = (("was_wet",), ("was_wet", "last_sky"), ("first_sky", "last_sky"))


@dataclass(frozen=True)
class TemperatureModel:
    """Forecasts a city's hourly mean temperature `hours_ahead` hours after the origin.

    The forecast is the origin's mean, plus the city's average change from that hour of day, plus a
    mean-reversion term: a fitted fraction of the origin's anomaly relative to the trailing day.
    """

    spark: SparkSession
    path: str
    hours_ahead: int = HOURS_AHEAD

    def origins(self, readings: DataFrame) -> DataFrame:
        """Build features for each observed city and hour, with the `actual_temp` label if known."""
        trailing_avg = F.avg("avg_temp").over(
            _city_hour_window().rangeBetween(1 - TRAILING_HOURS, 0)
        )
        return aggregate_by_city_hour(readings).select(
            "city",
            "hour",
            F.pmod("hour", F.lit(24)).alias("hour_of_day"),
            F.col("avg_temp").alias("origin_temp"),
            (F.col("avg_temp") - trailing_avg).alias("excess"),
            _value_at_hour_offset("avg_temp", self.hours_ahead).alias("actual_temp"),
        )

    def fit(self, origins: DataFrame) -> None:
        """Fit on the labeled origins. The input is scanned twice."""
        change = F.col("actual_temp") - F.col("origin_temp")
        examples = drop_null_rows(origins, "actual_temp")
        # A pseudo-count of one shrinks rarely observed hours towards zero change.
        smoothed_count = F.count("*") + 1
        cycles = examples.groupBy(_CYCLE_KEY).agg(
            (F.sum(change) / smoothed_count).alias("usual_change"),
            (F.sum("excess") / smoothed_count).alias("usual_excess"),
        )
        joined = examples.join(
            materialize_to_parquet(cycles, self._folder("cycles")), _CYCLE_KEY
        )
        slope = F.zeroifnull(
            F.regr_slope(change - F.col("usual_change"), _residual_excess())
        )
        materialize_to_parquet(
            joined.agg(clamp(slope, -1, 1).alias("fading")), self._folder("fading")
        )

    def predict(self, origins: DataFrame) -> DataFrame:
        """Add `target_hour` and `predicted_temp`. Unseen cities use a `usual_change` of zero."""
        cycles = self.spark.read.schema(_CYCLE_SCHEMA).parquet(self._folder("cycles"))
        slope = (
            self.spark.read.schema("fading double")
            .parquet(self._folder("fading"))
            .scalar()
        )
        change = F.zeroifnull("usual_change") + slope * _residual_excess()
        return origins.join(cycles, _CYCLE_KEY, "left").select(
            *origins.columns,
            epoch_hour_to_timestamp(F.col("hour") + self.hours_ahead).alias(
                "target_hour"
            ),
            (F.col("origin_temp") + change).alias("predicted_temp"),
        )

    def _folder(self, name: str) -> str:
        return f"{self.path}/{self.hours_ahead}_hours/{name}"


@dataclass(frozen=True)
class PrecipitationModel:
    """Predicts the probability of rain or snow in a city's next hour.

    Starts from a persistence baseline (same as the origin hour) and fits corrections to it:
    overall, by that hour's last sky condition, and by its transition from first to last condition.
    """

    spark: SparkSession
    path: str

    def origins(self, silver: DataFrame) -> DataFrame:
        """Build features per city and hour with a sky condition, plus the next-hour `wet` label.

        The label is null if the next hour's outcome is unknown.
        """
        timestamped_sky = F.struct(_TIME_COLUMN, "sky")
        return (
            drop_null_rows(silver, *OBSERVATION_KEY, "sky_condition")
            .withColumn("sky", normalize_sky_condition())
            .groupBy(
                period_number(_TIME_COLUMN, SECONDS_PER_HOUR).alias("hour"), "city"
            )
            .agg(
                F.bool_or(F.col("sky").rlike("|".join(PRECIPITATION_KEYWORDS))).alias(
                    "was_wet"
                ),
                F.min(timestamped_sky)["sky"].alias("first_sky"),
                F.max(timestamped_sky)["sky"].alias("last_sky"),
            )
            .withColumn("wet", _value_at_hour_offset("was_wet", 1))
        )

    def fit(self, origins: DataFrame) -> None:
        """Fit on the labeled origins."""
        residual = F.col("wet").cast("double") - F.col("was_wet").cast("double")
        self._corrections.fit(origins, residual)

    def predict(self, origins: DataFrame) -> DataFrame:
        """Add `target_hour` and its precipitation `probability`."""
        probability = F.col("was_wet").cast("double") + F.col("correction")
        return self._corrections.predict(origins, "correction").select(
            *origins.columns,
            epoch_hour_to_timestamp(F.col("hour") + 1).alias("target_hour"),
            clamp(probability, 0, 1).alias("probability"),
        )

    @property
    def _corrections(self) -> EffectsModel:
        return EffectsModel(self.spark, self.path, _SKY_LEVELS, prior_rows=10)


def backtest_temperature_forecast(
    readings: DataFrame,
    learn_before: date,
    model_path: str,
    hours_ahead: int = HOURS_AHEAD,
) -> DataFrame:
    """Train a `TemperatureModel` on data before `learn_before` and predict on the holdout."""
    model = TemperatureModel(readings.sparkSession, model_path, hours_ahead)
    examples = materialize(drop_null_rows(model.origins(readings), "actual_temp"))
    cutoff_hour = _to_epoch_hour(learn_before)
    model.fit(examples.filter(F.col("hour") + hours_ahead < cutoff_hour))
    return model.predict(examples.filter(F.col("hour") >= cutoff_hour)).select(
        "city", "target_hour", "origin_temp", "actual_temp", "predicted_temp"
    )


def backtest_precipitation_forecast(
    silver: DataFrame, learn_before: date, model_path: str
) -> DataFrame:
    """Train a `PrecipitationModel` on data before `learn_before` and predict on the holdout."""
    model = PrecipitationModel(silver.sparkSession, model_path)
    examples = materialize(drop_null_rows(model.origins(silver), "wet"))
    cutoff_hour = _to_epoch_hour(learn_before)
    model.fit(examples.filter(F.col("hour") + 1 < cutoff_hour))
    return model.predict(examples.filter(F.col("hour") >= cutoff_hour)).select(
        "city", "target_hour", "was_wet", "wet", "probability"
    )


def _residual_excess() -> Column:
    return F.col("excess") - F.zeroifnull("usual_excess")


def _city_hour_window() -> WindowSpec:
    return Window.partitionBy("city").orderBy("hour")


def _value_at_hour_offset(name: str, hours: int) -> Column:
    return F.max(name).over(_city_hour_window().rangeBetween(hours, hours))


def _to_epoch_hour(day: date) -> int:
    return 24 * (day - date(1970, 1, 1)).days
