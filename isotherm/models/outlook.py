"""Production forecasts, retrained periodically on all of silver and applied to its latest rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.analytics.hourly import epoch_hour_to_timestamp
from isotherm.functions.clock import (
    SECONDS_PER_HOUR,
    date_from_parts,
    date_of,
    period_number,
)
from isotherm.models.forecasts import (
    TRAILING_HOURS,
    PrecipitationModel,
    TemperatureModel,
)
from isotherm.operators.dedup import valid_readings
from isotherm.workspace import materialize

_TIME_COLUMN = "actual_weather_time"


@dataclass(frozen=True)
class Forecaster:
    """The temperature and precipitation models, stored together under `path`."""

    spark: SparkSession
    path: str

    def fit(self, silver: DataFrame) -> None:
        """Train both models on the stream's full silver table, overwriting any stored models."""
        self._temperature.fit(
            materialize(self._temperature.origins(valid_readings(silver)))
        )
        self._precipitation.fit(self._precipitation.origins(silver))

    def outlook(self, silver: DataFrame, as_of: Column) -> DataFrame:
        """Forecast from each city's latest hour, using only rows ingested by `as_of`.

        Stale cities whose target hour has already passed are omitted. Partition pruning limits the
        scan to the last two or three days, however long the history is.
        """
        oldest_origin = (
            period_number(as_of, SECONDS_PER_HOUR) - self._temperature.hours_ahead
        )
        lookback_start = epoch_hour_to_timestamp(oldest_origin - TRAILING_HOURS + 1)
        recent = silver.filter(
            (date_from_parts() >= date_of(lookback_start))
            & (F.col("ingested_at") <= as_of)
            & F.col(_TIME_COLUMN).between(lookback_start, F.col("ingested_at"))
        )
        latest_origins = (
            self._temperature.origins(valid_readings(recent))
            .withColumn("last_hour", F.max("hour").over(Window.partitionBy("city")))
            .filter(
                (F.col("hour") == F.col("last_hour")) & (F.col("hour") >= oldest_origin)
            )
        )
        precip_forecast = self._precipitation.predict(
            self._precipitation.origins(recent)
        )
        return (
            self._temperature.predict(latest_origins)
            .join(
                precip_forecast.select("city", "hour", "probability"),
                ["city", "hour"],
                "left",
            )
            .select(
                "city",
                epoch_hour_to_timestamp(F.col("hour")).alias("origin_hour"),
                "origin_temp",
                "target_hour",
                "predicted_temp",
                F.col("probability").alias("next_hour_wet_chance"),
            )
        )

    @property
    def _temperature(self) -> TemperatureModel:
        return TemperatureModel(self.spark, f"{self.path}/temperature")

    @property
    def _precipitation(self) -> PrecipitationModel:
        return PrecipitationModel(self.spark, f"{self.path}/precipitation")
