"""Queries that train and apply models on a dataset directory, storing each in a new workspace."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from isotherm.models.climates import cluster_climates
from isotherm.models.forecasts import (
    backtest_precipitation_forecast,
    backtest_temperature_forecast,
)
from isotherm.models.outlook import Forecaster
from isotherm.models.readings import score_anomalies, estimate_humidity
from isotherm.operators.dedup import valid_readings
from isotherm.schemas import MEASURED_VALUES
from isotherm.serving.conditions import last_ingest_time
from isotherm.sources.dataset import Dataset
from isotherm.workspace import new_workspace_path

# Default first date of the holdout period.
HOLDOUT_START_DATE = date(2024, 2, 26)


def forecast_hourly_temperature(
    spark: SparkSession, data_dir: str, learn_before: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Forecast each city's hourly mean temperature three hours ahead over the holdout period.

    Trains only on readings before `learn_before`. Each row includes `actual_temp` for evaluation
    and `origin_temp`, the persistence baseline.
    """
    history = valid_readings(Dataset(spark, data_dir).silver_stream())
    return backtest_temperature_forecast(
        history, learn_before, new_workspace_path(spark, "temperature-model")
    )


def predict_next_hour_precipitation(
    spark: SparkSession, data_dir: str, learn_before: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict each city's next-hour probability of rain or snow over the holdout period.

    Trains only on rows before `learn_before`. Each row includes the observed outcome, `wet`, and
    the previous hour's `was_wet`, the persistence baseline.
    """
    silver = Dataset(spark, data_dir).silver_stream()
    return backtest_precipitation_forecast(
        silver, learn_before, new_workspace_path(spark, "precipitation-model")
    )


def forecast_city_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all of silver and forecast from each city's latest hour.

    Returns one row per city that was still reporting near the last ingest, with `predicted_temp`
    three hours after `origin_hour` and the probability of rain or snow one hour after it. The
    probability is null if the origin hour has no sky condition.
    """
    silver = Dataset(spark, data_dir).silver_stream()
    forecaster = Forecaster(spark, new_workspace_path(spark, "forecast-models"))
    forecaster.fit(silver)
    return forecaster.outlook(silver, last_ingest_time(silver))


def impute_missing_humidity(
    spark: SparkSession, data_dir: str, learn_before: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Estimate humidity for readings where it is missing, and for all holdout readings.

    The quality gate rejects rows without humidity even if their temperature is valid. Readings from
    `learn_before` onwards are excluded from training, so they can be used to measure accuracy.
    """
    history = valid_readings(Dataset(spark, data_dir).silver_stream(), MEASURED_VALUES)
    return estimate_humidity(
        history, learn_before, new_workspace_path(spark, "humidity-model")
    )


def learned_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every reading against its city's temperature, humidity and sky condition baselines.

    Detects corrupt values that pass the quality gate's range check. `temperature_z`, `humidity_z`
    and `sky_rarity` explain the total `score`, and `anomalous` flags high scores.
    """
    history = valid_readings(Dataset(spark, data_dir).silver_stream(), MEASURED_VALUES)
    return score_anomalies(history, new_workspace_path(spark, "anomaly-model"))


def city_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the cities into four climate types.

    Lets a chart show a few clusters instead of every city. Cities with at least 20 valid rows are
    clustered on mean temperature, temperature standard deviation and mean humidity.
    """
    return cluster_climates(Dataset(spark, data_dir).silver_legacy())
