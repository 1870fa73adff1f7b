"""Tests for model prediction coverage, holdout accuracy and data leakage."""

import math
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from isotherm.models import queries, sql
from isotherm.models.climates import FEATURES, cluster_climates
from isotherm.models.forecasts import (
    backtest_precipitation_forecast,
    backtest_temperature_forecast,
)
from isotherm.models.outlook import Forecaster
from isotherm.models.queries import HOLDOUT_START_DATE
from isotherm.models.readings import score_anomalies, estimate_humidity
from isotherm.operators.dedup import valid_readings
from isotherm.schemas import MEASURED_VALUES
from isotherm.sinks import lake
from isotherm.sources.dataset import Dataset
from tests.comparison import assert_same_rows
from tests.samples import time_at, silver, silver_row, corrupt_data_files, values

NOON = datetime(2024, 2, 27, 12)


def observed_since(start_time):
    return F.col("actual_weather_time") >= F.lit(str(start_time)).cast("timestamp_ntz")


def replace_where(df, condition, column, value):
    return df.withColumn(column, F.when(condition, value).otherwise(F.col(column)))


def mean_error(df, prediction_col, label_col, power=1):
    error = F.abs(
        F.col(prediction_col).cast("double") - F.col(label_col).cast("double")
    )
    return df.agg(F.avg(error**power)).first()[0]


@pytest.mark.parametrize(
    ("query", "expected", "low", "high"),
    [
        (queries.forecast_hourly_temperature, sql.TEMPERATURE_EXAMPLES, -500, 500),
        (queries.predict_next_hour_precipitation, sql.PRECIPITATION_EXAMPLES, 0, 1),
        (queries.impute_missing_humidity, sql.HUMIDITY_EXAMPLES, 0, 100),
        (queries.city_climate_clusters, sql.CLIMATE_FEATURES, 0, 3),
    ],
    ids=["temperature", "precipitation", "humidity", "climates"],
)
def test_every_example_gets_a_prediction_in_range(
    spark, data, query, expected, low, high
):
    result = query(spark, data.folder)
    *example_cols, prediction_col = result.columns
    data.assert_matches(
        result.select(*example_cols),
        f"SELECT {', '.join(example_cols)} FROM ({expected})",
    )
    assert all(low <= value <= high for value in values(result, prediction_col))


def test_temperature_forecast_beats_persistence_baseline(spark, sample):
    result = queries.forecast_hourly_temperature(spark, sample.folder)
    baseline = mean_error(result, "origin_temp", "actual_temp")
    assert mean_error(result, "predicted_temp", "actual_temp") <= 0.8 * baseline


def test_precipitation_forecast_beats_persistence_baseline(spark, sample):
    result = queries.predict_next_hour_precipitation(spark, sample.folder)
    baseline = mean_error(result, "was_wet", "wet", power=2)
    assert mean_error(result, "probability", "wet", power=2) <= 0.9 * baseline


def test_humidity_estimate_beats_city_mean_baseline(spark, sample):
    result = queries.impute_missing_humidity(spark, sample.folder)
    baseline_sql = (
        f"SELECT avg(abs(baseline - humidity)) FROM ({sql.HUMIDITY_EXAMPLES})"
    )
    assert (
        mean_error(result, "estimated_humidity", "humidity")
        <= 0.75 * sample.rows(baseline_sql)[0][0]
    )


def test_temperature_forecast_does_not_leak_data_after_origin(spark, odd, tmp_path):
    def collect_forecasts(df):
        result = backtest_temperature_forecast(
            valid_readings(df), HOLDOUT_START_DATE, str(tmp_path)
        )
        predictions = values(result, "target_hour", "city", "predicted_temp")
        return [row for row in predictions if row[0] < NOON + timedelta(hours=3)]

    silver_df = Dataset(spark, odd.folder).silver_stream()
    perturbed_df = replace_where(
        silver_df, observed_since(NOON), "temperature", -F.col("temperature")
    )
    assert_same_rows(collect_forecasts(perturbed_df), collect_forecasts(silver_df))


def test_precipitation_forecast_does_not_leak_target_hour(spark, odd, tmp_path):
    def collect_probabilities(df):
        result = backtest_precipitation_forecast(df, HOLDOUT_START_DATE, str(tmp_path))
        predictions = values(result, "target_hour", "city", "probability")
        return [row for row in predictions if row[0] <= NOON]

    silver_df = Dataset(spark, odd.folder).silver_stream()
    rainy_sky = F.concat("sky_condition", F.lit(" and rain"))
    perturbed_df = replace_where(
        silver_df, observed_since(NOON), "sky_condition", rainy_sky
    )
    assert_same_rows(
        collect_probabilities(perturbed_df), collect_probabilities(silver_df)
    )


def test_humidity_estimate_does_not_leak_holdout_labels(spark, odd, tmp_path):
    def collect_estimates(df):
        return (
            estimate_humidity(df, HOLDOUT_START_DATE, str(tmp_path))
            .drop("humidity")
            .collect()
        )

    readings_df = valid_readings(
        Dataset(spark, odd.folder).silver_stream(), MEASURED_VALUES
    )
    perturbed_df = replace_where(
        readings_df, observed_since(HOLDOUT_START_DATE), "humidity", 1
    )
    assert_same_rows(collect_estimates(perturbed_df), collect_estimates(readings_df))


def test_forecast_falls_back_to_persistence_without_training_data(spark, tmp_path):
    readings_df = valid_readings(
        silver(spark, silver_row(temp=1.5), silver_row(time=time_at(180), temp=9.0))
    )
    forecast_df = backtest_temperature_forecast(
        readings_df, HOLDOUT_START_DATE, str(tmp_path)
    )
    assert values(forecast_df, "predicted_temp") == [1.5]


def test_every_reporting_city_gets_an_outlook(spark, data):
    result = queries.forecast_city_outlook(spark, data.folder)
    forecast_cols = ("predicted_temp", "next_hour_wet_chance")
    data.assert_matches(result.drop(*forecast_cols), sql.OUTLOOK_ORIGINS)
    for temperature, probability in values(result, *forecast_cols):
        assert math.isfinite(temperature) and (
            probability is None or 0 <= probability <= 1
        )


def test_saved_model_matches_backtest_reading_only_recent_partitions(spark, tmp_path):
    silver_df = silver(
        spark,
        *(
            silver_row(
                time=time_at(60 * n),
                temp=n % 24 + n % 7 / 4,
                sky="rain" if n % 5 else "clear",
            )
            for n in range(5 * 24)
        ),
    )
    holdout_start = time_at(days=3).date()
    now = time_at(30, days=4)
    model_dir = tmp_path / "model"
    temperature_df = backtest_temperature_forecast(
        valid_readings(silver_df), holdout_start, str(model_dir / "temperature")
    )
    precipitation_df = backtest_precipitation_forecast(
        silver_df, holdout_start, str(model_dir / "precipitation")
    )
    expected = (
        dict(values(temperature_df, "target_hour", "predicted_temp"))[
            time_at(180, days=4)
        ],
        dict(values(precipitation_df, "target_hour", "probability"))[
            time_at(60, days=4)
        ],
    )
    table = lake.stream_silver_table(spark, str(tmp_path / "silver"))
    table.append(silver_df)
    corrupt_data_files(tmp_path / "silver/year=2024/month=3/day=5")

    as_of = F.lit(str(now)).cast("timestamp_ntz")
    outlook_df = Forecaster(spark, str(model_dir)).outlook(table.read(), as_of)
    assert_same_rows(
        values(outlook_df, "predicted_temp", "next_hour_wet_chance"), [expected]
    )


def test_every_reading_gets_an_anomaly_score(spark, data):
    result = queries.learned_anomaly_scores(spark, data.folder)
    data.assert_matches(result.select(*result.columns[:5]), sql.SCORED_READINGS)
    assert all(0 <= score < math.inf for score in values(result, "score"))


def test_anomaly_scores_flag_injected_errors_that_pass_quality_checks(
    spark, sample, tmp_path
):
    readings_df = valid_readings(
        Dataset(spark, sample.folder).silver_stream(), MEASURED_VALUES
    )
    is_injected = F.pmod(F.hash("city", "actual_weather_time"), F.lit(300)) == 0
    perturbed_df = replace_where(
        readings_df, is_injected, "temperature", F.col("temperature") + 15
    )

    anomaly_rate = F.avg(F.col("anomalous").cast("int"))
    rates = dict(
        score_anomalies(perturbed_df, str(tmp_path))
        .groupBy(is_injected)
        .agg(anomaly_rate)
        .collect()
    )
    assert rates[True] > 0.9 and rates[False] < 0.02


def test_climate_clusters_are_compact_and_assign_nearest_centroid(spark, sample):
    cities = queries.city_climate_clusters(spark, sample.folder).toPandas()
    features = cities[list(FEATURES)].to_numpy()
    labels = cities["cluster"].to_numpy()
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}

    centroids = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).all()
    assert squared_distances.min(axis=1).sum() <= 0.6 * (points**2).sum()


def test_few_distinct_climates_get_one_cluster_each(spark):
    rows = [
        silver_row("A", temp=1.0),
        silver_row("B", temp=1.0),
        silver_row("C", temp=9.0),
    ]
    clusters = values(cluster_climates(silver(spark, *rows * 20)), "city", "cluster")
    assert clusters == [("A", 0), ("B", 0), ("C", 1)]
