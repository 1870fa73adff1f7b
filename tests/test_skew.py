"""Tests that hot keys are spread across tasks when one key of each type holds a third of all rows.

Queries run in a subprocess, in a session with size thresholds scaled down to match the data and
automatic broadcast joins disabled. Per-task shuffle read counts come from the Spark event log.
"""

import json
import multiprocessing
from concurrent.futures import ProcessPoolExecutor
from functools import partial
from pathlib import Path
from time import time

import pytest
from pyspark.sql import functions as F

from isotherm import schemas
from isotherm.catalog import QUERIES
from isotherm.functions.clock import date_parts, from_epoch_seconds
from isotherm.operators.documents import encode_observation
from isotherm.operators.frames import conform_to_schema
from isotherm.session import build_session
from isotherm.workspace import CHECKPOINT_DIR_KEY
from tests.samples import START_TIME, epoch_seconds

NUM_ROWS = 90_000
CHECKED_QUERIES = (
    "gold_hourly_refresh",
    "temperature_spikes",
    "stuck_sensor_runs",
    "sky_condition_durations",
    "ingest_lag_profile",
    "gate_culprit_cities",
    "forecast_city_outlook",
    "learned_anomaly_scores",
    "topic_offset_gaps",
    "stream_topic_to_silver",
    "stream_gated_silver",
    "stream_dedup_events",
    "stream_feed_sessions",
    "stream_frost_alerts",
)
SPATIAL_QUERIES = ("neighbour_temperature_check", "frost_regions")
SMALL_CLUSTER_CONF = {
    "spark.driver.memory": "4g",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "ERROR",
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.files.maxPartitionBytes": "256k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}


def write_skewed_dataset(spark, folder):
    """Write data where one observation, city, batch and topic partition each hold 1/3+ of the rows."""

    def hash_bucket(seed, num_buckets):
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(num_buckets))

    def inject_hot_key(seed, default):
        return F.when(hash_bucket(seed, 3) == 0, 0).otherwise(default)

    offset_seconds = inject_hot_key(0, hash_bucket(1, 6 * 86_400))
    sent_at = from_epoch_seconds(
        inject_hot_key(2, offset_seconds) + epoch_seconds(START_TIME) + 60
    )
    df = spark.range(NUM_ROWS, numPartitions=16).withColumns(
        {
            "city": F.when(hash_bucket(0, 3) < 2, "Capital").otherwise(
                hash_bucket(3, 40).cast("string")
            ),
            "actual_weather_time": from_epoch_seconds(
                offset_seconds + epoch_seconds(START_TIME)
            ),
            "temperature": hash_bucket(4, 2000) / 100 - 10,
            "humidity": hash_bucket(5, 100),
            "sky_condition": F.lit("clear"),
            "ingested_at": sent_at,
            "sent_at": sent_at,
            "partition_id": F.floor(3 * F.col("id") / NUM_ROWS),
            "msg_offset": F.col("id"),
            **date_parts(sent_at),
        }
    )
    messages_df = df.withColumn("value", encode_observation("actual_weather_time"))
    conform_to_schema(df, schemas.STREAM_SILVER).write.parquet(
        f"{folder}/silver_stream.parquet"
    )
    conform_to_schema(messages_df, schemas.TOPIC_RECORDS).write.parquet(
        f"{folder}/topic_messages.parquet"
    )


def write_places(spark, folder, n_cities, degrees):
    """Write sub-zero cities scattered over a square, `degrees` wide, that spans grid cell boundaries."""

    def sample_uniform(seed):
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(10**6)) / 10**6 - 0.5

    df = spark.range(n_cities, numPartitions=16).select(
        F.col("id").cast("string").alias("city"),
        (sample_uniform(0) * degrees).alias("latitude"),
        (sample_uniform(1) * degrees).alias("longitude"),
        (sample_uniform(2) * 30 - 20).alias("temperature"),
        from_epoch_seconds(F.lit(epoch_seconds(START_TIME))).alias(
            "actual_weather_time"
        ),
    )
    for table in ("cities", "silver_stream"):
        df.write.parquet(f"{folder}/{table}.parquet")


def rows_from_shuffles(metrics: dict) -> int:
    return metrics["Shuffle Read Metrics"]["Total Records Read"]


def measure(
    folder: Path, datasets: dict, names: tuple[str, ...], figure=rows_from_shuffles
) -> dict[tuple, list]:
    """Run each query on each dataset and return the per-task metric extracted by `figure`."""
    event_log_dir = folder / "events"
    event_log_dir.mkdir()
    path_conf = {
        "spark.eventLog.dir": str(event_log_dir),
        CHECKPOINT_DIR_KEY: str(folder / "shared"),
    }
    run_intervals = {}
    with build_session("skew", "local[*]", SMALL_CLUSTER_CONF | path_conf) as spark:
        for dataset, write in datasets.items():
            write(spark, folder / dataset)
            for name in names:
                start = time()
                result = QUERIES[name](spark, str(folder / dataset))
                result.write.mode("overwrite").format("noop").save()
                run_intervals[dataset, name] = (start, time())

    with next(event_log_dir.glob("local-*")).open() as log:
        tasks = [event for event in map(json.loads, log) if "Task Metrics" in event]
    return {
        run: [
            figure(task["Task Metrics"])
            for task in tasks
            if start <= task["Task Info"]["Launch Time"] / 1000 <= end
        ]
        for run, (start, end) in run_intervals.items()
    }


def measure_in_subprocess(*args) -> dict[tuple, list[int]]:
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        return pool.submit(measure, *args).result()


@pytest.fixture(scope="module")
def shuffled(tmp_path_factory):
    return measure_in_subprocess(
        tmp_path_factory.mktemp("skew"), {"hot": write_skewed_dataset}, CHECKED_QUERIES
    )


@pytest.mark.parametrize("name", CHECKED_QUERIES)
def test_task_shuffle_reads_stay_below_half_of_hot_key_rows(shuffled, name):
    assert 0 < max(shuffled["hot", name]) < NUM_ROWS / 6


def test_dense_grid_cells_are_split_across_tasks(tmp_path):
    write_dense_dataset = partial(write_places, n_cities=NUM_ROWS, degrees=0.1)
    for run, rows_per_task in measure_in_subprocess(
        tmp_path, {"town": write_dense_dataset}, SPATIAL_QUERIES
    ).items():
        assert 0 < max(rows_per_task) < NUM_ROWS / 6, run


def test_shuffle_volume_scales_about_linearly_with_city_density(tmp_path):
    datasets = {
        str(n): partial(write_places, n_cities=n, degrees=1.35) for n in (2000, 4000)
    }
    sparse_total, dense_total = map(
        sum, measure_in_subprocess(tmp_path, datasets, SPATIAL_QUERIES[:1]).values()
    )
    assert 0 < dense_total < 2.3 * sparse_total
