"""Purge and retention jobs shuffle each silver row once per gold build, never to write silver."""

import pytest
from pyspark.sql import functions as F

from isotherm import schemas
from isotherm.functions.clock import date_parts, from_epoch_seconds
from isotherm.operators.frames import conform_to_schema
from isotherm.operators.gold import hourly_stats
from isotherm.operators.lookup import bloom_prefilter
from isotherm.plans.gold import refresh_hourly
from tests.samples import START_TIME, epoch_seconds, silver
from tests.test_skew import measure_in_subprocess

NUM_ROWS = 30_000


def make_regular_silver_df(spark):
    """Generate three weeks of readings for 20 cities at 20-minute intervals, a few in Kelvin."""
    row_id = F.col("id")
    event_time = from_epoch_seconds(
        F.floor(row_id / 20) * 1200 + epoch_seconds(START_TIME)
    )
    columns = {
        "city": (row_id % 20).cast("string"),
        "temperature": F.when(row_id % 101 == 0, 280).otherwise(row_id % 37),
        "humidity": row_id % 100,
        "sky_condition": F.lit("clear"),
        "actual_weather_time": event_time,
        "ingested_at": event_time,
        **date_parts(event_time),
    }
    return conform_to_schema(
        spark.range(NUM_ROWS, numPartitions=4).withColumns(columns),
        schemas.STREAM_SILVER,
    )


def write_steady_silver(spark, folder):
    make_regular_silver_df(spark).write.parquet(f"{folder}/silver_stream.parquet")


def write_silver_with_late_rows(spark, folder):
    silver_df = make_regular_silver_df(spark)
    late_df = silver_df.withColumn("actual_weather_time", from_epoch_seconds(F.lit(0)))
    silver_df.union(late_df.filter("humidity = 0")).write.parquet(
        f"{folder}/silver_stream.parquet"
    )


@pytest.mark.parametrize("name", ["silver_purge_bad_rows", "silver_retention"])
def test_silver_is_shuffled_only_by_the_two_gold_builds(tmp_path, name):
    (shuffle_counts,) = measure_in_subprocess(
        tmp_path, {"steady": write_steady_silver}, (name,)
    ).values()
    assert NUM_ROWS < sum(shuffle_counts) < 2.2 * NUM_ROWS


def test_retention_copies_and_rewrites_silver_without_spillable_buffers(tmp_path):
    datasets = {"late": write_silver_with_late_rows}
    (tasks,) = measure_in_subprocess(
        tmp_path, datasets, ("silver_retention",), dict
    ).values()
    read_tasks = [task for task in tasks if task["Input Metrics"]["Records Read"]]
    copy_tasks = [
        task for task in read_tasks if task["Output Metrics"]["Records Written"]
    ]

    assert (
        sum(task["Output Metrics"]["Records Written"] for task in copy_tasks) > NUM_ROWS
    )
    assert {task["Peak Execution Memory"] for task in copy_tasks} == {0}


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(50_000).select(F.nullif("id", F.lit(0)).alias("key"))
    keys_df = df.filter("key % 10 = 0 OR key IS NULL")
    candidate_rows = bloom_prefilter(df, keys_df.union(keys_df), ["key"]).collect()
    assert set(keys_df.collect()) <= set(candidate_rows) and len(candidate_rows) < 5050
