"""Tests for writing and reading Parquet tables and directories."""

from datetime import datetime
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from isotherm import schemas
from isotherm.files import Location
from isotherm.operators.gold import daily_stats, hourly_stats
from isotherm.plans.report import publish_dashboard
from isotherm.session import applying, applying_defaults
from isotherm.sinks import lake
from isotherm.sinks.table import NULL_PARTITION_NAME, Table
from isotherm.sources.folders import read_gold_folder
from isotherm.sources.inbox import Inbox
from isotherm.workspace import (
    CHECKPOINT_DIR_KEY,
    new_workspace_path,
    get_checkpoint_dir,
)
from tests.faults import stopped_at
from tests.samples import time_at, list_data_files, make_df, silver, silver_row, values

SCHEMA = "key int, value string, part int"


@pytest.fixture
def table(spark, tmp_path):
    seeded_table = Table(spark, str(tmp_path / "table"), SCHEMA, ("part",))
    seeded_table.replace(
        make_df(spark, SCHEMA, [(1, "a", 1), (2, "b", 2), (None, "c", None)])
    )
    return seeded_table


def read_rows(table):
    return values(table.read(), "key", "value")


def test_missing_table_reads_as_empty(spark, tmp_path):
    df = Table(spark, str(tmp_path / "missing"), SCHEMA).read()
    assert (df.columns, df.count()) == (["key", "value", "part"], 0)


def test_replace_overwrites_all_existing_rows(spark, table):
    table.replace(make_df(spark, SCHEMA, [(2, "new", 2)]))
    assert read_rows(table) == [(2, "new")]


@pytest.mark.parametrize("partition_by", [("part",), ()])
def test_failed_replace_preserves_existing_rows(spark, tmp_path, partition_by):
    target_table = Table(spark, str(tmp_path / "table"), SCHEMA, partition_by)
    target_table.replace(make_df(spark, SCHEMA, [(1, "old", 1)]))
    new_df = make_df(spark, SCHEMA, [(2, "new", 2)])
    with pytest.raises(Exception, match="broken task"):
        target_table.replace(
            new_df.repartition(2).withColumn("value", F.raise_error("broken task"))
        )
    assert read_rows(target_table) == [(1, "old")]

    with stopped_at(Location, "move_to", call=3):
        target_table.replace(new_df)
    target_table.resume()
    assert read_rows(target_table) == [(2, "new")]


@pytest.mark.parametrize("target", ["table", "table/part=1", "."])
def test_replace_rejects_overwriting_its_own_input(spark, tmp_path, table, target):
    with pytest.raises(ValueError, match="own input"):
        Table(spark, str(tmp_path / target), SCHEMA, ("part",)).replace(table.read())
    assert len(read_rows(table)) == 3


def test_replace_does_not_list_input_files_when_paths_do_not_overlap(spark, table):
    target_table = Table(spark, f"{table.path}-copy", SCHEMA)
    source_df = table.read()
    target_table.replace(source_df.limit(1))
    with mock.patch.object(type(source_df), "inputFiles", side_effect=AssertionError):
        target_table.replace(source_df)
    assert read_rows(target_table) == read_rows(table)


def test_publish_dashboard_keeps_old_output_on_failure_and_sort_order_on_success(
    spark, tmp_path
):
    daily_df = daily_stats(
        silver(spark, *(silver_row(time=time_at(days=n)) for n in range(20)))
    )
    publish_dashboard(daily_df.filter("day = 4"), str(tmp_path))
    with pytest.raises(Exception, match="broken task"):
        failing_column = F.when(
            F.col("day") > 4, F.raise_error("broken task")
        ).otherwise(0.0)
        publish_dashboard(
            daily_df.withColumn("max_temp", failing_column), str(tmp_path)
        )
    assert values(spark.read.parquet(str(tmp_path / "days")), "day") == [4]
    assert values(
        spark.read.parquet(str(tmp_path / "figures")), "total_measurements"
    ) == [1]

    publish_dashboard(daily_df, str(tmp_path))
    days = pq.read_table(tmp_path / "days")["day"].to_pylist()
    assert days == list(range(23, 3, -1))


def test_replace_partitions_preserves_other_partitions(spark, table):
    table.replace_partitions(make_df(spark, SCHEMA, [(5, "new", 2)]))
    assert read_rows(table) == [(None, "c"), (1, "a"), (5, "new")]


def test_append_missing_skips_existing_keys_including_null(spark, table):
    table.append_missing(
        make_df(spark, SCHEMA, [(None, "x", None), (4, "d", 2)]), ["key"]
    )
    assert read_rows(table) == [(None, "c"), (1, "a"), (2, "b"), (4, "d")]


def test_upsert_rewrites_only_affected_partitions(spark, table):
    unaffected_files = {
        name for name in list_data_files(table.path) if name.startswith("part=1/")
    }
    table.upsert(make_df(spark, SCHEMA, [(None, "new", None), (4, "d", 2)]), ["key"])

    assert read_rows(table) == [(None, "new"), (1, "a"), (2, "b"), (4, "d")]
    assert unaffected_files and unaffected_files < list_data_files(table.path)


@pytest.mark.parametrize("absent", [1, 200], ids=["few", "many"])
def test_read_touched_finds_affected_partitions_regardless_of_count(
    spark, tmp_path, absent
):
    schema = "key int, hour timestamp_ntz"
    hourly_table = Table(spark, str(tmp_path), schema, ("hour",))
    hourly_table.append(
        make_df(spark, schema, [(1, time_at(-60)), (2, time_at(0)), (3, None)])
    )

    requested_df = make_df(
        spark, schema, [(0, None), *((0, time_at(60 * n)) for n in range(absent + 1))]
    )
    assert values(hourly_table.read_touched(requested_df), "key", "hour") == [
        (2, time_at(0)),
        (3, None),
    ]


def test_remove_can_empty_a_partition(spark, table):
    table.remove(make_df(spark, SCHEMA, [(2, None, 2), (None, None, None)]), ["key"])
    assert read_rows(table) == [(1, "a")]


def test_interrupted_upsert_recovers_without_data_loss(spark, table):
    with stopped_at(Table, "_publish"):
        table.upsert(make_df(spark, SCHEMA, [(4, "d", 2)]), ["key"])
    # Simulate the worst case: the overwrite cleared the partition but had not rewritten it yet.
    make_df(spark, "key int", []).write.mode("overwrite").parquet(
        f"{table.path}/part=2"
    )

    table.upsert(make_df(spark, SCHEMA, [(5, "e", 2)]), ["key"])
    table.resume()
    assert read_rows(table) == [(None, "c"), (1, "a"), (2, "b"), (4, "d"), (5, "e")]


def test_any_city_name_round_trips_as_a_partition_value(spark, tmp_path):
    city_names = [
        None,
        "",
        "02",
        "2",
        "a/b=c%20",
        "..",
        "Ярів",
        "x" * 300,
        NULL_PARTITION_NAME,
        "a._COPYING_",
    ]
    table = lake.stream_silver_table(spark, str(tmp_path))
    table.append(silver(spark, *map(silver_row, city_names)))

    assert values(table.read(), "city") == [None, *sorted(city_names[1:])]
    assert (tmp_path / "year=2024/month=3/day=4/city=02").is_dir()


def test_reads_externally_written_history_with_timezone_aware_timestamps(
    spark, tmp_path
):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    with applying(spark, {"spark.sql.session.timeZone": "UTC"}):
        df = silver(spark, silver_row("02", dst_gap_time))
        for name in ("actual_weather_time", "ingested_at"):
            df = df.withColumn(name, F.col(name).cast("timestamp"))
        df.write.partitionBy(*schemas.DATE_COLUMNS, "city").parquet(
            str(tmp_path / "silver")
        )

    result_df = lake.stream_silver_table(spark, str(tmp_path / "silver")).read()
    assert values(result_df, "city", "actual_weather_time") == [("02", dst_gap_time)]


def test_read_gold_folder_recurses_and_ignores_non_data_files(spark, tmp_path):
    expected_dtypes = read_gold_folder(spark, str(tmp_path / "missing")).dtypes
    assert read_gold_folder(spark, str(tmp_path)).isEmpty()

    silver_df = silver(spark, silver_row())
    lake.hourly_gold_table(spark, str(tmp_path / "deep/hourly")).replace(
        hourly_stats(silver_df)
    )
    lake.daily_gold(spark, str(tmp_path / "daily")).replace(daily_stats(silver_df))
    (tmp_path / "daily/notes.txt").write_text("no data")

    gold_df = read_gold_folder(spark, str(tmp_path))
    assert gold_df.dtypes == expected_dtypes
    assert values(gold_df, "grain", "full_date") == [
        ("day", time_at().date()),
        ("hour", time_at().date()),
    ]


def test_inbox_files_are_keyed_by_relative_path(spark, tmp_path):
    inbox_dir = tmp_path / "with space"
    (inbox_dir / "sub").mkdir(parents=True)
    (inbox_dir / "weather_Old Town.json").write_text("one\ntwo")
    (inbox_dir / "sub/b.tmp").write_text("three")

    assert values(Inbox(spark, str(inbox_dir)).read(), "object_key", "body") == [
        ("raw/sub/b.tmp", "three"),
        ("raw/weather_Old Town.json", "one\ntwo"),
    ]


def test_inbox_listing_is_complete_and_distributed_across_tasks(spark, tmp_path):
    inbox_dir = tmp_path / "inbox"
    task_log_dir = tmp_path / "seen"
    expected_paths = [
        "top",
        *(
            f"_{n}/{prefix}file{n}"
            for n in range(12)
            for prefix in ("", "a b/.c/deep_")
        ),
    ]
    for path in (inbox_dir / name for name in [*expected_paths, "_0/refused"]):
        path.parent.mkdir(parents=True, exist_ok=True)
        path.touch()
    (inbox_dir / "empty").mkdir()
    task_log_dir.mkdir()

    def log_task_and_filter(file):
        (task_log_dir / file.base_name).write_text(
            str(TaskContext.get().taskAttemptId())
        )
        return file.base_name != "refused"

    files_df = Inbox(spark, str(inbox_dir), takes=log_task_and_filter).read()

    assert sorted(row.path for row in files_df.collect()) == sorted(expected_paths)
    task_ids = [path.read_text() for path in task_log_dir.iterdir()]
    assert max(map(task_ids.count, task_ids)) <= len(task_ids) / 2


def test_workspace_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_workspace_path(spark, "job")
    second_path = new_workspace_path(spark, "job")
    assert first_path != second_path and first_path.startswith(
        spark.conf.get(CHECKPOINT_DIR_KEY)
    )


def test_checkpoint_dir_is_required_on_a_cluster():
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(session)


def test_config_defaults_do_not_override_user_settings_and_are_unset_on_exit(spark):
    user_set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.pivotMaxValues"
    with applying_defaults(spark, {user_set_key: "3", unset_key: "3"}):
        assert (spark.conf.get(user_set_key), spark.conf.get(unset_key)) == ("8", "3")
    assert spark.conf.get(unset_key, None) is None
