"""Tests for gold job output in the data lake, the database and the report directory."""

from datetime import datetime, timezone
from unittest import mock

import pytest

from isotherm.plans import gold as plans
from isotherm.plans.report import ReportFolder, refresh_and_report
from isotherm.session import applying
from isotherm.sinks import lake
from isotherm.sinks.database import (
    SETTINGS_PREFIX,
    Database,
    ExportMismatchError,
    configured_or_in_process,
)
from isotherm.sinks.table import Table
from tests.comparison import assert_same_rows
from tests.faults import stopped_at
from tests.samples import time_at, list_data_files, silver, silver_row, values

HISTORY_ROWS = [silver_row(time=time_at(days=day), temp=float(day)) for day in range(3)]
LATE_ROWS = [
    silver_row(time=time_at(10), temp=4.0, ingested_at=time_at(days=5)),
    silver_row(time=None, temp=7.0, ingested_at=time_at(days=5)),
]
EXPECTED_REFRESHED_AVERAGES = [
    (None, 7.0),
    (time_at(), 2.0),
    (time_at(days=1), 1.0),
    (time_at(days=2), 2.0),
]


@pytest.fixture
def gold(spark, tmp_path):
    return lake.hourly_gold_table(spark, str(tmp_path / "gold"))


@pytest.fixture
def database(spark):
    with configured_or_in_process(spark) as db:
        yield db


def read_averages(gold):
    return values(gold.read(), "report_hour", "avg_temp")


def test_incremental_refresh_fully_recomputes_affected_partitions(spark, gold):
    plans.catch_up_hourly(silver(spark, *HISTORY_ROWS), gold)
    files_before = list_data_files(gold.path)
    full_df = silver(spark, *HISTORY_ROWS, *LATE_ROWS)

    assert len(plans.catch_up_hourly(full_df, gold)) == 2
    assert read_averages(gold) == EXPECTED_REFRESHED_AVERAGES
    assert [name[:22] for name in files_before - list_data_files(gold.path)] == [
        "report_date=2024-03-04"
    ]
    assert plans.catch_up_hourly(full_df, gold) == []


def test_incremental_refresh_retry_after_failure_produces_same_table(spark, gold):
    plans.catch_up_hourly(silver(spark, *HISTORY_ROWS), gold)
    full_df = silver(spark, *HISTORY_ROWS, *LATE_ROWS)
    with stopped_at(Table, "replace_partitions"):
        plans.catch_up_hourly(full_df, gold)

    plans.catch_up_hourly(full_df, gold)
    assert read_averages(gold) == EXPECTED_REFRESHED_AVERAGES


def test_null_group_average_leaves_daily_table_unchanged(spark, tmp_path):
    daily_table = lake.daily_gold(spark, str(tmp_path))
    assert plans.refresh_daily(silver(spark, *HISTORY_ROWS), daily_table).published
    files_before = list_data_files(tmp_path)

    result = plans.refresh_daily(
        silver(spark, *HISTORY_ROWS, silver_row("Other", temp=None)), daily_table
    )
    assert (result.published, result.bad_groups, result.rows.count()) == (False, 1, 4)
    assert list_data_files(tmp_path) == files_before


def test_export_overwrites_table_and_preserves_values(spark, gold, database):
    plans.refresh_hourly(silver(spark, *HISTORY_ROWS), gold, database)
    edge_case_rows = [
        silver_row("09 ", datetime(2024, 3, 10, 2, 30), sky="імла " * 20_000),
        silver_row("Ярів", datetime(1970, 1, 1), sky=""),
        silver_row(None, None, None, None, None, ingested_at=time_at()),
    ]
    plans.refresh_hourly(silver(spark, *edge_case_rows), gold)
    assert_same_rows(
        plans.export_hourly(gold, database).collect(), gold.read().collect()
    )


def read_exported_averages(spark, database):
    exported_df = spark.read.option("preferTimestampNTZ", True).jdbc(
        database.url, plans.SERVING_TABLE
    )
    return values(exported_df, "report_hour", "avg_temp")


def test_incremental_refresh_exports_only_affected_dates_on_retry(
    spark, gold, database
):
    plans.catch_up_hourly(silver(spark, *HISTORY_ROWS), gold, database)
    full_df = silver(spark, *HISTORY_ROWS, *LATE_ROWS)
    with stopped_at(Database, "_swap", after=True):
        plans.catch_up_hourly(full_df, gold, database)
    with mock.patch.object(
        Database, "_load", autospec=True, side_effect=Database._load
    ) as load_spy:
        plans.catch_up_hourly(full_df, gold, database)

    assert values(load_spy.call_args.args[1], "report_date") == [None, time_at().date()]
    assert read_exported_averages(spark, database) == EXPECTED_REFRESHED_AVERAGES


def test_failed_export_leaves_serving_table_unchanged(spark, gold, database):
    plans.refresh_hourly(silver(spark, silver_row()), gold, database)
    with stopped_at(Database, "_load", after=True):
        plans.refresh_hourly(silver(spark, *HISTORY_ROWS), gold, database)
    assert read_exported_averages(spark, database) == [(time_at(), 5.0)]


def test_outlier_date_does_not_skew_jdbc_read_partitions(spark, gold, database):
    plans.refresh_hourly(
        silver(spark, *HISTORY_ROWS, silver_row(time=datetime(1970, 1, 1))), gold
    )
    partition_ids_df = plans.export_hourly(gold, database).selectExpr(
        "spark_partition_id() AS task"
    )
    assert values(partition_ids_df, "task") == [0, 1, 2, 3]


def test_incremental_refresh_detects_changes_regardless_of_ingest_time(
    spark, gold, tmp_path
):
    silver_table = lake.stream_silver_table(
        spark, str(tmp_path / "silver"), by_city=False
    )
    silver_table.append(silver(spark, *HISTORY_ROWS))
    plans.catch_up_hourly(silver_table.read(), gold, whole_folders=True)

    row_at_watermark = silver_row(
        time=time_at(1, days=2), temp=4.0, ingested_at=time_at(days=2)
    )
    row_before_watermark = silver_row(
        time=time_at(days=-1), temp=9.0, ingested_at=time_at(days=1)
    )
    silver_table.append(silver(spark, row_at_watermark, row_before_watermark))
    # Simulate the quality gate retracting a one-minute batch. That day's row count ends up unchanged.
    silver_table.remove(silver(spark, HISTORY_ROWS[1]), ["actual_weather_time"])

    assert (
        len(plans.catch_up_hourly(silver_table.read(), gold, whole_folders=True)) == 3
    )
    assert read_averages(gold) == [
        (time_at(days=-1), 9.0),
        (time_at(), 0.0),
        (time_at(days=2), 3.0),
    ]


def test_incremental_refresh_backfills_newly_added_database(spark, gold, database):
    plans.catch_up_hourly(silver(spark, *HISTORY_ROWS), gold)
    plans.catch_up_hourly(silver(spark, *HISTORY_ROWS, *LATE_ROWS), gold, database)
    assert read_exported_averages(spark, database) == EXPECTED_REFRESHED_AVERAGES


def test_incremental_report_matches_full_refresh(spark, gold, tmp_path):
    reports = ReportFolder(spark, str(tmp_path / "reports"))
    full_df = silver(spark, *HISTORY_ROWS, *LATE_ROWS)
    refresh_and_report(silver(spark, *HISTORY_ROWS), gold, reports, incremental=True)
    refresh_and_report(full_df, gold, reports, incremental=True)
    incremental_rows = reports.latest.read().drop("report_stamp").collect()

    refresh_and_report(full_df, gold, reports)
    assert_same_rows(
        incremental_rows, reports.latest.read().drop("report_stamp").collect()
    )


@pytest.mark.parametrize("spoilt_loads", [1, 2])
def test_export_detects_duplicate_inserts(
    spark, gold, database, monkeypatch, spoilt_loads
):
    original_load, load_calls = Database._load, []

    def load_with_duplicates(self, df, table):
        load_calls.append(table)
        original_load(
            self, df.union(df) if len(load_calls) <= spoilt_loads else df, table
        )

    monkeypatch.setattr(Database, "_load", load_with_duplicates)
    plans.refresh_hourly(silver(spark, silver_row()), gold)
    if spoilt_loads == 1:
        assert plans.export_hourly(gold, database).count() == 1
    else:
        with pytest.raises(ExportMismatchError):
            plans.export_hourly(gold, database)


def test_database_is_configured_from_settings_and_repr_hides_password(spark):
    # The URL and password are dummy test values.
    options = {
        "url": "jdbc:postgresql://example.invalid/w",
        "password": "pw-1",
        "connections": "2",
    }
    assert Database.configured(spark) is None
    with applying(
        spark, {SETTINGS_PREFIX + key: value for key, value in options.items()}
    ):
        database = Database.configured(spark)

    assert database == Database(options["url"], {"password": "pw-1"}, 2)
    assert "pw-1" not in repr(database)


def test_report_retains_earlier_snapshots_and_retry_is_idempotent(
    spark, gold, tmp_path
):
    reports = ReportFolder(spark, str(tmp_path / "reports"))
    first_run_time, second_run_time = (
        time_at(minutes).replace(tzinfo=timezone.utc) for minutes in (0, 30)
    )

    refresh_and_report(
        silver(spark, *HISTORY_ROWS), gold, reports, run_time=first_run_time
    )
    with stopped_at(Table, "replace", call=3):
        refresh_and_report(
            silver(spark, *LATE_ROWS), gold, reports, run_time=second_run_time
        )
    report_stamp = refresh_and_report(
        silver(spark, *LATE_ROWS), gold, reports, run_time=second_run_time
    )

    snapshots = sorted(path.name for path in (tmp_path / "reports/snapshots").iterdir())
    assert snapshots == ["20240304_000000", "20240304_003000"]
    assert values(reports.snapshot(snapshots[0]).read(), "avg_temp") == [1.0]
    assert values(reports.latest.read(), "avg_temp", "report_stamp") == [
        (5.5, report_stamp)
    ]
    assert (
        reports.snapshot(report_stamp).read().collect()
        == reports.latest.read().collect()
    )


def test_report_is_skipped_when_gold_is_empty_or_refresh_fails(spark, gold, tmp_path):
    reports = ReportFolder(spark, str(tmp_path / "reports"))
    assert refresh_and_report(silver(spark), gold, reports) is None
    with stopped_at(Table, "replace"):
        refresh_and_report(silver(spark, *HISTORY_ROWS), gold, reports)
    assert not (tmp_path / "reports").exists()
