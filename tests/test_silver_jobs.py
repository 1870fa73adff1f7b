"""Tests for silver table upserts, migration and compaction."""

from random import Random

import pytest

from isotherm import schemas
from isotherm.files import Location
from isotherm.operators.frames import fingerprint
from isotherm.plans import silver as plans
from isotherm.plans.compaction import compact, build_compaction_report
from isotherm.session import applying
from isotherm.sinks import lake
from isotherm.sinks.sealing import SealedSilver
from isotherm.sinks.table import RowMismatchError, Table
from tests.faults import stopped_at
from tests.samples import (
    time_at,
    list_data_files,
    make_df,
    silver,
    silver_row,
    corrupt_data_files,
    values,
)


@pytest.fixture
def appended(spark, tmp_path):
    """Create a silver table with duplicate rows and two daily partitions of six files each."""
    rng = Random(0)
    rows = [
        silver_row(time=time_at(days=n % 2), temp=rng.random()) for n in range(3000)
    ] * 2
    writer = (
        silver(spark, *rows).repartition(6).write.partitionBy(*schemas.DATE_COLUMNS)
    )
    writer.parquet(str(tmp_path / "silver"))
    return Table.discover(spark, str(tmp_path / "silver"))


def files_per_day(compaction):
    return [stats.files for stats in compaction.after.values()]


def test_upsert_updates_only_with_strictly_newer_version(spark, tmp_path):
    target = plans.merged_table(spark, str(tmp_path))
    existing_rows = [silver_row(city, ingested_at=time_at(5)) for city in "ABC"]
    plans.load_observations(
        silver(spark, *existing_rows, silver_row("D", time_at(days=1))), target
    )
    unaffected_files = {
        name for name in list_data_files(tmp_path) if "2024-03-05" in name
    }
    updates_df = silver(
        spark,
        *(
            silver_row(city, temp=None, ingested_at=time_at(n))
            for n, city in enumerate("ABCE", 4)
        ),
    )

    plans.upsert_observations(updates_df, target)
    assert values(target.read(), "city", "temperature", "outcome") == [
        ("A", 5.0, "kept"),
        ("B", 5.0, "kept"),
        ("C", None, "updated"),
        ("D", 5.0, "kept"),
        ("E", None, "inserted"),
    ]
    files_after_upsert = list_data_files(tmp_path)
    assert unaffected_files and unaffected_files < files_after_upsert

    plans.upsert_observations(updates_df, target)
    assert list_data_files(tmp_path) == files_after_upsert


def test_rerunning_migration_overwrites_table(spark, tmp_path):
    target = plans.unified_table(spark, str(tmp_path))
    stream_df = silver(spark, silver_row(ingested_at=time_at(days=1)))
    batch_df = make_df(
        spark, schemas.BATCH_SILVER, [silver_row(time=None, humidity=2**31)]
    )
    for _ in range(2):
        plans.write_unified_silver(stream_df, batch_df, target)

    migrated = values(target.read(), "origin", "humidity", "day")
    assert migrated == [("batch", None, None), ("stream", 50, 4)]


def test_compaction_preserves_rows_and_skips_latest_partition(spark, appended):
    original_fingerprint = fingerprint(appended.read())
    with applying(
        spark, {"spark.sql.files.maxPartitionBytes": "4k", "parquet.block.size": "4096"}
    ):
        assert files_per_day(compact(appended)) == [1, 6]
    assert fingerprint(appended.read()) == original_fingerprint

    files = list_data_files(appended.path)
    compact(appended)
    assert list_data_files(appended.path) == files


def test_large_partition_is_compacted_into_multiple_files(spark, tmp_path):
    rng = Random(0)
    df = silver(spark, *(silver_row(temp=rng.random()) for _ in range(40_000)))
    df.repartition(40).write.partitionBy(*schemas.DATE_COLUMNS).parquet(
        str(tmp_path / "silver")
    )

    table = Table.discover(spark, str(tmp_path / "silver"))
    (stats,) = compact(table, open_partitions=0, min_file_bytes=40_000).after.values()
    assert 1 < stats.files <= stats.fitting(40_000)


def test_interrupted_compaction_is_resumed(appended):
    original_fingerprint = fingerprint(appended.read())
    with stopped_at(Table, "_publish"):
        compact(appended)
    assert files_per_day(compact(appended)) == [1, 6]
    assert fingerprint(appended.read()) == original_fingerprint


def test_rewrite_that_loses_rows_does_not_replace_original_files(appended, monkeypatch):
    files = list_data_files(appended.path)
    rewrite = Table.rewrite
    monkeypatch.setattr(
        Table, "rewrite", lambda self, df, check: rewrite(self, df.distinct(), check)
    )
    with pytest.raises(RowMismatchError):
        compact(appended)
    appended.resume()
    assert list_data_files(appended.path) == files


def test_closed_days_are_compacted_within_city_partitions(spark, tmp_path):
    table = lake.batch_silver(spark, str(tmp_path))
    rows = [
        silver_row(city, time_at(days=day)) for city in ("09", "9") for day in range(2)
    ]
    for _ in range(2):
        table.append(make_df(spark, schemas.BATCH_SILVER, rows))
    original_fingerprint = fingerprint(table.read())

    assert files_per_day(compact(Table.discover(spark, table.path))) == [2, 4]
    assert (
        fingerprint(table.read()) == original_fingerprint
        and table.read_city("09").count() == 4
    )


def test_file_sink_table_is_not_compacted_in_place(spark, tmp_path):
    (tmp_path / "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="file sink"):
        compact(lake.stream_silver_table(spark, str(tmp_path)))


def test_compaction_report_lists_row_and_file_counts_per_day(appended):
    report_df = build_compaction_report(appended, compact(appended))
    columns = "day", "row_count", "cities", "compacted", "files_before", "files_after"
    assert values(report_df, *columns) == [
        (4, 3000, 1, True, 6, 1),
        (5, 3000, 1, False, 6, 6),
    ]


def test_reads_sealed_days_from_compacted_copy_and_open_days_from_live_table(
    spark, tmp_path
):
    table = SealedSilver(lake.stream_silver_table(spark, str(tmp_path)))
    rows = [
        silver_row(city, time_at(days=day))
        for day in range(3)
        for city in ("09", "B", "B", None)
    ]
    table.live.append(silver(spark, *rows[:8]))
    table.seal()
    corrupt_data_files(tmp_path / "year=2024/month=3/day=4")
    table.live.append(silver(spark, *rows[8:]))
    table.seal()
    table.seal()

    expected_df = silver(spark, *rows)
    assert fingerprint(table.read().select(*expected_df.columns)) == fingerprint(
        expected_df
    )
    assert len(list_data_files(tmp_path / "_sealed/days")) == 2


def test_uncommitted_sealed_copy_is_not_read(spark, tmp_path):
    table = SealedSilver(lake.stream_silver_table(spark, str(tmp_path)))
    table.live.append(silver(spark, silver_row(), silver_row(time=time_at(days=1))))
    with stopped_at(Location, "touch"):
        table.seal()
    assert values(table.read(), "day") == [4, 5]

    table.seal()
    assert values(table.read(), "day") == [4, 5]
