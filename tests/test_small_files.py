"""Tests for appending to city partitions on local disk and reading tables with many partitions."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from isotherm.session import applying
from isotherm.sinks import lake, small_files
from isotherm.sinks.table import NULL_PARTITION_NAME
from isotherm.workspace import materialize
from tests.faults import stopped_at
from tests.samples import time_at, silver, silver_row, corrupt_data_files, values


@pytest.fixture
def table(spark, tmp_path):
    return lake.stream_silver_table(spark, str(tmp_path / "silver 100%"))


def list_parent_folders(root, pattern):
    """Return the parent directory of each file matching `pattern`, relative to `root`."""
    return sorted(
        path.parent.relative_to(root) for path in root.rglob(pattern) if path.is_file()
    )


def test_append_matches_spark_layout_with_one_file_per_partition(
    spark, table, tmp_path
):
    cities = [
        None,
        "",
        " ",
        "02",
        "..",
        "a%20",
        "Ярів",
        "🌧",
        "x" * 300,
        NULL_PARTITION_NAME,
    ]
    cities += [f"a{chr(code)}" for code in range(129)]
    times = [None, datetime(1500, 1, 1), *[datetime(2024, 3, 10, 2, 30)] * 3]
    df = silver(
        spark, *map(silver_row, cities), *(silver_row(time=time) for time in times)
    )
    reference_table = lake.stream_silver_table(spark, str(tmp_path / "plain"))
    reference_table.overwrite(df)

    with applying(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        table.append(df)

    assert list_parent_folders(tmp_path / "silver 100%", "*") == list_parent_folders(
        tmp_path / "plain", "*.parquet*"
    )
    assert sorted(table.read().collect(), key=str) == sorted(
        reference_table.read().collect(), key=str
    )
    assert (
        spark.read.parquet(table.path).schema
        == spark.read.parquet(reference_table.path).schema
    )
    assert values(table.read_city("a/"), "city") == ["a/"]


def test_checksum_detects_corruption_in_arrow_written_file(spark, table, tmp_path):
    table.append(silver(spark, silver_row("Arden")))
    (file,) = tmp_path.rglob("*.parquet")
    assert "arrow" in pq.read_metadata(file).created_by

    # Simulate corruption that leaves the file structurally valid Parquet.
    file.write_bytes(file.read_bytes().replace(b"Arden", b"Arxen"))
    with pytest.raises(Exception, match="Checksum"):
        table.read().collect()


def test_task_retries_do_not_duplicate_rows(spark, table, monkeypatch):
    def materialize_with_simulated_retry(files_df):
        files_df.select("path").collect()
        return materialize(files_df)

    monkeypatch.setattr(small_files, "materialize", materialize_with_simulated_retry)
    table.append(silver(spark, silver_row("A"), silver_row("B")))
    assert values(table.read(), "city") == ["A", "B"]


def test_append_that_fails_before_renaming_files_adds_no_rows(spark, table):
    df = silver(spark, silver_row("A"), silver_row("B"))
    table.append(df.filter(F.col("city") == "A"))
    with stopped_at(small_files, "materialize", after=True):
        table.append(df)
    assert values(table.read(), "city") == ["A"]


def test_reads_match_with_and_without_partition_discovery(
    spark, table, monkeypatch, capsys
):
    cities = [None, " ", "02", "a+b c", "a%20/=", "Ярів", "🌧"]
    df = silver(spark, *map(silver_row, cities), silver_row(time=None))
    df.write.partitionBy(*table.folder_columns).parquet(table.path)
    table.append(df.union(silver(spark, silver_row(""), silver_row("x" * 300))))

    def collect_reads():
        read_dfs = (
            table.read(),
            table.read_touched(df.limit(1)),
            table.read_city("a+b c"),
        )
        metadata_df = table.scan().select(
            "city", "_metadata.file_path", "_metadata.row_index"
        )
        return [
            sorted(result.collect(), key=str) for result in (*read_dfs, metadata_df)
        ]

    rows_with_discovery = collect_reads()
    monkeypatch.setattr("isotherm.sinks.table._FEW_CITY_FOLDERS", 2)
    table.read().filter("day = 4").explain()

    assert "PartitionFilters: []" in capsys.readouterr().out
    assert collect_reads() == rows_with_discovery and all(rows_with_discovery)


def test_prunes_by_date_and_city_without_partition_discovery(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("isotherm.sinks.table._FEW_CITY_FOLDERS", 1)
    table = lake.stream_silver_table(spark, str(tmp_path))
    table.append(silver(spark, silver_row("A"), silver_row("B", time_at(days=1))))
    corrupt_data_files(tmp_path / "year=2024/month=3/day=5")

    assert values(table.read().filter("day = 4"), "city") == ["A"]
    assert values(table.read_city("A"), "temperature") == [5.0]
