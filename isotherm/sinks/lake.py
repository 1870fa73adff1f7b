"""Schemas and partition layouts of the data lake's silver and gold tables.

Silver is partitioned by date and, unless `by_city` is False, by city. Every append writes a file
per partition, so disable `by_city` with many thousands of cities to avoid too many small files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isotherm import schemas
from isotherm.files import Location
from isotherm.sinks.sealing import SealedSilver
from isotherm.sinks.table import CityPartitionedTable, Table


def stream_silver_table(spark: SparkSession, path: str, by_city: bool = True) -> Table:
    """Return the streaming silver table, with lineage columns for the topic record and run."""
    schema = f"{schemas.STREAM_SILVER}, {schemas.RECORD_POSITION}, run string"
    return (CityPartitionedTable if by_city else Table)(
        spark, path, schema, schemas.DATE_COLUMNS
    )


def batch_silver(spark: SparkSession, path: str, by_city: bool = True) -> Table:
    """Return the batch silver table, with lineage columns for the source object and run."""
    schema = f"{schemas.BATCH_SILVER}, object_key string, run string"
    return (CityPartitionedTable if by_city else Table)(
        spark, path, schema, schemas.DATE_COLUMNS
    )


def read_stream_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read all streaming silver rows, compacted or not. Raises if the table does not exist."""
    return SealedSilver(
        stream_silver_table(spark, Location(spark, path).require())
    ).read()


def read_batch_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read all batch silver rows. Raises if the table does not exist."""
    return batch_silver(spark, Location(spark, path).require()).read()


def hourly_gold_table(
    spark: SparkSession, path: str, schema: str = schemas.HOURLY_GOLD
) -> Table:
    """Return the table of statistics per city and hour, partitioned by date."""
    return Table(spark, path, schema, ("report_date",), sort_by=("report_hour", "city"))


def live_gold(spark: SparkSession, path: str) -> Table:
    """Return hourly gold partitioned by date and hour, so micro-batches avoid full-day rewrites.

    It can also be read through `hourly_gold_table`, but only the stream may write to it.
    """
    schema = f"{schemas.HOURLY_GOLD}, hour int"
    return Table(spark, path, schema, ("report_date", "hour"), sort_by=("city",))


def daily_gold(spark: SparkSession, path: str) -> Table:
    """Return the unpartitioned table of statistics per city and day."""
    return Table(
        spark, path, schemas.DAILY_GOLD, sort_by=(*schemas.DATE_COLUMNS, "city")
    )
