"""Readers for directories written by other programs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.files import Location
from isotherm.functions.clock import date_from_parts, date_of, from_instant
from isotherm.operators.frames import empty_frame
from isotherm.schemas import DATE_PARTS, HOURLY_GOLD

_COMBINED_GOLD_SCHEMA = (
    f"{HOURLY_GOLD}, {DATE_PARTS}, avg_humidity double, measurements_count bigint"
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Stream rows from a single Parquet file, or from files as they arrive under a directory."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **options
    )
    # The file source requires a plain path to be a directory, but a glob can also match a file.
    parent, slash, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{slash}{{{name}}}")


def read_gold_folder(spark: SparkSession, path: str) -> DataFrame:
    """Read all hourly and daily gold `.parquet` files under `path`, matching columns by name.

    Adds `grain` ("hour" or "day") and `full_date`. Columns missing from a file's schema are null.
    A missing or empty directory yields an empty DataFrame.
    """
    if Location(spark, path).exists():
        reader = spark.read.schema(_COMBINED_GOLD_SCHEMA)
        gold_df = reader.parquet(
            path, recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
    else:
        gold_df = empty_frame(spark, _COMBINED_GOLD_SCHEMA)
    is_hourly = F.isnotnull("total_measurements")
    # Recursive lookup disables partition discovery, so rebuild hourly gold's date partition column.
    return gold_df.withColumn("report_date", date_of("report_hour")).select(
        F.when(is_hourly, "hour").otherwise("day").alias("grain"),
        F.when(is_hourly, F.col("report_date"))
        .otherwise(date_from_parts())
        .alias("full_date"),
        "*",
    )


def read_raw_file_stream(spark: SparkSession, path: str) -> DataFrame:
    """Stream the files under `path` as raw objects, keyed by "raw/" + their relative path.

    Spark skips empty and hidden files here; use an `Inbox` to include them.
    """
    files_df = spark.readStream.load(
        path, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    return _to_raw_objects(files_df, Location(spark, path))


def _to_raw_objects(files_df: DataFrame, root: Location) -> DataFrame:
    relative_path = F.substr("path", F.lit(len(root.qualified()) + 2))
    return files_df.select(
        F.concat(F.lit("raw/"), relative_path).alias("object_key"),
        from_instant("modificationTime").alias("landed_at"),
        F.col("content").cast("string").alias("body"),
    )
