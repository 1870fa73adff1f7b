"""Jobs that migrate the two silver layouts to one schema and upsert corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.clock import date_of, date_parts
from isotherm.operators.dedup import latest_observations
from isotherm.operators.documents import accepted_events
from isotherm.operators.frames import drop_null_rows, union_by_name
from isotherm.schemas import DATE_COLUMNS, OBSERVATION, OBSERVATION_KEY, STREAM_SILVER
from isotherm.sinks.table import RowMismatchError, Table
from isotherm.workspace import materialize

_MERGED_SCHEMA = (
    f"{OBSERVATION}, ingested_at timestamp_ntz, outcome string, observation_date date"
)


def union_silver_layouts(
    stream_silver: DataFrame, batch_silver: DataFrame
) -> DataFrame:
    """Union both silver tables using the stream's column names, tagging each row with `origin`.

    Batch rows have no ingest time, and each row keeps its stored year, month and day.
    """
    renamed_df = batch_silver.withColumnRenamed(
        "observation_time", "actual_weather_time"
    )
    return union_by_name(
        stream_silver.withColumn("origin", F.lit("stream")),
        renamed_df.withColumn("origin", F.lit("batch")),
    )


def normalize_silver_layouts(
    stream_silver: DataFrame, batch_silver: DataFrame
) -> DataFrame:
    """Union both layouts, cast to the stream's types and derive dates from observation time."""
    return union_silver_layouts(stream_silver, batch_silver).withColumns(
        {
            "humidity": F.col("humidity").try_cast("int"),
            **date_parts("actual_weather_time"),
        }
    )


def unified_table(spark: SparkSession, path: str) -> Table:
    """Return the unified stream and batch silver table, partitioned by observation date."""
    return Table(spark, path, f"origin string, {STREAM_SILVER}", DATE_COLUMNS)


def write_unified_silver(
    stream_silver: DataFrame, batch_silver: DataFrame, target: Table
) -> None:
    """Overwrite `target` with the normalized rows of both layouts and verify the row count."""
    unified_df = normalize_silver_layouts(stream_silver, batch_silver)
    target.replace(unified_df)
    expected_count = unified_df.count()
    written_count = target.read().count()
    if written_count != expected_count:
        raise RowMismatchError(
            f"{target.path} has {written_count} rows, its sources have {expected_count}"
        )


def merged_table(spark: SparkSession, path: str) -> Table:
    """Return the silver table with one row per observation. `outcome` records the merge action."""
    return Table(spark, path, _MERGED_SCHEMA, ("observation_date",))


def load_observations(silver: DataFrame, target: Table) -> None:
    """Initialize a merged table from existing silver history."""
    target.replace(
        _latest_with_observation_date(silver).withColumn("outcome", F.lit("kept"))
    )


def upsert_observations(changes: DataFrame, target: Table) -> None:
    """Insert new observations and update existing ones where `changes` has a later ingest time.

    Only date partitions with actual changes are written, so repeating an upsert is a no-op.
    """
    target.resume()
    latest_df = materialize(_latest_with_observation_date(changes))
    existing_df = target.read_touched(latest_df).select(
        *OBSERVATION_KEY,
        F.col("ingested_at").alias("stored_at"),
        F.lit(True).alias("known"),
    )
    is_newer = F.coalesce(
        F.col("ingested_at") > F.col("stored_at"), F.isnotnull("ingested_at")
    )
    outcome = F.when(F.isnull("known"), "inserted").when(is_newer, "updated")
    joined_df = latest_df.join(existing_df, list(OBSERVATION_KEY), "left").withColumn(
        "outcome", outcome
    )
    target.upsert(materialize(drop_null_rows(joined_df, "outcome")), OBSERVATION_KEY)


def upsert_records(records: DataFrame, target: Table) -> None:
    """Upsert the accepted events from topic records, using send time as ingest time."""
    upsert_observations(
        accepted_events(records).withColumnRenamed("sent_at", "ingested_at"), target
    )


def _latest_with_observation_date(silver: DataFrame) -> DataFrame:
    latest_df = latest_observations(drop_null_rows(silver, *OBSERVATION_KEY))
    return latest_df.withColumn("observation_date", date_of("actual_weather_time"))
