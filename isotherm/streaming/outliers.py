"""Streaming outlier detection using limits derived from each city's history.

The quality gate's range must cover every climate, so it misses local outliers such as a summer
temperature in an arctic winter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isotherm.operators.cities import with_city_details
from isotherm.operators.documents import accepted_events
from isotherm.operators.quality import DEFAULT_RULES
from isotherm.schemas import RECORD_POSITION
from isotherm.sinks.table import Table
from isotherm.streaming.runtime import Schedule
from isotherm.workspace import materialize_to_parquet

_OUTLIER_SCHEMA = (
    f"{RECORD_POSITION}, city string, actual_weather_time timestamp_ntz, temperature double, "
    "low_limit double, high_limit double, passes_gate boolean, sent_date date"
)


def outlier_table(spark: SparkSession, path: str) -> Table:
    """Return the table of events outside their city's limits, partitioned by send date."""
    return Table(spark, path, _OUTLIER_SCHEMA, ("sent_date",))


def start_outlier_stream(
    records: DataFrame,
    limits: DataFrame,
    table: Table,
    schedule: Schedule,
    margin: float = 1.0,
) -> StreamingQuery:
    """Append each event that is more than `margin` degrees outside its city's `limits`.

    `limits` must have `city`, `low_limit` and `high_limit` columns. It is materialized once at
    startup, so picking up newer history requires a restart. Cities without limits are ignored.
    """
    limits_snapshot = materialize_to_parquet(
        limits.select("city", "low_limit", "high_limit")
    )
    events = with_city_details(
        accepted_events(records), limits_snapshot, spread_by="msg_offset"
    )
    temperature = F.col("temperature")
    excess = F.greatest(
        F.col("low_limit") - temperature, temperature - F.col("high_limit")
    )
    # Rounding removes floating-point error but is slow, so the cheap comparison comes first.
    outliers = events.filter((excess > 0) & (F.round(excess, 6) > margin))
    return schedule.append_to(
        outliers.withColumn("passes_gate", ~DEFAULT_RULES.broken()), table
    )
