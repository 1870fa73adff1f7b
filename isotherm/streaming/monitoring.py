"""Topic monitoring consumers: a human-readable log, health counters and feed sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isotherm.functions.clock import (
    date_of,
    period_start,
    add_seconds,
    format_time_of_day,
)
from isotherm.operators.documents import (
    accepted_events,
    is_accepted,
    observation_columns,
    value_length,
    with_parsed_document,
)
from isotherm.operators.frames import drop_null_rows
from isotherm.operators.quality import DEFAULT_RULES, QualityRules
from isotherm.schemas import RECORD_KEY, RECORD_POSITION
from isotherm.session import applying_defaults
from isotherm.sinks.table import Table
from isotherm.streaming.runtime import LARGE_STATE_CONF, Schedule

# Log placeholders for a missing city ("unknown city"), temperature and time ("no time").
UNKNOWN_CITY = "Невідоме місто"
UNKNOWN_TEMPERATURE = "??"
UNKNOWN_TIME = "часу немає"

SESSION_GAP_MINUTES = 90

_LOG_SCHEMA = (
    f"{RECORD_POSITION}, city string, temperature double, time_text string, line string, "
    "sent_date date"
)
_HEALTH_SCHEMA = (
    "partition_id bigint, window_start timestamp_ntz, records bigint, value_bytes bigint, "
    "last_offset bigint, accepted bigint, rejected bigint, null_rows bigint, anomalies bigint, "
    "sent_date date"
)
_SESSION_SCHEMA = (
    "city string, first_sent timestamp_ntz, last_sent timestamp_ntz, events bigint"
)


def log_table(spark: SparkSession, path: str) -> Table:
    """Return the table with one log line per record, partitioned by send date."""
    return Table(spark, path, _LOG_SCHEMA, ("sent_date",))


def format_log_lines(records: DataFrame) -> DataFrame:
    """Format every record, including malformed ones, as a human-readable log line."""
    epoch_seconds = F.nullifzero("document.dt")
    log_fields = with_parsed_document(records, "value").select(
        *RECORD_KEY,
        F.coalesce("document.name", F.lit(UNKNOWN_CITY)).alias("city"),
        F.col("document.main.temp").alias("temperature"),
        F.coalesce(format_time_of_day(epoch_seconds), F.lit(UNKNOWN_TIME)).alias(
            "time_text"
        ),
        date_of("sent_at").alias("sent_date"),
    )
    temperature_text = F.coalesce(
        F.col("temperature").cast("string"), F.lit(UNKNOWN_TEMPERATURE)
    )
    line = F.concat_ws(
        " | ", "city", F.concat(temperature_text, F.lit("°C")), "time_text"
    )
    return log_fields.withColumn("line", line)


def start_log(records: DataFrame, table: Table, schedule: Schedule) -> StreamingQuery:
    """Append the output of `format_log_lines` to `table` exactly once."""
    return schedule.append_to(format_log_lines(records), table)


def health_table(spark: SparkSession, path: str) -> Table:
    """Return the table for `compute_health_counters` output, partitioned by send date."""
    return Table(spark, path, _HEALTH_SCHEMA, ("sent_date",))


def compute_health_counters(
    records: DataFrame,
    window_duration: str = "5 minutes",
    rules: QualityRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute throughput and quality counters per topic partition and tumbling send-time window."""
    return (
        with_parsed_document(records, "value")
        .withColumns(
            {
                **observation_columns(),
                "window_start": period_start("sent_at", window_duration),
            }
        )
        .groupBy("partition_id", "window_start")
        .agg(
            F.count("*").alias("records"),
            F.sum(value_length()).alias("value_bytes"),
            F.max("msg_offset").alias("last_offset"),
            F.count_if(is_accepted()).alias("accepted"),
            F.count_if(~is_accepted()).alias("rejected"),
            *rules.violation_counts(is_accepted()),
        )
        .withColumn("sent_date", date_of("window_start"))
    )


def start_health(
    records: DataFrame, table: Table, schedule: Schedule
) -> StreamingQuery:
    """Upsert the output of `compute_health_counters` into `table`.

    No watermark is needed, as the state grows by only 288 rows per topic partition per day.
    """
    return schedule.upsert_into(
        compute_health_counters(records), table, ("partition_id", "window_start")
    )


def partial_session_table(spark: SparkSession, path: str) -> Table:
    """Return the partial session table read by `merge_sessions`, partitioned by window date."""
    return Table(
        spark,
        path,
        f"{_SESSION_SCHEMA}, period timestamp_ntz, sent_date date",
        ("sent_date",),
    )


def start_session_stream(
    records: DataFrame,
    partial_sessions: Table,
    schedule: Schedule,
    gap_minutes: int = SESSION_GAP_MINUTES,
) -> StreamingQuery:
    """Track each city's first and last send time per tumbling window of `gap_minutes`.

    A window cannot contain a longer gap, so all its events belong to one session. Records can
    therefore arrive out of order or arbitrarily late, and can even merge two existing sessions.
    """
    events = drop_null_rows(accepted_events(records), "city")
    summaries = (
        events.withColumn("period", period_start("sent_at", f"{gap_minutes} minutes"))
        .groupBy("city", "period")
        .agg(
            F.min("sent_at").alias("first_sent"),
            F.max("sent_at").alias("last_sent"),
            F.count("*").alias("events"),
        )
        .withColumn("sent_date", date_of("period"))
    )
    with applying_defaults(records.sparkSession, LARGE_STATE_CONF):
        return schedule.upsert_into(summaries, partial_sessions, ("city", "period"))


def merge_sessions(
    partial_sessions: Table, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Merge partial sessions into full sessions per city, and flag those that have `ended`."""
    city_window = Window.partitionBy("city").orderBy("period")
    session_expiry = add_seconds(F.lag("last_sent").over(city_window), 60 * gap_minutes)
    sessions = (
        partial_sessions.read()
        .withColumn("after_pause", F.col("first_sent") > session_expiry)
        .withColumn("session", F.count_if("after_pause").over(city_window))
        .groupBy("city", "session")
        .agg(
            F.min("first_sent").alias("first_sent"),
            F.max("last_sent").alias("last_sent"),
            F.sum("events").alias("events"),
        )
        .drop("session")
    )
    max_sent_at = partial_sessions.read().agg(F.max("last_sent")).scalar()
    return sessions.withColumn(
        "ended", max_sent_at > add_seconds("last_sent", 60 * gap_minutes)
    )
