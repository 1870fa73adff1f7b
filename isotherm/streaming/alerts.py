"""Frost and thaw alerts, with hysteresis between the two thresholds to prevent flapping.

Logically this is a state machine per city, but it is not run sequentially: a backlog can hold more
events for one city than a single task could sort. Both steps only need a running maximum, which is
computed in parallel across the time buckets of a batch.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isotherm.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    date_of,
    period_number,
    add_seconds,
)
from isotherm.operators.documents import accepted_events
from isotherm.operators.frames import conform_to_schema, drop_null_rows, union_by_name
from isotherm.operators.quality import DEFAULT_RULES
from isotherm.operators.sequences import with_preceding_max
from isotherm.schemas import OBSERVATION_KEY, RECORD_POSITION, SEND_ORDER
from isotherm.sinks.table import Table
from isotherm.sources.topic import Topic
from isotherm.streaming.runtime import BatchStateTable, Schedule
from isotherm.workspace import materialize

FROST, THAW = "frost", "thaw"

_EVENT_TIME_COLUMN = "actual_weather_time"
_ALERT_BASE_SCHEMA = f"city string, {_EVENT_TIME_COLUMN} timestamp_ntz, alert string"
_STATE_SCHEMA = f"{_ALERT_BASE_SCHEMA}, last_sent timestamp_ntz"
_ALERT_SCHEMA = (
    f"{_ALERT_BASE_SCHEMA}, sent_at timestamp_ntz, temperature double, sent_date date"
)
_EVENT_SCHEMA = (
    f"city string, {_EVENT_TIME_COLUMN} timestamp_ntz, temperature double, sent_at timestamp_ntz, "
    f"{RECORD_POSITION}"
)
_PARTITION_PROGRESS_SCHEMA = (
    "partition_id bigint, records bigint, sent_at timestamp_ntz, active boolean"
)


class EventTooLate(RuntimeError):
    """An event arrived after later ones for its city were processed, so alerts may be wrong."""


def alert_table(spark: SparkSession, path: str) -> Table:
    """Return the table of frost and thaw alerts, partitioned by send date."""
    return Table(spark, path, _ALERT_SCHEMA, ("sent_date",))


@dataclass(frozen=True)
class FrostMonitor:
    """Appends to `alerts` when a city drops to `freezes_at` or recovers to `thaws_at` (Celsius).

    Alerts cannot be retracted, so each event is buffered until every active or lagging topic
    partition is `grace_seconds` past it. An event that still arrives too late fails the stream
    instead of being dropped. A one-off run flushes the buffer once it has read the whole backlog.
    """

    alerts: Table
    schedule: Schedule
    freezes_at: float = 0.0
    thaws_at: float = 2.0
    grace_seconds: int = 900

    def start(self, topic: Topic) -> StreamingQuery:
        """Start monitoring events with a city, an in-range temperature and a valid event time."""
        process_batch = partial(self._take_batch, topic.backlog())
        return self.schedule.for_each_batch(topic.stream(), process_batch)

    def _carried(self, name: str, schema: str) -> BatchStateTable:
        return BatchStateTable(
            self.alerts.spark, f"{self.schedule.checkpoint}/{name}", schema
        )

    def _take_batch(
        self, backlog: dict[int, int] | None, batch_df: DataFrame, batch_id: int
    ) -> None:
        event_buffer = self._carried("held", _EVENT_SCHEMA)
        is_valid = DEFAULT_RULES.in_range() & (
            F.col(_EVENT_TIME_COLUMN) <= F.col("sent_at")
        )
        valid_df = conform_to_schema(
            drop_null_rows(accepted_events(batch_df), "city").filter(is_valid),
            _EVENT_SCHEMA,
        )
        events_df = materialize(valid_df.union(event_buffer.before(batch_id)))
        is_due = self._is_due(backlog, batch_df, batch_id)
        self._judge(events_df.filter(is_due), batch_id)
        event_buffer.save(events_df.filter(~is_due), batch_id)

    def _is_due(
        self, backlog: dict[int, int] | None, batch_df: DataFrame, batch_id: int
    ) -> Column:
        """Save per-partition progress and return a predicate for events behind the watermark."""
        state = self._carried("partitions", _PARTITION_PROGRESS_SCHEMA)
        new_df = batch_df.selectExpr(
            "partition_id", "1 AS records", "sent_at", "true AS active"
        )
        previous_df = state.before(batch_id).withColumn("active", F.lit(False))
        aggregates = F.sum("records"), F.max("sent_at"), F.max("active")
        merged_df = previous_df.union(new_df).groupBy("partition_id").agg(*aggregates)
        state.save(merged_df.toDF(*previous_df.columns), batch_id)

        progress = {
            row.partition_id: row for row in state.before(batch_id + 1).collect()
        }
        if any(partition not in progress for partition in backlog or ()):
            return F.lit(False)
        lagging = [
            progress[p]
            for p, size in (backlog or {}).items()
            if progress[p].records < size
        ]
        if backlog is not None and not lagging and self.schedule.every is None:
            return F.lit(True)
        send_times = [
            row.sent_at for row in progress.values() if row.active or row in lagging
        ]
        if not send_times:
            return F.lit(False)
        min_send_time = F.lit(min(send_times).isoformat()).cast("timestamp_ntz")
        return F.col("sent_at") < add_seconds(min_send_time, -self.grace_seconds)

    def _judge(self, events_df: DataFrame, batch_id: int) -> None:
        """Append alerts for the events, then save each city's latest timestamps and alert state."""
        state = self._carried("cities", _STATE_SCHEMA)
        earliest_df = events_df.groupBy("city").agg(F.min("sent_at").alias("sent_at"))
        late_df = earliest_df.join(state.before(batch_id), "city").filter(
            "sent_at < last_sent"
        )
        if late := late_df.first():
            raise EventTooLate(
                f"{late.city}: an event sent at {late.sent_at} came after one of {late.last_sent}; "
                "start afresh with a longer grace"
            )
        temperature = F.col("temperature")
        alert_type = F.when(temperature <= self.freezes_at, FROST).when(
            temperature >= self.thaws_at, THAW
        )
        deduplicated_df = (
            events_df.groupBy(*OBSERVATION_KEY)
            .agg(F.min(F.struct(*SEND_ORDER, "temperature")).alias("first"))
            .select(*OBSERVATION_KEY, "first.*")
            .withColumn("alert", alert_type)
        )
        # Include the saved state as an event with a null send time, so that it sorts first.
        in_order_df = materialize(
            _drop_out_of_order_events(
                union_by_name(deduplicated_df, state.before(batch_id))
            )
        )

        transitions_df = drop_null_rows(
            _filter_state_transitions(drop_null_rows(in_order_df, "alert")), "sent_at"
        )
        alerts_df = materialize(
            transitions_df.withColumn("sent_date", date_of("sent_at"))
        )
        self.alerts.append_missing(alerts_df, OBSERVATION_KEY)
        city_state_df = in_order_df.groupBy("city").agg(
            F.max(_EVENT_TIME_COLUMN).alias(_EVENT_TIME_COLUMN),
            F.max_by(
                "alert", F.when(F.isnotnull("alert"), F.col(_EVENT_TIME_COLUMN))
            ).alias("alert"),
            F.max(F.coalesce("sent_at", "last_sent")).alias("last_sent"),
        )
        state.save(city_state_df, batch_id)


def _drop_out_of_order_events(events_df: DataFrame) -> DataFrame:
    """Keep events with a later event time than all previously sent events for the same city."""
    hour_sent = period_number("sent_at", SECONDS_PER_HOUR)
    with_max_df = with_preceding_max(
        events_df, ["city"], hour_sent, SEND_ORDER, F.col(_EVENT_TIME_COLUMN), "newest"
    )
    return with_max_df.filter(
        F.isnull("newest") | (F.col(_EVENT_TIME_COLUMN) > F.col("newest"))
    ).drop("newest")


def _filter_state_transitions(candidates_df: DataFrame) -> DataFrame:
    """Keep events whose alert differs from the city's previous one. The initial state is thaw."""
    day = period_number(_EVENT_TIME_COLUMN, SECONDS_PER_DAY)
    with_previous_df = with_preceding_max(
        candidates_df,
        ["city"],
        day,
        [_EVENT_TIME_COLUMN],
        F.struct(_EVENT_TIME_COLUMN, "alert"),
        "previous",
    )
    return with_previous_df.filter(
        F.col("alert") != F.coalesce("previous.alert", F.lit(THAW))
    )
