"""All-or-nothing data quality gate for the topic stream.

Events pass or fail per one-minute window of send time rather than per micro-batch, so the result
does not depend on batch boundaries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isotherm.functions.clock import period_number, period_start, add_seconds
from isotherm.operators.frames import conform_to_schema
from isotherm.operators.quality import DEFAULT_RULES, QualityRules
from isotherm.schemas import DATE_COLUMNS, RECORD_KEY, RECORD_POSITION, STREAM_SILVER
from isotherm.sinks.table import Table
from isotherm.streaming.ingest import silver_rows
from isotherm.streaming.runtime import BatchStateTable, Schedule, await_termination
from isotherm.workspace import materialize

# `minute` is `batch_minute` in minutes since the epoch, and is used for file skipping.
_EVENT_SCHEMA = f"{RECORD_POSITION}, batch_minute timestamp_ntz, minute bigint, {STREAM_SILVER}, hour int"
# Maximum number of minutes to broadcast (nearly two years).
_MAX_BROADCAST_MINUTES = 1_000_000


def quality_gate_table(spark: SparkSession, path: str) -> Table:
    """Return the gate's silver or quarantine table. Send time is used as ingest time."""
    return Table(spark, path, _EVENT_SCHEMA, (*DATE_COLUMNS, "hour"))


@dataclass(frozen=True)
class MinuteQualityGate:
    """Routes each minute's events as a group to either `silver` or `quarantine`.

    A minute is buffered until the latest send time is `grace_seconds` past its end. Late events are
    routed with their minute; an invalid one moves a previously passed minute to quarantine.
    """

    silver: Table
    quarantine: Table
    schedule: Schedule
    rules: QualityRules = DEFAULT_RULES
    grace_seconds: int = 60

    def start(self, records: DataFrame) -> StreamingQuery:
        """Start the gate's streaming query. Open minutes remain buffered when it stops."""
        events = silver_rows(records, ingested_at=F.col("sent_at")).withColumns(
            {
                "batch_minute": period_start("sent_at", "1 minute"),
                "minute": period_number("sent_at", 60),
                "hour": F.hour("sent_at"),
            }
        )
        return self.schedule.for_each_batch(
            conform_to_schema(events, _EVENT_SCHEMA), self.take_batch
        )

    def run(self, records: DataFrame) -> None:
        """Run the query until it terminates, then validate and flush the buffered minutes."""
        await_termination(self.start(records))
        self._release(self._held.latest())

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Flush closed minutes and buffer the open ones for the next micro-batch."""
        events = batch_df.unionByName(self._held.before(batch_id))
        watermark = add_seconds(F.max("ingested_at"), -self.grace_seconds)
        (first_open_minute,) = events.agg(period_number(watermark, 60)).first()
        is_closed = F.col("minute") < first_open_minute
        self._release(events.filter(is_closed))
        self._held.save(events.filter(~is_closed), batch_id)

    @property
    def _held(self) -> BatchStateTable:
        return BatchStateTable(
            self.silver.spark, f"{self.schedule.checkpoint}/held", _EVENT_SCHEMA
        )

    def _release(self, events: DataFrame) -> None:
        """Validate `events` per minute and write them idempotently to silver or quarantine."""
        self.silver.resume()
        min_minute_by_hour = self.silver.least_by_partition(events, "minute")
        if not min_minute_by_hour:
            return
        existing_silver = self.silver.read_from("minute", min_minute_by_hour)
        existing_quarantine = self.quarantine.read_from("minute", min_minute_by_hour)

        failed_events = events.filter(self.rules.broken()).unionByName(
            existing_quarantine
        )
        failed_minutes = materialize(failed_events.select("minute").distinct())
        if 60 * len(min_minute_by_hour) <= _MAX_BROADCAST_MINUTES:
            failed_minutes = F.broadcast(failed_minutes)

        rejected = events.join(failed_minutes, "minute", "left_semi")
        self.quarantine.append(
            rejected.join(existing_quarantine, list(RECORD_KEY), "left_anti")
        )
        accepted = events.join(failed_minutes, "minute", "left_anti")
        self.silver.append(
            accepted.join(existing_silver, list(RECORD_KEY), "left_anti")
        )
        self._recall(existing_silver.join(failed_minutes, "minute", "left_semi"))

    def _recall(self, silver_rows: DataFrame) -> None:
        """Move rows from silver to quarantine after a late event invalidates their minute."""
        if not silver_rows.isEmpty():
            rows_to_move = materialize(silver_rows)
            self.quarantine.append_missing(rows_to_move, RECORD_KEY)
            self.silver.remove(rows_to_move, RECORD_KEY)
