"""Streaming ingestion into silver from the topic (optionally deduplicated) or landing files."""

from __future__ import annotations

from datetime import timedelta
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from isotherm.functions.clock import date_of, date_parts, utc_now
from isotherm.operators.documents import accepted_events
from isotherm.operators.frames import drop_null_rows
from isotherm.operators.quality import DEFAULT_RULES, QualityRules
from isotherm.plans.gold import refresh_hourly
from isotherm.plans.raw_files import is_document_key, with_observation
from isotherm.plans.silver import upsert_records
from isotherm.plans.topic import dead_letter_rows, publish_responses
from isotherm.schemas import (
    MEASURED_VALUES,
    OBSERVATION,
    OBSERVATION_KEY,
    RECORD_KEY,
    RECORD_POSITION,
)
from isotherm.session import applying_defaults
from isotherm.sinks.landing import (
    ARCHIVE,
    OBJECT_KEY,
    QUARANTINE,
    LandingZone,
    with_run,
)
from isotherm.sinks.sealing import SealedSilver
from isotherm.sinks.table import Table
from isotherm.sources.folders import read_raw_file_stream
from isotherm.sources.inbox import Inbox, is_overlooked
from isotherm.sources.topic import Topic
from isotherm.streaming.runtime import (
    LARGE_STATE_CONF,
    Schedule,
    append_batch,
    run_with_periodic_restarts,
)

_SILVER_TURN = timedelta(days=1)
_SWEEP_EVERY = timedelta(minutes=30)
_DEDUPLICATED_SCHEMA = (
    f"{OBSERVATION}, {RECORD_POSITION}, observation_date date, batch_id bigint"
)


def silver_rows(records: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Convert accepted topic records to silver rows. `ingested_at` defaults to processing time."""
    ingested_at = utc_now() if ingested_at is None else ingested_at
    events = accepted_events(records).withColumn("ingested_at", ingested_at)
    return events.withColumns(date_parts("ingested_at"))


def start_silver(
    records: DataFrame,
    silver: Table,
    schedule: Schedule,
    ingested_at: Column | None = None,
    run: str | None = None,
    **sink_options: str,
) -> StreamingQuery:
    """Append every accepted record to silver exactly once, tagged with the `run` label.

    Partitions use processing time regardless of `ingested_at`, so past dates receive no new rows.
    """
    rows = silver_rows(records, ingested_at).withColumns(date_parts(utc_now()))
    return schedule.append_to(
        rows.withColumn("run", F.lit(run)), silver, **sink_options
    )


def run_silver_stream(
    records: DataFrame,
    silver: Table,
    schedule: Schedule,
    ingested_at: Column | None = None,
) -> None:
    """Run `start_silver` to termination, keeping sealed days out of the sink's metadata log."""

    def start_query() -> StreamingQuery:
        options = SealedSilver(silver).sink_options(valid_for=2 * _SILVER_TURN)
        return start_silver(records, silver, schedule, ingested_at, **options)

    run_with_periodic_restarts(start_query, _SILVER_TURN)


def run_streaming_pipeline(
    responses: DataFrame, topic: Topic, silver: Table, gold: Table, checkpoint: str
) -> None:
    """Publish `responses`, stream new topic records into silver, and rebuild hourly gold.

    Every stage skips completed work, so the whole call can be retried after a failure. Backlogged
    records share one processing time, so send time is used as ingest time to ensure that
    corrections take precedence.
    """
    publish_responses(responses, topic)
    schedule = Schedule(checkpoint, every=None)
    run_silver_stream(topic.stream(), silver, schedule, ingested_at=F.col("sent_at"))
    refresh_hourly(SealedSilver(silver).read(), gold)


def start_dead_letter_stream(
    records: DataFrame, table: Table, schedule: Schedule
) -> StreamingQuery:
    """Append each record that `start_silver` drops exactly once, with its rejection reason."""
    return schedule.append_to(dead_letter_rows(records), table)


def start_upsert_stream(
    records: DataFrame, target: Table, schedule: Schedule
) -> StreamingQuery:
    """Idempotently upsert each micro-batch into a table with one row per observation."""
    return schedule.for_each_batch(
        records, lambda batch_df, _: upsert_records(batch_df, target), cache=False
    )


def deduplicated_table(spark: SparkSession, path: str) -> Table:
    """Return the table of unique observations, partitioned by observation date and batch ID."""
    return Table(spark, path, _DEDUPLICATED_SCHEMA, ("observation_date", "batch_id"))


def start_dedup_stream(
    records: DataFrame, table: Table, schedule: Schedule
) -> StreamingQuery:
    """Append the first occurrence of each observation and drop all later duplicates.

    There is no watermark, so the state holds an entry for every observation. Uses an aggregation
    because `dropDuplicates` would shuffle all duplicates of a hot key to a single task.
    """
    events = drop_null_rows(accepted_events(records), *OBSERVATION_KEY).withColumn(
        "seen_at", utc_now()
    )
    first_occurrences = events.groupBy(*OBSERVATION_KEY).agg(
        F.min(F.struct("seen_at", *RECORD_KEY, *MEASURED_VALUES)).alias("first"),
        F.max("seen_at").alias("last_seen_at"),
    )
    # Rows in a micro-batch share a processing time, so equal timestamps mean the key is new.
    new_observations = first_occurrences.filter(
        F.col("first.seen_at") == F.col("last_seen_at")
    ).select(
        *OBSERVATION_KEY,
        "first.*",
        date_of("actual_weather_time").alias("observation_date"),
    )
    with applying_defaults(records.sparkSession, LARGE_STATE_CONF):
        return schedule.for_each_batch(
            new_observations,
            lambda batch_df, batch_id: append_batch(batch_df, batch_id, table),
            "update",
            cache=False,
        )


def start_file_ingest(
    raw_files: DataFrame,
    silver: Table,
    zone: LandingZone,
    schedule: Schedule,
    rules: QualityRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Route valid documents to silver and the archive, and invalid ones to quarantine."""
    return schedule.for_each_batch(
        _parse_documents(raw_files),
        lambda batch_df, _: _route_documents(batch_df, silver, zone, rules),
    )


def run_file_ingest(
    source_dir: str,
    silver: Table,
    zone: LandingZone,
    schedule: Schedule,
    rules: QualityRules = DEFAULT_RULES,
) -> None:
    """Ingest all files under `source_dir` as `start_file_ingest` does, until the query terminates.

    Spark's file source skips empty files and files it treats as hidden. These are ingested
    separately before the query starts and then every 30 minutes, between micro-batches.
    """
    skipped_files = Inbox(zone.spark, source_dir, takes=is_overlooked)
    write_lock = Lock()

    def route_with_lock(documents: DataFrame) -> None:
        with write_lock:
            _route_documents(documents, silver, zone, rules)

    def ingest_skipped_files() -> None:
        documents = _parse_documents(skipped_files.read())
        if not documents.isEmpty():
            route_with_lock(documents)

    ingest_skipped_files()
    document_stream = _parse_documents(read_raw_file_stream(zone.spark, source_dir))
    query = schedule.for_each_batch(
        document_stream, lambda batch_df, _: route_with_lock(batch_df)
    )
    try:
        while not query.awaitTermination(_SWEEP_EVERY.total_seconds()):
            ingest_skipped_files()
    finally:
        query.stop()


def _parse_documents(raw_files: DataFrame) -> DataFrame:
    return with_observation(with_run(raw_files.filter(is_document_key())))


def _route_documents(
    documents: DataFrame, silver: Table, zone: LandingZone, rules: QualityRules
) -> None:
    valid_documents = documents.filter(~rules.broken())
    silver.append_missing(valid_documents, OBJECT_KEY, growing="run")
    zone.area(ARCHIVE).append_missing(valid_documents, OBJECT_KEY)
    zone.area(QUARANTINE).append_missing(documents.filter(rules.broken()), OBJECT_KEY)
