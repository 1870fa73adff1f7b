"""Entry points that run the streaming jobs to completion on a dataset directory.

Each job writes to a new workspace and returns the final contents of its tables.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm import schemas
from isotherm.audits.limits import SigmaClipping
from isotherm.functions.clock import date_of
from isotherm.operators.frames import conform_to_schema, union_by_name
from isotherm.plans.raw_files import with_observation
from isotherm.sinks import lake
from isotherm.sinks.landing import QUARANTINE, LandingZone
from isotherm.sources.dataset import Dataset
from isotherm.sources.topic import DEFAULT_TOPIC, FolderTopic
from isotherm.streaming import alerts, gate, ingest, live, monitoring, outliers
from isotherm.streaming.runtime import Schedule, await_termination
from isotherm.workspace import new_workspace_path

log = logging.getLogger(__name__)


def stream_topic_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream accepted topic records into the typed silver table, partitioned by date and city.

    A record is accepted if it is a JSON object whose code is the integer 200. Nothing else is
    validated, so duplicates, late events and out-of-range values all reach silver. `ingested_at` is
    the processing time and determines the date partition.
    """
    root, schedule = _prepare_run(spark, "silver-stream")
    silver = lake.stream_silver_table(spark, f"{root}/silver")
    await_termination(
        ingest.start_silver(_read_topic_stream(spark, data_dir), silver, schedule)
    )
    return conform_to_schema(silver.read(), schemas.STREAM_SILVER)


def stream_gated_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic through the quality gate, routing each minute to silver or quarantine.

    Returns every accepted event with its `destination`. Minutes are based on send time, so an event
    with a missing field or an out-of-range temperature quarantines the same set of events
    regardless of batch boundaries.
    """
    root, schedule = _prepare_run(spark, "gated-stream")
    silver = gate.quality_gate_table(spark, f"{root}/silver")
    quarantine = gate.quality_gate_table(spark, f"{root}/quarantine")
    gate.MinuteQualityGate(silver, quarantine, schedule).run(
        _read_topic_stream(spark, data_dir)
    )
    return conform_to_schema(
        _union_with_destination(silver.read(), quarantine.read()),
        f"{schemas.RECORD_POSITION}, batch_minute timestamp_ntz, destination string, "
        f"{schemas.OBSERVATION}",
    )


def stream_restart_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver stream three times: on earlier dates, on the last date, and with no new data.

    Every accepted record must be in silver exactly once, written by the first run that could read it.
    """
    root, schedule = _prepare_run(spark, "restarted-stream")
    records = Dataset(spark, data_dir).topic().read()
    (last_date,) = records.agg(date_of(F.max("sent_at"))).first()
    is_earlier = date_of("sent_at") < last_date
    records_by_run = {
        "first": records.filter(is_earlier),
        "second": records.filter(~is_earlier),
        "third": None,
    }

    topic = FolderTopic(spark, f"{root}/{DEFAULT_TOPIC}")
    silver = lake.stream_silver_table(spark, f"{root}/silver", by_city=False)
    for run, new_records in records_by_run.items():
        if new_records is not None:
            topic.mirror(new_records)
        await_termination(
            ingest.start_silver(topic.stream(), silver, schedule, run=run)
        )

    return (
        silver.read()
        .groupBy("partition_id")
        .agg(
            *(
                F.count_if(F.col("run") == run).alias(f"{run}_run_rows")
                for run in records_by_run
            ),
            F.count("*").alias("silver_rows"),
            F.count_distinct("msg_offset").alias("distinct_offsets"),
            F.max("msg_offset").alias("last_offset"),
        )
    )


def responses_to_hourly_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: publish responses, stream them into silver, build hourly gold.

    Each stage reads the previous stage's output and skips completed work. If an observation has
    multiple responses, the most recently fetched one is used.
    """
    root, schedule = _prepare_run(spark, "streaming-path")
    gold = lake.hourly_gold_table(spark, f"{root}/gold")
    ingest.run_streaming_pipeline(
        Dataset(spark, data_dir).api_responses(),
        FolderTopic(spark, f"{root}/{DEFAULT_TOPIC}"),
        lake.stream_silver_table(spark, f"{root}/silver", by_city=False),
        gold,
        schedule.checkpoint,
    )
    return gold.read()


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic stream, keeping the first occurrence of each observation.

    Duplicates are matched on city and observation time, after any delay and across restarts. The
    output is append-only, so corrections are also dropped as duplicates.
    """
    root, schedule = _prepare_run(spark, "first-copies")
    table = ingest.deduplicated_table(spark, f"{root}/observations")
    await_termination(
        ingest.start_dedup_stream(_read_topic_stream(spark, data_dir), table, schedule)
    )
    return table.read().drop(*table.partition_by)


def stream_raw_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each landing file once, quarantining only the invalid files.

    This is less strict than gating entire runs. Returns one row per JSON file with its
    `destination`. Valid documents are archived, and invalid ones are quarantined unchanged.
    """
    root, schedule = _prepare_run(spark, "file-ingest")
    silver = lake.batch_silver(spark, f"{root}/silver", by_city=False)
    zone = LandingZone(spark, f"{root}/landing")
    raw_files = Dataset(spark, data_dir).arriving_files()
    await_termination(ingest.start_file_ingest(raw_files, silver, zone, schedule))
    return conform_to_schema(
        _union_with_destination(
            silver.read(), with_observation(zone.objects(QUARANTINE))
        ),
        f"object_key string, destination string, {schemas.MEASUREMENT}, "
        "observation_time timestamp_ntz",
    )


def stream_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a monitoring log line for every record, using a consumer with its own checkpoint.

    Each line has the city, temperature and time of day, with placeholders for missing values.
    Malformed records are logged too, since operators need to see them.
    """
    root, schedule = _prepare_run(spark, "event-log")
    table = monitoring.log_table(spark, f"{root}/log")
    await_termination(
        monitoring.start_log(_read_topic_stream(spark, data_dir), table, schedule)
    )
    return table.read().drop(*table.partition_by)


def stream_topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain throughput and quality counters per topic partition and five-minute window.

    `accepted` and `rejected` use the same criteria as the silver stream. `null_rows` and
    `anomalies` count the accepted records that would fail the quality gate.
    """
    root, schedule = _prepare_run(spark, "topic-health")
    table = monitoring.health_table(spark, f"{root}/health")
    await_termination(
        monitoring.start_health(_read_topic_stream(spark, data_dir), table, schedule)
    )
    return table.read().drop(*table.partition_by)


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each city's events to reveal feed outages.

    A gap of more than 90 minutes ends a session. Open sessions are included; `ended` is true when
    the topic's latest send time is more than that gap past the session's last event.
    """
    root, schedule = _prepare_run(spark, "feed-sessions")
    partial_sessions = monitoring.partial_session_table(spark, f"{root}/sessions")
    await_termination(
        monitoring.start_session_stream(
            _read_topic_stream(spark, data_dir), partial_sessions, schedule
        )
    )
    return monitoring.merge_sessions(partial_sessions)


def stream_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live table with the latest observation for each city.

    Events are ordered by observation time, so a late event never overwrites a newer observation.
    `events` counts all events considered for the city.
    """
    root, schedule = _prepare_run(spark, "live-conditions")
    table = live.conditions_table(spark, f"{root}/conditions")
    await_termination(
        live.start_conditions(_read_topic_stream(spark, data_dir), table, schedule)
    )
    return table.read().drop(*table.partition_by)


def stream_hourly_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update hourly gold from the topic, recomputing hours for late events and corrections.

    Produces the same statistics as the batch refresh without waiting for the next half-hourly run.
    If an observation has multiple versions, the most recently sent one is used.
    """
    root, schedule = _prepare_run(spark, "live-gold")
    gold = lake.live_gold(spark, f"{root}/gold")
    await_termination(
        live.start_hourly_gold(_read_topic_stream(spark, data_dir), gold, schedule)
    )
    return conform_to_schema(gold.read(), schemas.HOURLY_GOLD)


def stream_sliding_country_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperature per country over one-hour sliding windows.

    Windows slide every 15 minutes, so each valid event falls in four. Cities without a listed
    country are grouped under "unknown". Events more than two hours late are excluded, and their
    count is logged.
    """
    root, schedule = _prepare_run(spark, "country-windows")
    dataset = Dataset(spark, data_dir)
    table = live.country_window_table(spark, f"{root}/windows")
    await_termination(
        live.start_country_window_stream(
            dataset.topic().stream(), dataset.cities(), table, schedule
        )
    )
    log.info("%d events were too late for their windows", live.count_late_events(table))
    return (
        table.read()
        .filter(F.col("events") > 0)
        .drop("late_events", *table.partition_by)
    )


def stream_frost_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert when a city starts freezing, and another when it thaws.

    "frost" fires at 0 °C or below and "thaw" only at 2 °C or above. This hysteresis prevents
    flapping around zero. Only events newer than all previous ones can trigger an alert.
    """
    root, schedule = _prepare_run(spark, "frost-alerts")
    table = alerts.alert_table(spark, f"{root}/alerts")
    await_termination(
        alerts.FrostMonitor(table, schedule).start(Dataset(spark, data_dir).topic())
    )
    return table.read().drop(*table.partition_by)


def stream_city_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag streaming events that fall outside the limits derived from their city's history.

    Uses the limits from `robust_city_limits` with a one-degree margin. `passes_gate` marks the
    events that would pass the static quality rules.
    """
    root, schedule = _prepare_run(spark, "city-outliers")
    dataset = Dataset(spark, data_dir)
    table = outliers.outlier_table(spark, f"{root}/outliers")
    limits = SigmaClipping().limits(dataset.silver_stream())
    await_termination(
        outliers.start_outlier_stream(dataset.topic().stream(), limits, table, schedule)
    )
    return table.read().drop(*table.partition_by)


def _prepare_run(spark: SparkSession, label: str) -> tuple[str, Schedule]:
    root = new_workspace_path(spark, label)
    return root, Schedule(f"{root}/checkpoint", every=None)


def _read_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).topic().stream()


def _union_with_destination(silver: DataFrame, quarantine: DataFrame) -> DataFrame:
    return union_by_name(
        silver.withColumn("destination", F.lit("silver")),
        quarantine.withColumn("destination", F.lit(QUARANTINE)),
    )
