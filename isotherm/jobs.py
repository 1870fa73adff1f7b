"""Job entry points for schedulers and the CLI, parameterized by input and output locations.

A `topic` is `kafka://host:port[/name]` or a directory; all other locations are Hadoop-compatible
paths. Every job can be retried after a failure, and only `replay` then resends records.
A missing input raises an error, so a mistyped path never empties a table. Streaming jobs block
until their query terminates.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from isotherm import schemas
from isotherm.audits.limits import SigmaClipping
from isotherm.files import Location
from isotherm.functions.clock import utc_literal
from isotherm.models.outlook import Forecaster
from isotherm.operators.cities import with_canonical_city_names
from isotherm.operators.repairs import with_repaired_temperatures
from isotherm.plans import backfills, compaction, raw_files, upkeep
from isotherm.plans import gold as gold_plans
from isotherm.plans import report as report_plans
from isotherm.plans import silver as silver_plans
from isotherm.plans import topic as topic_plans
from isotherm.serving.summaries import daily_from_hourly
from isotherm.sinks import lake
from isotherm.sinks.database import SETTINGS_PREFIX, Database
from isotherm.sinks.landing import LandingZone
from isotherm.sinks.sealing import SealedSilver
from isotherm.sinks.table import Table
from isotherm.sources.inbox import Inbox
from isotherm.sources.topic import open_topic
from isotherm.streaming import alerts, gate, ingest, live, monitoring, outliers
from isotherm.streaming.runtime import Schedule, await_termination
from isotherm.workspace import materialize


def publish(spark: SparkSession, responses: str, topic: str) -> None:
    """Publish the successful responses to the topic."""
    target = open_topic(spark, topic, may_be_new=True)
    topic_plans.publish_responses(_read_responses(spark, responses), target)


def stream_silver(
    spark: SparkSession, topic: str, silver: str, schedule: Schedule, flat: bool = False
) -> None:
    """Stream the topic's accepted records into silver."""
    table = lake.stream_silver_table(spark, silver, by_city=not flat)
    ingest.run_silver_stream(_read_topic_stream(spark, topic), table, schedule)


def stream_gated(
    spark: SparkSession, topic: str, silver: str, quarantine: str, schedule: Schedule
) -> None:
    """Stream the topic through the quality gate, routing whole minutes to silver or quarantine."""
    silver_table = gate.quality_gate_table(spark, silver)
    quarantine_table = gate.quality_gate_table(spark, quarantine)
    gate.MinuteQualityGate(silver_table, quarantine_table, schedule).run(
        _read_topic_stream(spark, topic)
    )


def streaming_path(
    spark: SparkSession,
    responses: str,
    topic: str,
    silver: str,
    gold: str,
    checkpoint: str,
    flat: bool = False,
) -> None:
    """Publish responses, stream new records into silver, and rebuild hourly gold."""
    ingest.run_streaming_pipeline(
        _read_responses(spark, responses),
        open_topic(spark, topic, may_be_new=True),
        lake.stream_silver_table(spark, silver, by_city=not flat),
        lake.hourly_gold_table(spark, gold),
        checkpoint,
    )


def land(spark: SparkSession, responses: str, landing: str) -> None:
    """Write poll responses to the landing zone as indented JSON documents."""
    raw_files.land_responses(
        _read_responses(spark, responses), LandingZone(spark, landing)
    )


def import_files(
    spark: SparkSession,
    files: str,
    landing: str,
    batch_silver: str | None = None,
    flat: bool = False,
) -> None:
    """Import JSON files from an inbox directory into the landing zone and move the originals out.

    If `batch_silver` is given, the quality gate runs immediately, and only files from runs that
    have passed or failed it are moved.
    """
    inbox = Inbox(spark, files)
    landing_zone = LandingZone(spark, landing)
    if batch_silver:
        table = lake.batch_silver(spark, batch_silver, by_city=not flat)
        raw_files.import_inbox(inbox, landing_zone, table, closed_only=True)
    else:
        files_df = inbox.read()
        landing_zone.land(files_df)
        inbox.move_out(files_df, landing_zone.originals)


def gate_runs(
    spark: SparkSession, landing: str, batch_silver: str, flat: bool = False
) -> None:
    """Append valid half-hour runs to silver and archive them; quarantine the others."""
    table = lake.batch_silver(spark, batch_silver, by_city=not flat)
    raw_files.process_runs(LandingZone(spark, landing), table, closed_only=True)


def recover(
    spark: SparkSession, landing: str, batch_silver: str, flat: bool = False
) -> None:
    """Recover valid files from quarantine into silver."""
    table = lake.batch_silver(spark, batch_silver, by_city=not flat)
    raw_files.recover_quarantined(LandingZone(spark, landing), table)


def batch_path(
    spark: SparkSession,
    landing: str,
    batch_silver: str,
    daily_gold: str,
    flat: bool = False,
    incremental: bool = False,
) -> None:
    """Load pending runs into silver through the quality gate, then rebuild daily gold."""
    raw_files.run_batch_path(
        LandingZone(spark, landing),
        lake.batch_silver(spark, batch_silver, by_city=not flat),
        lake.daily_gold(spark, daily_gold),
        closed_only=True,
        incremental=incremental,
    )


def stream_files(
    spark: SparkSession,
    files: str,
    landing: str,
    batch_silver: str,
    schedule: Schedule,
    flat: bool = False,
) -> None:
    """Stream JSON files from a directory into silver, quarantining invalid files individually."""
    table = lake.batch_silver(spark, batch_silver, by_city=not flat)
    ingest.run_file_ingest(files, table, LandingZone(spark, landing), schedule)


def refresh_hourly(
    spark: SparkSession,
    silver: str,
    gold: str,
    batch_silver: str | None = None,
    cities: str | None = None,
    repair: bool = False,
) -> None:
    """Rebuild hourly gold, in the lake and in any configured database.

    If `batch_silver` is given, its history is included. If `cities` is given, alternate spellings
    of a listed city are normalized to its canonical name.
    """
    cleaned_df = _build_cleaner(spark, cities, repair)(
        _read_silver_history(spark, silver, batch_silver)
    )
    gold_plans.refresh_hourly(
        cleaned_df, lake.hourly_gold_table(spark, gold), Database.configured(spark)
    )


def catch_up_hourly(
    spark: SparkSession,
    silver: str,
    gold: str,
    batch_silver: str | None = None,
    cities: str | None = None,
    repair: bool = False,
) -> None:
    """Rebuild only the dates whose rows changed, in hourly gold and any configured database."""
    gold_plans.catch_up_hourly(
        _read_silver_history(spark, silver, batch_silver),
        lake.hourly_gold_table(spark, gold),
        Database.configured(spark),
        whole_folders=True,
        clean=_build_cleaner(spark, cities, repair),
    )


def refresh_daily(
    spark: SparkSession, batch_silver: str, daily_gold: str, incremental: bool = False
) -> None:
    """Rebuild daily gold, unless one of its groups has no average."""
    refresh = gold_plans.catch_up_daily if incremental else gold_plans.refresh_daily
    refresh(
        lake.read_batch_silver(spark, batch_silver), lake.daily_gold(spark, daily_gold)
    )


def export(spark: SparkSession, gold: str) -> None:
    """Replace the serving table in the configured database with hourly gold."""
    database = Database.configured(spark)
    if database is None:
        raise ValueError(f"set {SETTINGS_PREFIX}url to the database to export to")
    gold_plans.export_hourly(
        lake.hourly_gold_table(spark, Location(spark, gold).require()), database
    )


def report(
    spark: SparkSession,
    silver: str,
    gold: str,
    reports: str,
    run_time: datetime | None = None,
    incremental: bool = False,
    batch_silver: str | None = None,
    cities: str | None = None,
    repair: bool = False,
) -> None:
    """Rebuild hourly gold, then publish the city report as a snapshot and as the latest version."""
    report_plans.refresh_and_report(
        _read_silver_history(spark, silver, batch_silver),
        lake.hourly_gold_table(spark, gold),
        report_plans.ReportFolder(spark, reports),
        Database.configured(spark),
        run_time,
        incremental,
        whole_folders=True,
        clean=_build_cleaner(spark, cities, repair),
    )


def dashboard(
    spark: SparkSession,
    output: str,
    gold: str | None = None,
    daily_gold: str | None = None,
) -> None:
    """Write the dashboard's metrics, trend table and listing from either hourly or daily gold."""
    if bool(gold) == bool(daily_gold):
        raise ValueError("name either hourly gold or daily gold")
    if gold:
        daily_df = materialize(
            daily_from_hourly(lake.hourly_gold_table(spark, gold).read())
        )
    else:
        daily_df = lake.daily_gold(spark, daily_gold).read()
    report_plans.publish_dashboard(daily_df, output)


def train_forecast(spark: SparkSession, silver: str, model: str) -> None:
    """Train the temperature and precipitation forecast models on all of silver and save them."""
    Forecaster(spark, model).fit(lake.read_stream_silver(spark, silver))


def forecast(
    spark: SparkSession,
    silver: str,
    model: str,
    output: str,
    run_time: datetime | None = None,
) -> None:
    """Overwrite each city's forecast for the next hours using a saved model and silver's last day."""
    forecaster = Forecaster(spark, Location(spark, model).require())
    now = utc_literal(run_time or datetime.now())
    forecast_df = forecaster.outlook(lake.read_stream_silver(spark, silver), now)
    Table(spark, output, forecast_df.schema.toDDL(), sort_by=("city",)).replace(
        forecast_df
    )


def stream_log(
    spark: SparkSession, topic: str, output: str, schedule: Schedule
) -> None:
    """Write every record to the log table as a human-readable line."""
    table = monitoring.log_table(spark, output)
    await_termination(
        monitoring.start_log(_read_topic_stream(spark, topic), table, schedule)
    )


def stream_health(
    spark: SparkSession, topic: str, output: str, schedule: Schedule
) -> None:
    """Maintain throughput and data quality counters for each topic partition."""
    table = monitoring.health_table(spark, output)
    await_termination(
        monitoring.start_health(_read_topic_stream(spark, topic), table, schedule)
    )


def stream_sessions(
    spark: SparkSession, topic: str, output: str, schedule: Schedule
) -> None:
    """Store partial sessions of continuous delivery per city, however late the records arrive."""
    table = monitoring.partial_session_table(spark, output)
    await_termination(
        monitoring.start_session_stream(
            _read_topic_stream(spark, topic), table, schedule
        )
    )


def stream_dedup(
    spark: SparkSession, topic: str, output: str, schedule: Schedule
) -> None:
    """Deduplicate the stream, appending only the first occurrence of each observation."""
    table = ingest.deduplicated_table(spark, output)
    await_termination(
        ingest.start_dedup_stream(_read_topic_stream(spark, topic), table, schedule)
    )


def stream_gold(spark: SparkSession, topic: str, gold: str, schedule: Schedule) -> None:
    """Update hourly gold directly from the topic stream."""
    table = lake.live_gold(spark, gold)
    await_termination(
        live.start_hourly_gold(_read_topic_stream(spark, topic), table, schedule)
    )


def stream_conditions(
    spark: SparkSession, topic: str, output: str, schedule: Schedule
) -> None:
    """Maintain a table of the latest observation for each city."""
    table = live.conditions_table(spark, output)
    await_termination(
        live.start_conditions(_read_topic_stream(spark, topic), table, schedule)
    )


def stream_countries(
    spark: SparkSession, topic: str, cities: str, output: str, schedule: Schedule
) -> None:
    """Aggregate temperature by country over a one-hour sliding window."""
    cities_df = _read_cities(spark, cities)
    table = live.country_window_table(spark, output)
    await_termination(
        live.start_country_window_stream(
            _read_topic_stream(spark, topic), cities_df, table, schedule
        )
    )


def stream_frost(
    spark: SparkSession, topic: str, output: str, schedule: Schedule, grace: int = 900
) -> None:
    """Append an alert when freezing conditions start or end in a city."""
    monitor = alerts.FrostMonitor(
        alerts.alert_table(spark, output), schedule, grace_seconds=grace
    )
    await_termination(monitor.start(open_topic(spark, topic)))


def stream_outliers(
    spark: SparkSession, topic: str, silver: str, output: str, schedule: Schedule
) -> None:
    """Compute per-city temperature limits from silver and append events that fall outside them."""
    limits = SigmaClipping().limits(lake.read_stream_silver(spark, silver))
    table = outliers.outlier_table(spark, output)
    await_termination(
        outliers.start_outlier_stream(
            _read_topic_stream(spark, topic), limits, table, schedule
        )
    )


def stream_dead_letters(
    spark: SparkSession, topic: str, output: str, schedule: Schedule
) -> None:
    """Write records the silver stream rejects to the dead-letter table, reading each only once."""
    table = topic_plans.dead_letter_table(spark, output)
    await_termination(
        ingest.start_dead_letter_stream(
            _read_topic_stream(spark, topic), table, schedule
        )
    )


def stream_merge(
    spark: SparkSession, topic: str, output: str, schedule: Schedule
) -> None:
    """Upsert events received since the last run into a table with one row per observation."""
    table = silver_plans.merged_table(spark, output)
    await_termination(
        ingest.start_upsert_stream(_read_topic_stream(spark, topic), table, schedule)
    )


def unify(spark: SparkSession, silver: str, batch_silver: str, output: str) -> None:
    """Migrate both silver layouts into one table, deriving the date from observation time."""
    silver_plans.write_unified_silver(
        lake.read_stream_silver(spark, silver),
        lake.read_batch_silver(spark, batch_silver),
        silver_plans.unified_table(spark, output),
    )


def merge(
    spark: SparkSession, topic: str, output: str, silver: str | None = None
) -> None:
    """Upsert topic events and optional silver history into a table with one row per observation."""
    table = silver_plans.merged_table(spark, output)
    if silver:
        silver_plans.upsert_observations(lake.read_stream_silver(spark, silver), table)
    silver_plans.upsert_records(open_topic(spark, topic).read(), table)


def compact(spark: SparkSession, table: str) -> None:
    """Compact small files in every partition of a table except the latest."""
    compaction.compact(Table.discover(spark, table))


def seal(spark: SparkSession, silver: str) -> None:
    """Copy completed days of streaming silver into compacted files, which all jobs then read."""
    _open_silver(spark, silver).seal()


def purge(
    spark: SparkSession, silver: str, quarantine: str, gold: str, flat: bool = False
) -> None:
    """Move invalid rows from streaming silver to quarantine and correct hourly gold."""
    upkeep.purge_bad_rows(
        _open_silver(spark, silver, flat),
        upkeep.purged_table(spark, quarantine),
        lake.hourly_gold_table(spark, Location(spark, gold).require()),
        Database.configured(spark),
    )


def expire(
    spark: SparkSession, silver: str, gold: str, days: int = 14, flat: bool = False
) -> None:
    """Remove observations past retention from streaming silver; hourly gold keeps their aggregates."""
    gold_table = lake.hourly_gold_table(spark, Location(spark, gold).require())
    sealed_silver = _open_silver(spark, silver, flat)
    upkeep.expire_observations(
        sealed_silver, gold_table, days, Database.configured(spark)
    )


def dead_letters(spark: SparkSession, topic: str, output: str) -> None:
    """Write records the silver stream rejects to the dead-letter table, with rejection reasons."""
    table = topic_plans.dead_letter_table(spark, output)
    topic_plans.store_dead_letters(open_topic(spark, topic), table)


def replay(spark: SparkSession, batch_silver: str, topic: str) -> None:
    """Publish batch silver history to the topic as raw events."""
    history_df = lake.read_batch_silver(spark, batch_silver)
    topic_plans.replay_history(history_df, open_topic(spark, topic, may_be_new=True))


def backfill(spark: SparkSession, topic: str, output: str) -> None:
    """Reread the topic to backfill the pressure, wind, rain and snow fields that silver drops."""
    table = backfills.full_observation_table(spark, output)
    backfills.backfill_full_observations(open_topic(spark, topic), table)


def _open_silver(spark: SparkSession, path: str, flat: bool = False) -> SealedSilver:
    return SealedSilver(
        lake.stream_silver_table(spark, Location(spark, path).require(), not flat)
    )


def _read_silver_history(
    spark: SparkSession, silver: str, batch_silver: str | None
) -> DataFrame:
    silver_df = lake.read_stream_silver(spark, silver)
    if not batch_silver:
        return silver_df
    combined_df = silver_plans.union_silver_layouts(
        silver_df, lake.read_batch_silver(spark, batch_silver)
    )
    return combined_df.withColumn("humidity", combined_df["humidity"].try_cast("int"))


def _build_cleaner(
    spark: SparkSession, cities: str | None, repair: bool
) -> gold_plans.CleaningFunction:
    def clean(df: DataFrame) -> DataFrame:
        normalized_df = (
            with_canonical_city_names(df, _read_cities(spark, cities)) if cities else df
        )
        return with_repaired_temperatures(normalized_df) if repair else normalized_df

    return clean


def _read_cities(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.CITIES).parquet(path)


def _read_responses(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(schemas.RESPONSES).parquet(path)


def _read_topic_stream(spark: SparkSession, topic: str) -> DataFrame:
    return open_topic(spark, topic).stream()
