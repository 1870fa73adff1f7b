"""Batch job entry points that run on a dataset directory.

Each job writes to a new workspace and returns its result.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm import schemas
from isotherm.functions.clock import date_of
from isotherm.operators.cities import with_canonical_city_names
from isotherm.operators.dedup import latest_with_duplicate_stats
from isotherm.operators.documents import bronze_events, with_parsed_document
from isotherm.operators.frames import conform_to_schema, is_one_of, union_by_name
from isotherm.operators.gold import sort_daily_gold, daily_stats, sort_hourly_gold
from isotherm.operators.repairs import (
    compute_temperature_repairs,
    with_repaired_temperatures,
)
from isotherm.plans import backfills, gold, raw_files, report, silver, topic, upkeep
from isotherm.session import applying_defaults
from isotherm.sinks import lake
from isotherm.sinks.database import Database, configured_or_in_process
from isotherm.sinks.landing import ARCHIVE, QUARANTINE, RAW, LandingZone
from isotherm.sinks.sealing import SealedSilver
from isotherm.sinks.table import Table
from isotherm.sources.dataset import Dataset
from isotherm.sources.topic import DEFAULT_TOPIC, FolderTopic
from isotherm.workspace import new_workspace_path, materialize_to_parquet

_FILE_ROW_SCHEMA = f"{schemas.MEASUREMENT}, observation_time timestamp_ntz"


def gold_hourly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate silver and rebuild hourly gold, in the lake and in any configured database.

    Cities are polled more often than the service updates, so only the last ingested version of each
    observation is kept. Returns one row per city and clock hour, newest and warmest first, with the
    mean to two decimals, min, max, count and the hour's last sky condition. Rows with a null city
    or time form their own groups, and only NaN and infinite temperatures are ignored.
    """
    table = lake.hourly_gold_table(spark, new_workspace_path(spark, "hourly-gold"))
    gold.refresh_hourly(
        Dataset(spark, data_dir).silver_stream(), table, Database.configured(spark)
    )
    return sort_hourly_gold(table.read())


def gold_hourly_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly gold from both silver layouts, preferring the streaming version of duplicates.

    Batch history goes back further than streaming history, but its timestamp column has a different
    name, so the standard hourly refresh misses it. `max_humidity` is a bigint here, to match the
    humidity type in batch silver.
    """
    dataset = Dataset(spark, data_dir)
    table = lake.hourly_gold_table(
        spark, new_workspace_path(spark, "hourly-gold"), schemas.WIDE_HOURLY_GOLD
    )
    gold.refresh_hourly(
        silver.union_silver_layouts(dataset.silver_stream(), dataset.silver_legacy()),
        table,
    )
    return table.read()


def gold_hourly_listed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly gold with city names normalized to their spelling in the poll list.

    A name is replaced only if it matches exactly one listed name, ignoring case, surrounding spaces
    and Unicode form. Normalization runs before deduplication, so an observation received under two
    spellings counts once.
    """
    dataset = Dataset(spark, data_dir)
    table = lake.hourly_gold_table(spark, new_workspace_path(spark, "hourly-gold"))
    gold.refresh_hourly(
        with_canonical_city_names(dataset.silver_stream(), dataset.cities()), table
    )
    return table.read()


def gold_hourly_repaired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly gold with Kelvin readings converted and other out-of-range ones set to null.

    `silver_temperature_repairs` lists the changes. A row whose temperature is set to null still
    counts as a measurement, and keeps its humidity and sky condition.
    """
    table = lake.hourly_gold_table(spark, new_workspace_path(spark, "hourly-gold"))
    gold.refresh_hourly(
        with_repaired_temperatures(Dataset(spark, data_dir).silver_stream()), table
    )
    return table.read()


def gold_hourly_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build hourly gold without the last ingest date, then apply that date's rows incrementally.

    Late-arriving rows can belong to any date, so each affected date is recomputed from all its
    rows, while other partitions are left untouched. The result matches a full refresh; `refreshed`
    flags the rebuilt rows.
    """
    dataset = Dataset(spark, data_dir)
    table = lake.hourly_gold_table(spark, new_workspace_path(spark, "hourly-gold"))
    silver_rows = dataset.silver_stream()
    gold.catch_up_hourly(
        silver_rows.filter(date_of("ingested_at") < dataset.last_ingest_date()), table
    )
    rebuilt_dates = gold.catch_up_hourly(silver_rows, table)
    return table.read().withColumn("refreshed", is_one_of("report_date", rebuilt_dates))


def gold_database_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the serving table with hourly gold, and summarize the exported rows by date.

    The table is read back so that the metrics reveal lost rows, nulls or truncated strings. Without
    `spark.isotherm.jdbc.url`, a local session exports to an in-memory database instead.
    """
    table = lake.hourly_gold_table(spark, new_workspace_path(spark, "hourly-gold"))
    with configured_or_in_process(spark) as database:
        gold.refresh_hourly(Dataset(spark, data_dir).silver_stream(), table)
        exported = materialize_to_parquet(gold.export_hourly(table, database))
    return exported.groupBy("report_date").agg(
        F.count("*").alias("gold_rows"),
        F.count_distinct("city").alias("cities"),
        F.sum("total_measurements").alias("total_measurements"),
        F.min("min_temp").alias("min_temp"),
        F.max("max_temp").alias("max_temp"),
        F.max(F.length("current_sky")).alias("longest_sky"),
    )


def gold_daily_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild daily gold from batch silver, and report whether it was published.

    Returns one row per city and partition date, ordered by date; the input is not deduplicated. Any
    group with a null mean temperature blocks the whole table. `published` is then false, and the
    rows are still returned for debugging.
    """
    table = lake.daily_gold(spark, new_workspace_path(spark, "daily-gold"))
    result = gold.refresh_daily(Dataset(spark, data_dir).silver_legacy(), table)
    return sort_daily_gold(result.rows.withColumn("published", F.lit(result.published)))


def gold_daily_gate_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups that fail the daily gold quality gate when streaming silver is included.

    Publishes daily gold from batch silver alone, then refreshes it with the unvalidated streaming
    rows added. Returns the city and date groups with no usable temperature; `published_rows` shows
    that the rejected run left the table unchanged. An empty result means the run was published.
    """
    dataset = Dataset(spark, data_dir)
    table = lake.daily_gold(spark, new_workspace_path(spark, "daily-gold"))
    table.replace(daily_stats(dataset.silver_legacy()))
    history = silver.union_silver_layouts(
        dataset.silver_stream(), dataset.silver_legacy()
    )
    result = gold.refresh_daily(history, table)
    published_rows = F.lit(table.read().count()).cast("bigint").alias("published_rows")
    return gold.find_blocking_groups(result.rows).select(
        "city", *schemas.DATE_COLUMNS, "measurements_count", published_rows
    )


def gold_daily_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build daily gold, validate and load the landed files, then recompute only the affected dates.

    The result matches a full rebuild but aggregates only a few days of data. `refreshed` flags the
    recomputed rows; the others are carried over.
    """
    silver_table = lake.batch_silver(
        spark, new_workspace_path(spark, "batch-silver"), by_city=False
    )
    silver_table.replace(Dataset(spark, data_dir).silver_legacy())
    gold_table = lake.daily_gold(spark, new_workspace_path(spark, "daily-gold"))
    gold_table.replace(daily_stats(silver_table.read()))
    zone = _prepare_landing_zone(spark, data_dir)
    return raw_files.run_batch_path(
        zone, silver_table, gold_table, incremental=True
    ).rows


def scheduled_city_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh hourly gold, publish the average temperature by city, and return that report.

    This is the half-hourly job. Each city's hourly means are weighted by measurement count. The
    report is written twice: as a snapshot under `report_stamp`, the run's UTC time, and as the
    latest report. Nothing is published if gold is empty.
    """
    root = new_workspace_path(spark, "city-report")
    reports = report.ReportFolder(spark, f"{root}/reports")
    report.refresh_and_report(
        Dataset(spark, data_dir).silver_stream(),
        lake.hourly_gold_table(spark, f"{root}/gold"),
        reports,
        Database.configured(spark),
    )
    return reports.latest.read()


def scheduled_report_all_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the half-hourly job twice over both silver layouts, and return both snapshots.

    The first run reads the rows stored before the last ingest date. The second reads all rows and
    rebuilds only the dates that changed. An observation present in both layouts counts once.
    """
    dataset = Dataset(spark, data_dir)
    root = new_workspace_path(spark, "city-report")
    table = lake.hourly_gold_table(spark, f"{root}/gold", schemas.WIDE_HOURLY_GOLD)
    reports = report.ReportFolder(spark, f"{root}/reports")
    history = silver.union_silver_layouts(
        dataset.silver_stream(), dataset.silver_legacy()
    )
    before_last_ingest = (
        date_of(F.coalesce("ingested_at", "actual_weather_time"))
        < dataset.last_ingest_date()
    )
    snapshots = []
    min_run_time = datetime.now(timezone.utc)
    for run_number, silver_rows in enumerate(
        [history.filter(before_last_ingest), history], 1
    ):
        run_time = max(datetime.now(timezone.utc), min_run_time)
        min_run_time = run_time + timedelta(seconds=1)
        report_stamp = report.refresh_and_report(
            silver_rows,
            table,
            reports,
            Database.configured(spark),
            run_time,
            incremental=True,
        )
        report_table = (
            reports.snapshot(report_stamp) if report_stamp else reports.latest
        )
        snapshots.append(
            report_table.read().select(F.lit(run_number).alias("run"), "*")
        )
    return union_by_name(*snapshots)


def silver_purge_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid silver rows, and report the impact on hourly gold.

    Returns one row per affected city and hour. `outcome` is "deleted" if no rows remain, "updated",
    or "unchanged" if the invalid row had already been superseded.
    """
    silver_table, gold_table = _prepare_silver_and_gold(spark, data_dir)
    quarantine = upkeep.purged_table(spark, new_workspace_path(spark, "purged"))
    gold_before = materialize_to_parquet(gold_table.read())
    upkeep.purge_bad_rows(silver_table, quarantine, gold_table)
    return upkeep.summarize_purge_impact(
        quarantine.read(), gold_before, gold_table.read()
    )


def silver_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply 14-day retention to silver, refresh gold, and count what remains in each by date.

    An `expired` date has no silver rows left, and its gold rows are unchanged.
    """
    silver_table, gold_table = _prepare_silver_and_gold(spark, data_dir)
    upkeep.expire_observations(silver_table, gold_table, days=14)
    gold.refresh_hourly(silver_table.read(), gold_table)
    return upkeep.summarize_retention_by_date(
        Dataset(spark, data_dir).silver_stream(), silver_table.read(), gold_table
    )


def silver_dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest row per observation, with its number of copies and a conflict flag.

    Shows the effect of the deduplication that precedes hourly gold. The last ingested row is kept
    whole, with ties within a batch broken by value. `conflicting` distinguishes corrections from
    exact duplicates.
    """
    return latest_with_duplicate_stats(Dataset(spark, data_dir).silver_stream())


def silver_temperature_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the out-of-range temperatures in silver, and whether each can be converted from Kelvin.

    `reported_temp` is the original value. `temperature` is the value in degrees Celsius if that is
    consistent with the city's other readings that day, otherwise null. Silver is not modified.
    """
    return compute_temperature_repairs(Dataset(spark, data_dir).silver_stream()).select(
        "city",
        "actual_weather_time",
        "ingested_at",
        "reported_temp",
        "repair",
        "temperature",
    )


def silver_unify_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate both silver layouts into one table partitioned by observation date.

    Streaming silver is partitioned by ingest date and batch silver by observation date, and their
    schemas differ. Every row is copied without validation and tagged with its `origin`. The job
    fails if the row counts do not reconcile.
    """
    dataset = Dataset(spark, data_dir)
    table = silver.unified_table(spark, new_workspace_path(spark, "unified-silver"))
    silver.write_unified_silver(dataset.silver_stream(), dataset.silver_legacy(), table)
    return table.read()


def silver_merge_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated silver, then upsert the topic's events and corrections into it.

    Returns one row per city and time. `outcome` is "inserted" for a new observation, "updated" if a
    strictly later version replaced the stored one, and "kept" otherwise. Unchanged partitions are
    not rewritten, and rows with a null merge key (city or time) cannot be matched and are dropped.
    """
    dataset = Dataset(spark, data_dir)
    table = silver.merged_table(spark, new_workspace_path(spark, "merged-silver"))
    silver.load_observations(dataset.silver_stream(), table)
    silver.upsert_records(dataset.topic().read(), table)
    return table.read().drop(*table.partition_by)


def decode_topic_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every topic record with the declared schema, and return them as a bronze table.

    No records are rejected, so use this to inspect those that never reached silver. A field of the
    wrong type is null; if a value is not a JSON object, only the record's position and time remain.
    """
    return bronze_events(Dataset(spark, data_dir).topic().read())


def topic_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records that the silver stream drops to a dead-letter table, and return them.

    `reason` is "empty", "not_object", "no_code" or "bad_code". The stored table also keeps the raw
    payload, so that a record can be inspected or replayed after it expires from the topic.
    """
    table = topic.dead_letter_table(spark, new_workspace_path(spark, "dead-letters"))
    topic.store_dead_letters(Dataset(spark, data_dir).topic(), table)
    return table.read().drop("value", *table.partition_by)


def backfill_wind_and_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic with a wider schema, to recover the measurements that silver drops.

    Returns one row per city and time, from the most recently sent event. Missing measurements are
    null rather than zero, since unreported rainfall is not the same as no rainfall.
    """
    table = backfills.full_observation_table(
        spark, new_workspace_path(spark, "full-observations")
    )
    backfills.backfill_full_observations(Dataset(spark, data_dir).topic(), table)
    return table.read().drop(*table.partition_by)


def backfill_service_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the weather alerts, which silver drops, from the topic.

    Returns one row per city, level and description, with its first and last send times.
    """
    return backfills.extract_service_alerts(Dataset(spark, data_dir).topic().read())


def backfill_poll_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the poll list's missing countries, coordinates and UTC offsets from the topic.

    Analyses by location or local time exclude cities that lack these fields. Existing values are
    preserved, except for invalid coordinates.
    """
    dataset = Dataset(spark, data_dir)
    return backfills.enrich_poll_list(dataset.cities(), dataset.topic().read())


def publish_responses_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the successful responses, and return the records as read from the topic.

    A response is sent, unchanged and without a key, if it has status 200 and a JSON object body.
    Content validation is left to the consumers. The number of skipped responses is logged.
    """
    target = FolderTopic(spark, new_workspace_path(spark, DEFAULT_TOPIC))
    topic.publish_responses(Dataset(spark, data_dir).api_responses(), target)
    return with_parsed_document(target.read(), "value").select(
        "response_id",
        F.col("value").cast("string"),
        "document.name",
        "document.dt",
        "document.cod",
    )


def legacy_replay_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the batch history as raw events, and return them as read from the topic.

    This is how older history is backfilled into the streaming tables. Each record is returned with
    its parsed fields to show that the round trip is lossless.
    """
    target = FolderTopic(spark, new_workspace_path(spark, DEFAULT_TOPIC))
    topic.replay_history(Dataset(spark, data_dir).silver_legacy(), target)
    return with_parsed_document(
        target.read(), "value", schemas.WIDE_WEATHER_DOCUMENT
    ).select(
        F.col("value").cast("string"),
        "document.name",
        "document.dt",
        "document.main.*",
        F.get("document.weather", 0)["description"].alias("description"),
        "document.cod",
    )


def land_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the successful poll responses as indented JSON, and return the objects in the raw area.

    Object keys combine the requested city and the poll time to the second. On a key collision the
    latest response is kept, and `replaced` counts the others. Timeouts, HTTP errors and bodies that
    are not JSON objects are skipped.
    """
    zone = LandingZone(spark, new_workspace_path(spark, "landing"))
    raw_files.land_responses(Dataset(spark, data_dir).api_responses(), zone)
    return zone.objects(RAW).select("object_key", "response_id", "replaced", "body")


def raw_files_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the landed files per run, load the passing runs into silver, and return that table.

    A run consists of the files landed in one clock half hour. A single document with a missing
    city, temperature, humidity or sky condition, or an out-of-range temperature, quarantines its
    whole run. The other runs are appended, partitioned by date and city, and archived.
    """
    table = lake.batch_silver(spark, new_workspace_path(spark, "batch-silver"))
    raw_files.process_runs(_prepare_landing_zone(spark, data_dir), table)
    return conform_to_schema(table.read(), f"{_FILE_ROW_SCHEMA}, {schemas.DATE_PARTS}")


def raw_files_archive_or_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the landed files, and report where each object was routed and why.

    Each row includes the run's counts and verdict, and the object's current location as `new_key`.
    Non-data objects such as lock files are not read, but move with their run; a run with only such
    objects is "empty" and stays in the raw area.
    """
    table = lake.batch_silver(
        spark, new_workspace_path(spark, "batch-silver"), by_city=False
    )
    zone = _prepare_landing_zone(spark, data_dir)
    raw_files.process_runs(zone, table)
    validation_results = zone.verdicts.read().withColumnRenamed(
        "judged_rows", "files_read"
    )
    routed = zone.objects(RAW, ARCHIVE, QUARANTINE).join(validation_results, "run")
    return routed.select(
        "object_key",
        "run_start",
        "files_read",
        "null_rows",
        "anomalies",
        "verdict",
        "new_key",
    )


def raw_files_to_daily_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch pipeline: append passing runs to a copy of silver and rebuild daily gold.

    Returns one row per city and date, covering the existing history and the newly accepted files.
    """
    silver_table = lake.batch_silver(
        spark, new_workspace_path(spark, "batch-silver"), by_city=False
    )
    silver_table.replace(Dataset(spark, data_dir).silver_legacy())
    gold_table = lake.daily_gold(spark, new_workspace_path(spark, "daily-gold"))
    return raw_files.run_batch_path(
        _prepare_landing_zone(spark, data_dir), silver_table, gold_table
    ).rows


def quarantine_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the landed files, then revalidate each quarantined file and recover the valid ones.

    Most files are quarantined only because another file in their run failed. Returns one row per
    quarantined document, whose `outcome` is "unreadable", "null_field", "out_of_range" or
    "recovered". Recovered documents are appended to silver and archived.
    """
    table = lake.batch_silver(
        spark, new_workspace_path(spark, "batch-silver"), by_city=False
    )
    zone = _prepare_landing_zone(spark, data_dir)
    raw_files.process_runs(zone, table)
    recovery_results = raw_files.recover_quarantined(zone, table)
    return conform_to_schema(
        recovery_results,
        f"object_key string, run_start timestamp_ntz, outcome string, {_FILE_ROW_SCHEMA}",
    )


def _prepare_silver_and_gold(
    spark: SparkSession, data_dir: str
) -> tuple[SealedSilver, Table]:
    """Create a writable copy of streaming silver, build hourly gold from it, and return both."""
    root = new_workspace_path(spark, "upkeep")
    silver_table = lake.stream_silver_table(spark, f"{root}/silver", by_city=False)
    with applying_defaults(spark, silver_table.copy_settings):
        silver_table.replace(Dataset(spark, data_dir).silver_stream(), arranged=True)
    gold_table = lake.hourly_gold_table(spark, f"{root}/gold")
    gold.refresh_hourly(silver_table.read(), gold_table)
    return SealedSilver(silver_table), gold_table


def _prepare_landing_zone(spark: SparkSession, data_dir: str) -> LandingZone:
    """Create a landing zone with a copy of the dataset's raw files that jobs can safely move."""
    zone = LandingZone(spark, new_workspace_path(spark, "landing"))
    zone.land(Dataset(spark, data_dir).raw_files())
    return zone
