"""Jobs that publish the scheduled city report and the dashboard tables."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.plans.gold import CleaningFunction, catch_up_hourly, refresh_hourly
from isotherm.serving import dashboard
from isotherm.serving.summaries import city_averages
from isotherm.sinks.database import Database
from isotherm.sinks.table import Table, replace_tables

log = logging.getLogger(__name__)

_REPORT_SCHEMA = "city string, avg_temp double, gold_rows bigint, total_measurements bigint, report_stamp string"


@dataclass(frozen=True)
class ReportFolder:
    """A directory of timestamped report snapshots, plus a copy of the latest one."""

    spark: SparkSession
    root: str

    @property
    def latest(self) -> Table:
        """The most recent report, available to consumers at a fixed path."""
        return Table(
            self.spark, f"{self.root}/latest", _REPORT_SCHEMA, sort_by=("city",)
        )

    def snapshot(self, timestamp: str) -> Table:
        """Return the report snapshot for a run timestamp in yyyyMMdd_HHmmss format."""
        return Table(
            self.spark,
            f"{self.root}/snapshots/{timestamp}",
            _REPORT_SCHEMA,
            sort_by=("city",),
        )


def publish_city_report(
    gold: Table, reports: ReportFolder, run_time: datetime | None = None
) -> str | None:
    """Publish the city report from gold and return its timestamp. Skipped if gold is empty.

    A retry with the same `run_time` overwrites its snapshot rather than adding another.
    """
    hourly = gold.read()
    if hourly.isEmpty():
        log.warning("no report: %s is empty", gold.path)
        return None
    timestamp = (
        (run_time or datetime.now()).astimezone(timezone.utc).strftime("%Y%m%d_%H%M%S")
    )
    snapshot = reports.snapshot(timestamp)
    snapshot.replace(city_averages(hourly).withColumn("report_stamp", F.lit(timestamp)))
    reports.latest.replace(snapshot.read())
    return timestamp


def refresh_and_report(
    silver: DataFrame,
    gold: Table,
    reports: ReportFolder,
    database: Database | None = None,
    run_time: datetime | None = None,
    incremental: bool = False,
    whole_folders: bool = False,
    clean: CleaningFunction | None = None,
) -> str | None:
    """Refresh hourly gold and, only if that succeeds, publish the city report.

    This is the scheduler's half-hourly entry point. With `incremental`, only dates with changed
    rows are rebuilt and exported; see `catch_up_hourly` for details and for `whole_folders`.
    """
    if incremental:
        catch_up_hourly(silver, gold, database, whole_folders, clean)
    else:
        refresh_hourly(clean(silver) if clean else silver, gold, database)
    return publish_city_report(gold, reports, run_time)


def publish_dashboard(
    daily: DataFrame, root: str, city_count: int = dashboard.DEFAULT_CHART_CITY_COUNT
) -> None:
    """Overwrite the `figures`, `trend`, `lines` and `days` tables under `root` from daily gold.

    If any of them fails to compute, all four are left unchanged.
    """
    tables = {
        "figures": dashboard.summary_metrics(daily),
        "trend": dashboard.top_cities_trend(daily, city_count),
        "lines": dashboard.trend_lines(daily),
        "days": dashboard.rank_by_recency(daily),
    }
    replace_tables(
        (Table(daily.sparkSession, f"{root}/{name}", df.schema.toDDL()), df)
        for name, df in tables.items()
    )
