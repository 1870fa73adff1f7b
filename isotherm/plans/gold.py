"""Jobs that build the gold tables from silver and export them."""

from __future__ import annotations

import hashlib
import logging
import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.functions.clock import date_of
from isotherm.operators.frames import (
    checksum,
    conform_to_schema,
    is_one_of,
    union_by_name,
)
from isotherm.operators.gold import daily_stats, hourly_stats
from isotherm.operators.lanes import LANE, deal_into_lanes
from isotherm.schemas import DATE_COLUMNS, MEASURED_VALUES, OBSERVATION_KEY
from isotherm.session import SMALL_SPLIT_SETTINGS, applying_defaults
from isotherm.sinks.database import Database
from isotherm.sinks.table import NULL_PARTITION_NAME, Table
from isotherm.workspace import materialize

log = logging.getLogger(__name__)

SERVING_TABLE = "daily_weather_stats"

_PROGRESS_SCHEMA = "silver_day string, files string, report_date date, rows bigint, checksum decimal(38)"
_DAY_PARTITION_PATTERN = re.compile("/year=([^/]+)/month=([^/]+)/day=([^/]+)/")
_FINAL_BEFORE = "final-before"

# A transform applied to silver before aggregation. It must process each date independently.
CleaningFunction = Callable[[DataFrame], DataFrame]


def refresh_hourly(
    silver: DataFrame, gold: Table, database: Database | None = None
) -> None:
    """Rebuild hourly gold, skipping finalized dates, and export it to `database` if given."""
    if first_unfinalized_date(gold) == date.min:
        with applying_defaults(silver.sparkSession, SMALL_SPLIT_SETTINGS):
            gold.replace(_hourly_stats_by_date(silver, gold), arranged=True)
    else:
        dates = gold.read().select("report_date").union(silver.select(_report_date()))
        rebuild_dates(silver, gold, _collect_distinct(dates, "report_date"))
    if database:
        export_hourly(gold, database)


def export_hourly(
    gold: Table, database: Database, table_name: str = SERVING_TABLE
) -> DataFrame:
    """Overwrite the serving table to match stored gold, and return a DataFrame that reads it."""
    return database.export(gold.read(), table_name, "report_date")


def first_unfinalized_date(gold: Table) -> date:
    """Return the date before which gold is final, as silver no longer has the rows to rebuild it."""
    return max(
        map(date.fromisoformat, (gold.notes / _FINAL_BEFORE).names()), default=date.min
    )


def finalize_dates_before(gold: Table, cutoff: date) -> None:
    """Mark the dates before `cutoff` as finalized so that later refreshes skip them."""
    (gold.notes / f"{_FINAL_BEFORE}/{cutoff}").touch()


def observed_dates(silver: DataFrame) -> list[date | None]:
    """Return the distinct report dates of the rows in `silver`."""
    return _collect_distinct(silver, _report_date())


def rebuild_dates(
    silver: DataFrame,
    gold: Table,
    dates: Iterable[date | None],
    database: Database | None = None,
) -> list[date | None]:
    """Rebuild and return the unfinalized `dates`. Dates with no silver rows are dropped from gold."""
    cutoff = first_unfinalized_date(gold)
    dates = [day for day in dates if day is None or day >= cutoff]
    if dates:
        source_rows = silver.select("*", _report_date()).filter(
            is_one_of("report_date", dates)
        )
        partitions = [f"report_date={day or NULL_PARTITION_NAME}" for day in dates]
        with applying_defaults(silver.sparkSession, SMALL_SPLIT_SETTINGS):
            gold.replace_partitions(
                _hourly_stats_by_date(source_rows, gold), also=partitions, arranged=True
            )
        if database:
            database.export(gold.read(), SERVING_TABLE, "report_date", dates)
        log.info("rebuilt %d dates of %s", len(dates), gold.path)
    return dates


def catch_up_hourly(
    silver: DataFrame,
    gold: Table,
    database: Database | None = None,
    whole_folders: bool = False,
    clean: CleaningFunction | None = None,
) -> list[date | None]:
    """Rebuild the gold dates whose silver rows have changed since the last call, and return them.

    A progress table stored with gold tracks a row count and checksum per silver day partition and
    report date. This detects any inserted or deleted row, regardless of ingest time, and limits a
    rebuild to the partitions that contribute to the changed dates. The same dates are replaced in
    the serving table of `database`. Progress is committed last, so a failed call is safe to retry.

    Set `whole_folders` only if `silver` contains every row of its input files. Partitions whose
    file listing is unchanged are then skipped during change detection.
    """
    progress = Table(
        gold.spark, (gold.location / "_progress/days").path, _PROGRESS_SCHEMA
    )
    progress.resume()
    previous_state = {tuple(entry) for entry in progress.read().collect()}
    file_digests = _file_digests_by_day(silver) if whole_folders else {}
    unchanged_days = {
        day
        for day, digest, *_ in previous_state
        if digest and file_digests.get(day) == digest
    }
    partition_stats = (
        silver.filter(~_partition_date_key().isin(list(unchanged_days)))
        .groupBy(_partition_date_key(), _report_date())
        .agg(F.count("*"), checksum(*OBSERVATION_KEY, "ingested_at", *MEASURED_VALUES))
    )
    current_state = {entry for entry in previous_state if entry[0] in unchanged_days}
    current_state |= {
        (day, file_digests.get(day), *totals)
        for day, *totals in partition_stats.collect()
    }

    old_stats, new_stats = (
        {(day, *totals) for day, _, *totals in state}
        for state in (previous_state, current_state)
    )
    changed_dates = {report_date for _, report_date, *_ in old_stats ^ new_stats}
    source_days = {
        day for day, report_date, *_ in new_stats if report_date in changed_dates
    }
    source_rows = silver.filter(_partition_date_key().isin(list(source_days)))
    if not previous_state:
        changed_dates |= set(_collect_distinct(gold.read(), "report_date"))
    rebuilt_dates = rebuild_dates(
        clean(source_rows) if clean else source_rows, gold, changed_dates, database
    )
    if current_state != previous_state:
        progress.replace(
            gold.spark.createDataFrame(list(current_state), _PROGRESS_SCHEMA)
        )
    return rebuilt_dates


def _hourly_stats_by_date(silver: DataFrame, gold: Table) -> DataFrame:
    """Compute `hourly_stats`, partitioned for writing to `gold`, with a single shuffle of silver.

    Skewed cities, which would overload one task, are instead pre-aggregated before each shuffle.
    """
    partitioned, skewed = deal_into_lanes(silver)
    stats = conform_to_schema(hourly_stats(partitioned, within=[LANE]), gold.schema)
    return (
        stats if skewed is None else stats.union(gold.clustered(hourly_stats(skewed)))
    )


def _file_digests_by_day(silver: DataFrame) -> dict[str, str]:
    """Hash the file paths per `_partition_date_key`; return {} if any file has no day partition."""
    digests = defaultdict(hashlib.sha256)
    for path in sorted(silver.inputFiles()):
        match = _DAY_PARTITION_PATTERN.search(path)
        if not match:
            return {}
        day = ", ".join(match.groups()).replace(NULL_PARTITION_NAME, "null")
        digests[f"[{day}]"].update(path.encode())
    return {day: digest.hexdigest() for day, digest in digests.items()}


def _report_date() -> Column:
    return date_of("actual_weather_time").alias("report_date")


def _partition_date_key() -> Column:
    """Combine year, month and day into a non-null key that supports partition pruning."""
    return F.array(*DATE_COLUMNS).cast("string")


def _collect_distinct(df: DataFrame, column: Column | str) -> list:
    """Collect the distinct values of a low-cardinality column (at most one per calendar day)."""
    return [value for (value,) in df.select(column).distinct().collect()]


@dataclass(frozen=True)
class DailyRefreshResult:
    """The rows computed by a daily refresh, and the number of groups with a null average."""

    rows: DataFrame
    bad_groups: int

    @property
    def published(self) -> bool:
        """Whether the rows replaced the stored table."""
        return self.bad_groups == 0


def find_blocking_groups(daily: DataFrame) -> DataFrame:
    """Return the daily gold rows with a null `avg_temp`, which block publishing."""
    return daily.filter(F.isnull("avg_temp"))


def refresh_daily(silver: DataFrame, gold: Table) -> DailyRefreshResult:
    """Rebuild daily gold, keeping the existing table if any group has a null average."""
    return _publish_daily(daily_stats(silver), gold)


def catch_up_daily(silver: DataFrame, gold: Table) -> DailyRefreshResult:
    """Like `refresh_daily`, but aggregate only dates with new rows and flag them as `refreshed`.

    Silver is append-only, so a date is stale exactly when its row count differs from gold's total.
    Counting by partition reads no data columns and keeps no state that a failed run could corrupt.
    """
    existing = gold.read()
    signed_counts = union_by_name(
        silver.select(*DATE_COLUMNS, F.lit(1).alias("rows")),
        existing.select(*DATE_COLUMNS, (-F.col("measurements_count")).alias("rows")),
    )
    count_diffs = signed_counts.groupBy(*DATE_COLUMNS).agg(
        F.sum("rows").alias("uncounted")
    )
    is_stale = _partition_date_key().isin(
        _collect_distinct(
            count_diffs.filter(F.col("uncounted") != 0), _partition_date_key()
        )
    )
    updated = existing.filter(~is_stale).unionByName(
        daily_stats(silver.filter(is_stale))
    )
    return _publish_daily(updated.withColumn("refreshed", is_stale), gold)


def _publish_daily(daily: DataFrame, gold: Table) -> DailyRefreshResult:
    rows = materialize(daily)
    result = DailyRefreshResult(rows, find_blocking_groups(rows).count())
    if result.published:
        gold.replace(rows)
    else:
        log.warning(
            "kept the old %s: %d groups have no average", gold.path, result.bad_groups
        )
    return result
