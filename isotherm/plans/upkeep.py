"""Jobs that delete invalid or expired rows from stream silver while keeping gold consistent.

Both jobs modify silver last, so a retry after an interruption still finds the rows to process.
While a stream owns the table, they only rewrite sealed days, including the latest once it ends.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.clock import date_of, hour_start
from isotherm.operators.frames import null_safe_join
from isotherm.operators.gold import HOURLY_KEY
from isotherm.operators.lookup import bloom_prefilter
from isotherm.operators.quality import DEFAULT_RULES, QualityRules
from isotherm.plans.gold import (
    first_unfinalized_date,
    finalize_dates_before,
    observed_dates,
    rebuild_dates,
)
from isotherm.schemas import DATE_COLUMNS
from isotherm.sinks import lake
from isotherm.sinks.database import Database
from isotherm.sinks.sealing import SealedSilver
from isotherm.sinks.table import Table
from isotherm.workspace import materialize


def purged_table(spark: SparkSession, path: str) -> Table:
    """Return the table of purged silver rows. Source file and row index distinguish duplicates."""
    schema = f"{lake.stream_silver_table(spark, path).schema}, source_file string, source_row bigint"
    return Table(spark, path, schema, DATE_COLUMNS)


def purge_bad_rows(
    silver: SealedSilver,
    quarantine: Table,
    gold: Table,
    database: Database | None = None,
    rules: QualityRules = DEFAULT_RULES,
) -> None:
    """Move rows that violate `rules` to `quarantine` and rebuild their gold dates without them."""
    table, unsealed_df = silver.for_rewriting()
    table.resume()
    if not table.location.exists():
        return
    lineage_exprs = (
        "_metadata.file_path AS source_file",
        "_metadata.row_index AS source_row",
    )
    invalid_df = materialize(
        table.scan().filter(rules.broken()).selectExpr("*", *lineage_exprs)
    )
    if affected_dates := observed_dates(invalid_df):
        quarantine.append_missing(invalid_df, ("source_file", "source_row"))
        rebuild_dates(
            table.read().filter(~rules.broken()).union(unsealed_df),
            gold,
            affected_dates,
            database,
        )
        table.remove_where(rules.broken())


def summarize_purge_impact(
    purged_df: DataFrame, old_gold: DataFrame, new_gold: DataFrame
) -> DataFrame:
    """Return the purged row count and the old and new gold values per affected city and hour."""
    purged_with_hour = purged_df.withColumn(
        "report_hour", hour_start("actual_weather_time")
    )
    summary_df = purged_with_hour.groupBy(*HOURLY_KEY).agg(
        F.count("*").alias("removed_rows")
    )
    for name, df in (("old", old_gold), ("new", new_gold)):
        candidates_df = bloom_prefilter(df, purged_with_hour, HOURLY_KEY)
        version_df = candidates_df.select(*HOURLY_KEY, F.struct("*").alias(name))
        summary_df = null_safe_join(summary_df, version_df, HOURLY_KEY, "left")
    outcome = F.when(F.isnull("new"), "deleted").when(
        F.col("old") != F.col("new"), "updated"
    )
    return summary_df.select(
        "city",
        "report_hour",
        "removed_rows",
        F.col("old.avg_temp").alias("old_avg_temp"),
        F.col("new.avg_temp").alias("new_avg_temp"),
        F.col("old.total_measurements").alias("old_measurements"),
        F.col("new.total_measurements").alias("new_measurements"),
        outcome.otherwise("unchanged").alias("outcome"),
    )


def expire_observations(
    silver: SealedSilver, gold: Table, days: int = 14, database: Database | None = None
) -> None:
    """Delete observations older than a retention window of `days` ending on the last ingest date.

    Rows with a null observation time are kept. Expired dates are first refreshed and finalized in
    gold. Late-arriving rows for a finalized date are ignored and deleted by the next call.
    """
    if days < 1:
        raise ValueError("at least one day must be kept")
    table, _ = silver.for_rewriting()
    table.resume()
    silver_df = silver.read()
    (last_ingest_date,) = silver_df.agg(date_of(F.max("ingested_at"))).first()
    if last_ingest_date is None:
        return
    cutoff = last_ingest_date - timedelta(days=days - 1)
    is_expired = date_of("actual_weather_time") < cutoff
    rebuild_dates(
        silver_df, gold, observed_dates(silver_df.filter(is_expired)), database
    )
    finalize_dates_before(gold, cutoff)
    table.remove_where(is_expired)


def summarize_retention_by_date(
    old_silver: DataFrame, new_silver: DataFrame, gold: Table
) -> DataFrame:
    """Return expiry status, removed and remaining silver counts, and gold totals per gold date."""
    summary_df = (
        gold.read()
        .groupBy("report_date")
        .agg(
            F.count("*").alias("gold_rows"),
            F.sum("total_measurements").alias("measurements"),
        )
    )
    for name, df in (("before", old_silver), ("after", new_silver)):
        counts = df.groupBy(date_of("actual_weather_time").alias("report_date")).count()
        summary_df = null_safe_join(
            summary_df, counts.withColumnRenamed("count", name), ["report_date"], "left"
        )
    first_unfinalized = F.lit(first_unfinalized_date(gold).isoformat()).cast("date")
    return summary_df.select(
        "report_date",
        (F.col("report_date") < first_unfinalized).eqNullSafe(True).alias("expired"),
        (F.zeroifnull("before") - F.zeroifnull("after")).alias("removed_rows"),
        F.zeroifnull("after").alias("silver_rows"),
        "gold_rows",
        F.col("measurements").alias("total_measurements"),
    )
