"""Dashboard and report queries, computed from a dataset directory."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators.gold import daily_stats, hourly_stats
from isotherm.plans.gold import refresh_hourly
from isotherm.plans.report import publish_dashboard
from isotherm.serving import dashboard, summaries
from isotherm.serving.conditions import current_conditions
from isotherm.sinks import lake
from isotherm.sources.dataset import Dataset
from isotherm.sources.folders import read_gold_folder
from isotherm.workspace import materialize, new_workspace_path


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs from persisted daily gold: city count, global average and measurement count.

    The global average is the mean of the daily averages, so frequently polled cities carry no extra
    weight. Returns one row, or no rows if gold is empty.
    """
    table = lake.daily_gold(spark, new_workspace_path(spark, "daily-gold"))
    table.replace(_daily_gold(spark, data_dir))
    return dashboard.summary_metrics(table.read())


def dashboard_trend_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot daily average temperature for the top five cities by measurement count.

    Returns one row per date. City names go in `city_1` to `city_5`, so the schema is the same
    regardless of which cities are selected.
    """
    return dashboard.top_cities_trend(materialize(_daily_gold(spark, data_dir)))


def dashboard_trend_all_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot daily average temperature into one column per city.

    Returns one row per date, with city columns sorted by name. A value is null if the city has no
    average for that date.
    """
    return dashboard.all_cities_trend(materialize(_daily_gold(spark, data_dir)))


def dashboard_trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of daily average temperatures per city, for when there are too many to pivot.

    `dates` and `avg_temps` are parallel arrays in ascending date order.
    """
    return dashboard.trend_lines(_daily_gold(spark, data_dir))


def dashboard_latest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily gold in descending date order.

    Adds `full_date` and `position`, the position of the date's first row, so that pagination can
    jump to a date. Rows without a valid date sort last.
    """
    return dashboard.rank_by_recency(materialize(_daily_gold(spark, data_dir)))


def dashboard_from_hourly_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full dashboard from persisted hourly gold and return its daily table.

    Returns one row per city and date, newest first, with the KPIs on every row. The all-cities
    trend is written along with the other dashboard tables.
    """
    root = new_workspace_path(spark, "dashboard")
    table = lake.hourly_gold_table(spark, f"{root}/gold")
    refresh_hourly(Dataset(spark, data_dir).silver_stream(), table)
    daily_df = materialize(summaries.daily_from_hourly(table.read()))
    publish_dashboard(daily_df, f"{root}/tables")
    return dashboard.listing_with_metrics(daily_df).select(
        *(
            "city",
            "full_date",
            "avg_temp",
            "max_temp",
            "min_temp",
            "measurements_count",
        ),
        *(
            "position",
            "total_cities",
            "avg_global_temp",
            "avg_global_label",
            "total_measurements",
        ),
    )


def gold_hourly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hourly gold by hour and then average temperature, both descending.

    `position` is the global rank and `hour_rank` is the rank within the hour. Ties share a rank,
    and null hours and averages sort last.
    """
    averages_df = _hourly_gold(spark, data_dir).select(
        "city", "report_hour", "avg_temp"
    )
    return summaries.hourly_ranking(materialize(averages_df))


def gold_daily_from_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up hourly gold to the daily schema that the dashboard expects.

    This lets the dashboard show streaming data. Returns one row per city and date, with the
    average weighted by each hour's measurement count.
    """
    return summaries.daily_from_hourly(_hourly_gold(spark, data_dir))


def gold_date_range_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each city's last seven days from persisted hourly gold, using partition pruning.

    The range ends on the last ingest date. `avg_temp` weights all hours equally. For any other
    range, call `summaries.range_summary`.
    """
    dataset = Dataset(spark, data_dir)
    table = lake.hourly_gold_table(spark, new_workspace_path(spark, "hourly-gold"))
    refresh_hourly(dataset.silver_stream(), table)
    end_date = dataset.last_ingest_date()
    start_date = end_date - timedelta(days=6) if end_date else None
    return summaries.range_summary(table.read(), start_date, end_date)


def gold_folder_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly and daily gold under one directory and read it back as a single table.

    This is what readers see when both gold jobs write to the same location. Rows are not merged:
    `grain` identifies a row's schema, `full_date` is its date, and the other schema's columns are
    null.
    """
    root = new_workspace_path(spark, "gold")
    lake.hourly_gold_table(spark, f"{root}/hourly").replace(
        _hourly_gold(spark, data_dir)
    )
    lake.daily_gold(spark, f"{root}/daily").replace(_daily_gold(spark, data_dir))
    return read_gold_folder(spark, root)


def city_current_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's latest observation and its age.

    Age is relative to the last ingest time. Observations with a later timestamp indicate clock skew
    and are excluded. The latest observation is returned even if its values are null or invalid.
    """
    return current_conditions(Dataset(spark, data_dir).silver_stream())


def _hourly_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_stats(Dataset(spark, data_dir).silver_stream())


def _daily_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_stats(Dataset(spark, data_dir).silver_legacy())
