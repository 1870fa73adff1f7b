"""Tests for the sort order, columns and formatting of dashboard results."""

import pytest

from isotherm.catalog import QUERIES
from isotherm.operators.gold import daily_stats
from isotherm.serving import dashboard
from tests.samples import time_at, silver, silver_row, values


def nulls_first_key(value):
    return (value is not None, value)


@pytest.mark.parametrize(
    ("name", "columns", "descending"),
    [
        ("gold_hourly_refresh", ["report_hour", "avg_temp"], True),
        ("gold_daily_refresh", ["year", "month", "day", "city"], False),
        ("gold_hourly_ranking", ["position"], False),
        ("dashboard_latest_first", ["position"], False),
        ("dashboard_trend_pivot", ["full_date"], False),
    ],
)
def test_rows_are_sorted_in_report_order(spark, odd, name, columns, descending):
    rows = QUERIES[name](spark, odd.folder).collect()
    sort_keys = [[nulls_first_key(row[column]) for column in columns] for row in rows]
    assert sort_keys == sorted(sort_keys, reverse=descending)


@pytest.mark.parametrize(
    ("temperature", "label"),
    [(-3.4, "-3.40 °C"), (1234.567, "1234.57 °C"), (-0.001, "0.00 °C"), (None, None)],
)
def test_summary_label_has_two_decimals(spark, temperature, label):
    daily_df = daily_stats(silver(spark, silver_row(temp=temperature)))
    assert values(dashboard.summary_metrics(daily_df), "avg_global_label") == [label]


def test_trend_table_raises_on_duplicate_dates_for_selected_city(spark):
    duplicate_df = daily_stats(silver(spark, silver_row("Twice", time_at(days=1))))
    daily_df = (
        daily_stats(silver(spark, silver_row("Once")))
        .union(duplicate_df)
        .union(duplicate_df)
    )

    trend_df = dashboard.trend_table(daily_df, ["Once"])
    assert values(trend_df, *trend_df.columns) == [
        (time_at().date(), 5.0),
        (time_at(days=1).date(), None),
    ]
    with pytest.raises(Exception, match="several rows"):
        dashboard.trend_table(daily_df, ["Twice"]).collect()


def test_pivot_resolves_case_insensitive_column_name_collisions(spark):
    daily_df = daily_stats(
        silver(spark, *map(silver_row, ["Arden", "arden", "full_date"]))
    )
    columns = dashboard.all_cities_trend(daily_df).columns
    assert columns == ["full_date", "Arden", "arden (2)", "full_date (2)"]


def test_pivot_includes_all_cities_or_requested_page(spark):
    daily_df = daily_stats(silver(spark, *map(silver_row, "ABC")))
    assert dashboard.all_cities_trend(daily_df).columns == ["full_date", *"ABC"]
    page_df = dashboard.all_cities_trend(daily_df, ["C", "Z"])
    assert values(page_df, "C", "Z") == [(5.0, None)]
