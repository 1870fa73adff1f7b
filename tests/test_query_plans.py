"""Tests for physical plan properties needed to scale: pruning, partial aggregation, parsing once."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from isotherm.catalog import QUERIES
from isotherm.operators.dedup import valid_readings
from isotherm.operators.documents import accepted_events
from isotherm.operators.frames import null_safe_join
from isotherm.operators.gold import hourly_stats
from isotherm.operators.quality import DEFAULT_RULES
from isotherm.plans.gold import catch_up_daily, catch_up_hourly, refresh_hourly
from isotherm.serving.summaries import range_summary
from isotherm.sinks import lake
from isotherm.sources.dataset import Dataset
from tests.samples import time_at, silver, silver_row, corrupt_data_files, values


def get_query_plan(df, mode="simple"):
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def test_hourly_gold_partially_aggregates_before_both_shuffles(spark, odd):
    lines = get_query_plan(
        hourly_stats(Dataset(spark, odd.folder).silver_stream())
    ).splitlines()
    shuffle_inputs = [
        child for line, child in zip(lines, lines[1:]) if "Exchange" in line
    ]
    assert len(shuffle_inputs) == 2 and all(
        "partial_" in line for line in shuffle_inputs
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd):
    plan = get_query_plan(
        valid_readings(Dataset(spark, odd.folder).silver_stream()), "formatted"
    )
    assert "IsNotNull(city)" in plan and "LessThanOrEqual(temperature,70.0)" in plan
    assert "sky_condition" not in plan


def test_json_is_parsed_once_for_multiple_fields(spark, odd):
    events_df = accepted_events(Dataset(spark, odd.folder).topic().read())
    lines = get_query_plan(events_df.filter(DEFAULT_RULES.broken())).splitlines()
    assert sum("from_json" in line for line in lines) == 1
    assert not any("Python" in line for line in lines)


def test_top_n_limit_is_applied_before_shuffle(spark, odd):
    plan = get_query_plan(QUERIES["daily_extreme_cities"](spark, odd.folder))
    assert re.search("WindowGroupLimit .* Partial", plan)


@pytest.mark.parametrize(
    "name", ["poll_completeness", "neighbour_temperature_check", "topic_offset_gaps"]
)
def test_plan_has_no_cartesian_or_nested_loop_joins(spark, odd, name):
    plan = get_query_plan(QUERIES[name](spark, odd.folder))
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_join_to_unwritten_table_is_optimized_away(spark, odd, tmp_path):
    empty_df = (
        lake.stream_silver_table(spark, str(tmp_path / "new")).read().select("city")
    )
    silver_df = Dataset(spark, odd.folder).silver_stream()
    assert "Join" not in get_query_plan(
        null_safe_join(silver_df, empty_df, ["city"], "left_anti")
    )


def test_date_range_prunes_other_date_partitions(spark, tmp_path):
    gold = lake.hourly_gold_table(spark, str(tmp_path))
    refresh_hourly(silver(spark, silver_row(), silver_row(time=time_at(days=1))), gold)
    corrupt_data_files(tmp_path / "report_date=2024-03-05")
    assert values(
        range_summary(gold.read(), time_at(days=-6).date(), time_at().date()), "hours"
    ) == [1]


def test_read_city_prunes_other_city_partitions(spark, tmp_path):
    table = lake.stream_silver_table(spark, str(tmp_path))
    table.append(silver(spark, *map(silver_row, ["09", "x" * 300, "Other"])))
    corrupt_data_files(tmp_path / "year=2024/month=3/day=4/city=Other")
    for city in ("09", "x" * 300):
        assert values(table.read_city(city), "city", "temperature") == [(city, 5.0)]


def test_hourly_catch_up_reads_only_silver_partitions_for_affected_dates(
    spark, tmp_path
):
    table = lake.stream_silver_table(spark, str(tmp_path / "silver"))
    gold = lake.hourly_gold_table(spark, str(tmp_path / "gold"))
    table.append(
        silver(spark, *(silver_row(time=time_at(days=day)) for day in range(3)))
    )
    catch_up_hourly(table.read(), gold, whole_folders=True)

    corrupt_data_files(tmp_path / "silver/year=2024/month=3/day=5")
    table.append(
        silver(spark, silver_row(time=time_at(1), ingested_at=time_at(days=3)))
    )
    catch_up_hourly(table.read(), gold, whole_folders=True)
    assert values(gold.read(), "total_measurements") == [1, 1, 2]


def test_daily_catch_up_preserves_unchanged_dates(spark, tmp_path):
    table = lake.batch_silver(spark, str(tmp_path / "silver"))
    gold = lake.daily_gold(spark, str(tmp_path / "gold"))
    table.append(
        silver(
            spark, silver_row(), silver_row(time=time_at(days=1)), silver_row(time=None)
        )
    )
    assert values(catch_up_daily(table.read(), gold).rows, "refreshed") == [True] * 3

    table.append(silver(spark, silver_row(temp=7.0), silver_row(time=None, temp=1.0)))
    daily_df = catch_up_daily(table.read(), gold).rows
    assert values(daily_df, "day", "refreshed") == [(None, True), (4, True), (5, False)]
    assert values(gold.read(), "day", "avg_temp") == [(None, 3.0), (4, 6.0), (5, 5.0)]

    table.append(silver(spark, silver_row("No thermometer", temp=None)))
    assert not catch_up_daily(table.read(), gold).published
    assert values(gold.read(), "city") == ["Arden"] * 3
