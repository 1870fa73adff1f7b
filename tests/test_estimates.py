"""Tests comparing approximate and iterative audits with exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from isotherm.audits import queries, sketches, sql
from isotherm.audits.limits import SigmaClipping
from isotherm.sources.dataset import Dataset
from tests.comparison import ReferenceDataset
from tests.samples import time_at, silver, silver_row, values, write_dataset


def test_approx_percentiles_are_within_rank_tolerance(spark, data):
    temps_by_city = defaultdict(list)
    valid_rows_clause = (
        "FROM silver_stream WHERE city IS NOT NULL AND isfinite(temperature)"
    )
    for city, temperature in data.rows(
        f"SELECT city, temperature {valid_rows_clause} ORDER BY temperature"
    ):
        temps_by_city[city].append(temperature)
        temps_by_city[None].append(temperature)

    rows = queries.approx_temperature_percentiles(spark, data.folder).collect()
    assert len(rows) == len(temps_by_city)
    for city, count, *estimates in rows:
        sorted_temps = temps_by_city[city]
        tolerance = 0.002 * count + 1
        assert count == len(sorted_temps) and estimates == sorted(estimates)
        for quantile, estimate in zip(
            (0.01, 0.25, 0.5, 0.75, 0.99), estimates, strict=True
        ):
            min_rank = bisect_left(sorted_temps, estimate) + 1
            max_rank = bisect_right(sorted_temps, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_heavy_hitters_include_frequent_cities_and_exclude_rare_ones(spark, data):
    rows = queries.approx_heavy_cities(spark, data.folder).collect()
    heavy_hitters = {(row.ingest_date, row.city): row for row in rows}
    for date, city, count, day_rows in data.rows(sql.EXACT_CITY_ROWS):
        if row := heavy_hitters.pop((date, city), None):
            assert count >= 0.004 * day_rows and row.day_rows == day_rows
            assert abs(row.estimated_rows - count) <= 0.001 * day_rows
        else:
            assert count < 0.005 * day_rows
    assert not heavy_hitters


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 10_000
    city = (
        F.when(bucket < 3333, "flood")
        .when(bucket < 3383, "edge")
        .when(bucket < 3422, "light")
    )
    df = spark.range(400_000).select(
        city.otherwise(F.col("id").cast("string")).alias("city"),
        F.expr("TIMESTAMP_NTZ '2024-03-04'").alias("ingested_at"),
    )
    heavy_hitters = dict(
        values(sketches.find_heavy_hitter_cities(df), "city", "estimated_rows")
    )
    assert heavy_hitters == pytest.approx({"flood": 133_320, "edge": 2000}, abs=400)


def test_distinct_counts_are_within_five_percent(spark, data):
    rows = sorted(queries.approx_distinct_observations(spark, data.folder).collect())
    for row, exact in zip(
        rows, sorted(data.rows(sql.EXACT_DISTINCT_COUNTS)), strict=True
    ):
        assert row[:2] == exact[:2]
        assert row[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_daily_summaries_are_built_incrementally(spark, tmp_path):
    table = sketches.summary_table(spark, str(tmp_path))
    for day, cities in enumerate(["AB", "BC"]):
        rows = (silver_row(city, ingested_at=time_at(days=day)) for city in cities)
        sketches.store_daily_summaries(silver(spark, *rows), table)

    counts = values(
        sketches.estimate_distinct_counts(table.read()),
        "day_cities",
        "week_observations",
    )
    assert counts == [(2, 2), (2, 3)]


@pytest.mark.parametrize("values_per_row", [50, 1000], ids=["by_joins", "in_rows"])
def test_sigma_clipping_stops_after_ten_iterations_with_either_strategy(
    spark, tmp_path, values_per_row
):
    rng = Random(0)
    temps_with_outliers = [rng.gauss(5, 1) for _ in range(100)] + [
        3.0**power for power in range(3, 23)
    ]
    rows = [silver_row("Wild", temp=value) for value in temps_with_outliers] + [
        silver_row("Single")
    ]
    data = ReferenceDataset.open(write_dataset(tmp_path, silver_stream=rows))

    clipping = SigmaClipping(values_per_row=values_per_row)
    single_reading_limits, outlier_city_limits = sorted(
        clipping.limits(Dataset(spark, data.folder).silver_stream()).collect()
    )
    assert outlier_city_limits.rounds == 10
    for row, exact in zip(
        (single_reading_limits, outlier_city_limits),
        sorted(data.rows(sql.CLIPPED_LIMITS)),
        strict=True,
    ):
        assert tuple(row) == pytest.approx(exact, abs=1e-6)
