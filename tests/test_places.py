"""Tests for spatial analyses on dense locations, checked against all-pairs reference SQL."""

from math import dist
from random import Random
from statistics import median

import pytest
from pyspark.sql import functions as F

from isotherm.analytics import queries, sql
from isotherm.functions.geo import chord_length, unit_vector
from isotherm.operators.medians import rank_pool_values, with_nearby_median
from isotherm.operators.proximity import find_linked_cells, fine_grid_cell
from tests.comparison import ReferenceDataset
from tests.samples import time_at, silver_row, write_dataset


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Build co-located cities, a dense cluster, a chain across the antimeridian and a polar ring."""
    rng = Random(0)
    positions = [(20.0, 30.0)] * 40
    positions += [(rng.uniform(20, 20.05), rng.uniform(30, 30.05)) for _ in range(300)]
    positions += [(rng.uniform(18, 22), rng.uniform(28, 32)) for _ in range(60)]
    positions += [(0.0, (step * 0.44 + 350) % 360 - 180) for step in range(50)]
    positions += [(-89.5, longitude) for longitude in range(-180, 180, 40)]
    names = [
        f"C{number}" for number in rng.sample(range(len(positions)), len(positions))
    ]

    cities = [
        (name, "XA", *position, 0, 300) for name, position in zip(names, positions)
    ]
    rows = [silver_row(name, temp=float(rng.randint(-4, 12))) for name in names]
    rows += [silver_row(name, time_at(days=1), -1.0) for name in names[-120:]]
    data_dir = tmp_path_factory.mktemp("crowded")
    return ReferenceDataset.open(
        write_dataset(data_dir, cities=cities, silver_stream=rows)
    )


def test_neighbour_medians_are_exact(spark, crowded):
    result = queries.neighbour_temperature_check(spark, crowded.folder)
    crowded.assert_matches(result, sql.NEIGHBOUR_CHECK)


def test_sites_all_within_radius_need_no_pairwise_comparisons(spark):
    offset = (F.col("id") - 25_000) / 250_000
    sites_df = spark.range(50_000).withColumns(
        {"latitude": offset, "longitude": offset}
    )
    pool = F.struct(F.lit(0).alias("group"), fine_grid_cell(50).alias("cell"))
    points_df = sites_df.select(
        unit_vector().alias("site"), offset.alias("value")
    ).withColumn("pool", pool)
    ranked_df = rank_pool_values(points_df, km=50)
    assert ranked_df.select("core_total", "rim_total").distinct().collect() == [
        (50_000, 0)
    ]


@pytest.fixture(scope="module")
def scattered(spark):
    """Build sites with partly overlapping radii, duplicate positions, ties and one isolated site."""
    rng = Random(1)
    positions = [(rng.uniform(0, 1.4), rng.uniform(0, 1.4)) for _ in range(150)]
    rows = [
        (day, *position, float(rng.randint(-9, 9)) if day else rng.gauss(0, 5))
        for day in (0, 1)
        for position in [*rng.choices(positions, k=200), (40.0, 40.0)]
    ]
    sites_df = spark.createDataFrame(
        rows, "day int, latitude double, longitude double, temp double"
    )
    return sites_df.select("day", "temp", unit_vector().alias("site"))


def test_medians_stay_exact_when_boundary_values_span_many_bands(scattered):
    rows = with_nearby_median(scattered, "day", "temp", km=50, band_size=4).collect()
    assert len(rows) == scattered.count()
    for row in rows:
        candidates = (
            other for other in rows if other is not row and other.day == row.day
        )
        neighbour_temps = [
            other.temp
            for other in candidates
            if dist(row.site, other.site) <= chord_length(50)
        ]
        assert row.neighbours == len(neighbour_temps)
        assert row.neighbour_median == (
            median(neighbour_temps) if neighbour_temps else None
        )


def test_finds_all_links_when_grid_cells_are_split_into_buckets(scattered):
    sites_df = scattered.withColumn("cell", fine_grid_cell(50))
    rows = sites_df.collect()
    expected = {
        ((a.day, a.cell), (b.day, b.cell))
        for a in rows
        for b in rows
        if a.day == b.day
        and a.cell < b.cell
        and dist(a.site, b.site) <= chord_length(50)
    }
    assert sorted(
        find_linked_cells(sites_df, "day", km=50, part_size=2).collect()
    ) == sorted(expected)


def test_frost_regions_connect_chains_of_any_length(spark, crowded):
    crowded.assert_matches(
        queries.frost_regions(spark, crowded.folder), sql.FROZEN_REGIONS
    )
