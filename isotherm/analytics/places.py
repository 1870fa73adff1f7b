"""Geospatial analytics across neighbouring cities."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.analytics.daily import report_date
from isotherm.functions.geo import (
    EARTH_RADIUS_KM,
    distance_km,
    has_valid_coordinates,
    unit_vector,
)
from isotherm.operators.components import find_connected_components
from isotherm.operators.lookup import lookup_join
from isotherm.operators.medians import with_nearby_median
from isotherm.operators.proximity import find_linked_cells, fine_grid_cell
from isotherm.operators.sequences import preceding_rows_window
from isotherm.workspace import materialize

NEIGHBOUR_RADIUS_KM = 50.0
MIN_NEIGHBOURS = 3


def compare_with_neighbours(
    readings: DataFrame,
    cities: DataFrame,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    degrees: float = 5.0,
    min_neighbours: int = MIN_NEIGHBOURS,
) -> DataFrame:
    """Compare each city's daily mean with the exact median of its neighbours to detect bias.

    Neighbours are the other cities within `radius_km`.
    """
    means = readings.groupBy("city", report_date()).agg(
        F.avg("temperature").alias("avg_temp")
    )
    with_medians = with_nearby_median(
        means.join(_city_unit_vectors(cities), "city"),
        "report_date",
        "avg_temp",
        radius_km,
    )
    deviation = F.col("avg_temp") - F.col("neighbour_median")
    return with_medians.select(
        "city",
        "report_date",
        "avg_temp",
        "neighbours",
        "neighbour_median",
        deviation.alias("deviation"),
        ((F.col("neighbours") >= min_neighbours) & (F.abs(deviation) > degrees)).alias(
            "suspect"
        ),
    )


def detect_level_shifts(
    deviations: DataFrame, degrees: float = 3.0, min_days: int = 3
) -> DataFrame:
    """Find each city's strongest change point in the output of `compare_with_neighbours`.

    A constant offset can be geographic (e.g. elevation), whereas a step change suggests a faulty
    sensor. The change point is the split that best fits a city's deviations with two constant
    levels of at least `min_days` each. `shifted` is true if they differ by more than `degrees`.
    """
    city_window = Window.partitionBy("city").orderBy("report_date")
    windows = {
        "before": preceding_rows_window(city_window),
        "after": Window.partitionBy("city").orderBy(F.desc("report_date")),
    }
    splits = deviations.filter(F.col("neighbours") >= MIN_NEIGHBOURS).select(
        "city",
        F.col("report_date").alias("shift_date"),
        *(F.count("*").over(w).alias(f"days_{side}") for side, w in windows.items()),
        *(
            F.avg("deviation").over(w).alias(f"level_{side}")
            for side, w in windows.items()
        ),
    )
    n_before = F.col("days_before")
    n_after = F.col("days_after")
    shift = F.col("shift")
    # Round so that floating-point summation order cannot break ties between equally good splits.
    split_score = F.round(shift * shift * n_before * n_after / (n_before + n_after), 6)
    rank_window = Window.partitionBy("city").orderBy(split_score.desc(), "shift_date")
    return (
        splits.filter(F.least(n_before, n_after) >= min_days)
        .withColumn("shift", F.col("level_after") - F.col("level_before"))
        .withColumns(
            {
                "shifted": F.abs(shift) > degrees,
                "place": F.row_number().over(rank_window),
            }
        )
        .filter(F.col("place") == 1)
        .drop("place")
    )


def cluster_frozen_regions(
    readings: DataFrame, cities: DataFrame, radius_km: float = NEIGHBOUR_RADIUS_KM
) -> DataFrame:
    """Cluster each date's sub-zero cities into connected regions, linking those within `radius_km`.

    Grid cells are cubes with a diagonal of `radius_km`, so cities in the same cell are connected
    without pairwise comparison. The graph's nodes are cells, so it stays small at any city density.
    """
    frost_readings = readings.filter(F.col("temperature") < 0)
    frost_days = materialize(
        frost_readings.groupBy("city", report_date())
        .agg(F.min("temperature").alias("min_temp"))
        .join(_city_unit_vectors(cities), "city")
        .withColumn("cell", fine_grid_cell(radius_km))
    )
    components = find_connected_components(
        materialize(find_linked_cells(frost_days, "report_date", radius_km))
    )
    node = F.struct("report_date", "cell")
    city = F.col("city")
    component_lookup = materialize(components.withColumnRenamed("node", "key"))
    clustered = lookup_join(
        frost_days, node, component_lookup, "component", spread_by=city
    ).select(
        "report_date",
        "city",
        "min_temp",
        F.coalesce("component.root", node).alias("root"),
    )
    regions = clustered.groupBy(F.col("root").alias("key")).agg(
        F.min("city").alias("region_name"),
        F.count("*").alias("region_cities"),
        F.min("min_temp").alias("region_min_temp"),
    )
    enriched = lookup_join(
        clustered, F.col("root"), materialize(regions), "region", spread_by=city
    )
    return enriched.select("report_date", "city", "region.*").drop("key")


def interpolate_temperature_grid(
    readings: DataFrame,
    cities: DataFrame,
    radius_km: float = NEIGHBOUR_RADIUS_KM,
    points_per_degree: int = 4,
) -> DataFrame:
    """Interpolate daily means onto a grid, weighted by inverse squared distance within `radius_km`.

    Each city is exploded to the few grid points within its radius, which avoids a cross join.
    Cities in dense areas are partially aggregated before the shuffle.
    """
    means = readings.groupBy("city", report_date()).agg(
        F.avg("temperature").alias("avg_temp")
    )
    weight = 1 / F.greatest("km", F.lit(1.0)) ** 2
    return (
        means.join(
            _grid_points_within_radius(cities, radius_km, points_per_degree), "city"
        )
        .groupBy("report_date", "grid_lat", "grid_lon")
        .agg(
            F.count("*").alias("cities"),
            F.min("km").alias("nearest_km"),
            (F.sum(weight * F.col("avg_temp")) / F.sum(weight)).alias("temperature"),
        )
    )


def _grid_points_within_radius(
    cities: DataFrame, radius_km: float, points_per_degree: int
) -> DataFrame:
    def explode_grid_indices(
        centre_col: str, delta: Column | float, max_points: int
    ) -> Column:
        start = F.floor((F.col(centre_col) - delta) * points_per_degree)
        end = F.least(
            F.ceil((F.col(centre_col) + delta) * points_per_degree),
            start + max_points - 1,
        )
        return F.explode(F.sequence(start, end))

    angular_radius = radius_km / EARTH_RADIUS_KM
    n_cols = 360 * points_per_degree
    # A search circle that contains a pole spans all longitudes.
    sin_lon_delta = math.sin(angular_radius) / F.cos(F.radians("latitude"))
    lon_delta = F.when(sin_lon_delta < 1, F.degrees(F.asin(sin_lon_delta))).otherwise(
        180.0
    )
    longitude = (
        F.pmod(F.col("column") + n_cols // 2, F.lit(n_cols)) / points_per_degree - 180
    )
    return (
        cities.filter(has_valid_coordinates())
        .withColumn("site", unit_vector())
        .withColumn(
            "row",
            explode_grid_indices("latitude", math.degrees(angular_radius), n_cols),
        )
        .filter(F.abs("row") < 90 * points_per_degree)
        .withColumn("column", explode_grid_indices("longitude", lon_delta, n_cols))
        .withColumns(
            {"latitude": F.col("row") / points_per_degree, "longitude": longitude}
        )
        .withColumn("point", unit_vector())
        .withColumn("km", distance_km("site", "point"))
        .filter(F.col("km") <= radius_km)
        .selectExpr("city", "latitude AS grid_lat", "longitude AS grid_lon", "km")
    )


def _city_unit_vectors(cities: DataFrame) -> DataFrame:
    return cities.filter(has_valid_coordinates()).select(
        "city", unit_vector().alias("site")
    )
