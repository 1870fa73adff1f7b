"""Geospatial expressions on unit vectors, avoiding special cases at the poles and antimeridian."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def has_valid_coordinates(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Return whether both coordinates are non-null and within their valid ranges."""
    return F.col(latitude).between(-90, 90) & F.col(longitude).between(-180, 180)


def unit_vector() -> Column:
    """Convert the `latitude` and `longitude` columns to a unit vector struct of x, y and z."""
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    return F.struct(
        (F.cos(latitude) * F.cos(longitude)).alias("x"),
        (F.cos(latitude) * F.sin(longitude)).alias("y"),
        F.sin(latitude).alias("z"),
    )


def chord_length(km: float) -> float:
    """Convert a great-circle distance of `km` to a chord length on the unit sphere."""
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)


def distance_km(a: str, b: str) -> Column:
    """Return the great-circle distance between the unit vectors `a` and `b`."""
    chord = F.sqrt(sum((F.col(a)[axis] - F.col(b)[axis]) ** 2 for axis in AXES))
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(chord / 2, F.lit(1.0)))


def within_km(a: str, b: str | Column, radius_km: float) -> Column:
    """Return whether unit vectors `a` and `b` are within a great-circle distance of `radius_km`."""
    b_col = F.col(b) if isinstance(b, str) else b
    return _is_norm_within_km(
        radius_km, (F.col(a)[axis] - b_col[axis] for axis in AXES)
    )


def bounding_box(point: str) -> Column:
    """Aggregate `point` into a `box` struct with the minimum and maximum along each axis."""
    ranges = (
        F.array(F.min(F.col(point)[axis]), F.max(F.col(point)[axis])) for axis in AXES
    )
    return F.struct(*(bounds.alias(axis) for axis, bounds in zip(AXES, ranges))).alias(
        "box"
    )


def intersects_box(point: str, radius_km: float) -> Column:
    """Return whether any part of `box` is within `radius_km` of `point`."""
    deltas = (
        F.greatest(-from_min, -to_max, F.lit(0.0))
        for from_min, to_max in _offsets_from_box_bounds(point)
    )
    return _is_norm_within_km(radius_km, deltas)


def covers_box(point: str, radius_km: float) -> Column:
    """Return whether all of `box` is within `radius_km` of `point`."""
    return _is_norm_within_km(
        radius_km, (F.greatest(*offsets) for offsets in _offsets_from_box_bounds(point))
    )


def _offsets_from_box_bounds(point: str) -> Iterator[tuple[Column, Column]]:
    """Yield the signed offsets (`point` - box minimum, box maximum - `point`) for each axis."""
    for axis in AXES:
        bounds = F.col("box")[axis]
        coordinate = F.col(point)[axis]
        yield coordinate - bounds[0], bounds[1] - coordinate


def _is_norm_within_km(radius_km: float, deltas: Iterable[Column]) -> Column:
    return sum(delta * delta for delta in deltas) <= chord_length(radius_km) ** 2


def grid_cell(point: str, cell_size: float) -> Column:
    """Return the cubic grid cell with edge length `cell_size` containing unit vector `point`."""
    return F.struct(
        *(F.floor(F.col(point)[axis] / cell_size).alias(axis) for axis in AXES)
    )


def neighbouring_cells(cell: str, max_offset: int) -> Column:
    """Return an array of the cells within `max_offset` of `cell` on every axis, itself included."""
    width = 2 * max_offset + 1

    def get_neighbour(index: Column) -> Column:
        offsets = (
            F.floor(index / width**dim) % width - max_offset for dim in range(len(AXES))
        )
        return F.struct(
            *(
                (F.col(cell)[axis] + offset).alias(axis)
                for axis, offset in zip(AXES, offsets)
            )
        )

    return F.transform(
        F.sequence(F.lit(0), F.lit(width ** len(AXES) - 1)), get_neighbour
    )
