"""Geospatial helpers for a spherical Earth model.

Neighbour searches use Cartesian coordinates and cubic grid cells. Unlike a latitude/longitude grid,
these need no special handling at the antimeridian or the poles.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")
_BOUND_AGGREGATES = (("low", "min"), ("high", "max"))


def is_valid_position(lat_col: str = "latitude", lon_col: str = "longitude") -> Column:
    return F.expr(f"{lat_col} BETWEEN -90 AND 90 AND {lon_col} BETWEEN -180 AND 180")


def degree_cell() -> list[Column]:
    """Return the one-degree grid cell of a valid position.

    Latitude 90 is clamped to cell 89, and longitude 180 wraps to cell -180.
    """
    return [
        F.expr("least(int(floor(latitude)), 89) AS cell_lat"),
        F.expr("if(longitude = 180, -180, int(floor(longitude))) AS cell_lon"),
    ]


def with_cartesian(df: DataFrame) -> DataFrame:
    """Add Earth-centred Cartesian coordinates `x`, `y` and `z`, in metres."""
    xy_radius_sql = f"{EARTH_RADIUS_M}D * cos(radians(latitude))"
    return df.selectExpr(
        "*",
        f"{xy_radius_sql} * cos(radians(longitude)) AS x",
        f"{xy_radius_sql} * sin(radians(longitude)) AS y",
        f"{EARTH_RADIUS_M}D * sin(radians(latitude)) AS z",
    )


def norm(component_sql: str) -> Column:
    """Compute a Euclidean norm from a component's SQL template, where `{0}` is the axis name."""
    return F.expr(
        f"sqrt({' + '.join(f'pow({component_sql.format(axis)}, 2)' for axis in AXES)})"
    )


def arc_to_chord(arc_m: float) -> float:
    """Convert a great-circle distance to a chord length, in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / (2 * EARTH_RADIUS_M), math.pi / 2))


def chord_to_arc(chord_m: Column) -> Column:
    """Convert a chord length to a great-circle distance, in metres."""
    return F.asin(F.least(chord_m / (2 * EARTH_RADIUS_M), F.lit(1.0))) * (
        2 * EARTH_RADIUS_M
    )


def distance_between(point1: tuple[str, str], point2: tuple[str, str]) -> Column:
    """Compute the haversine distance in metres between two (latitude, longitude) column pairs."""
    lat1, lon1, lat2, lon2 = map(F.radians, (*point1, *point2))
    sin_half_dlat = F.sin((lat2 - lat1) / 2)
    sin_half_dlon = F.sin((lon2 - lon1) / 2)
    haversine = sin_half_dlat**2 + F.cos(lat1) * F.cos(lat2) * sin_half_dlon**2
    return chord_to_arc(2 * EARTH_RADIUS_M * F.sqrt(F.abs(haversine)))


def bounding_box() -> list[Column]:
    """Return the aggregates `low_x` to `high_z` for the bounding box of a group of points."""
    return [
        F.expr(f"{agg}({axis}) AS {bound}_{axis}")
        for bound, agg in _BOUND_AGGREGATES
        for axis in AXES
    ]


def grid_cell(cell_size: float | str) -> Column:
    """Return a point's cubic grid cell; `cell_size` is the edge length, as a number or SQL."""
    return F.expr(
        f"struct({', '.join(f'floor({axis} / {cell_size}) AS {axis}' for axis in AXES)})"
    )


def explode_nearby_cells(
    df: DataFrame, radius: float | str, cell_size: float | str
) -> DataFrame:
    """Explode each point into one row per `cell` that may contain points within `radius` of it."""
    range_exprs = [
        sql
        for axis in AXES
        for sql in (
            f"floor(({axis} - {radius}) / {cell_size}) AS first_{axis}",
            f"floor(({axis} + {radius}) / {cell_size}) - first_{axis} + 1 AS count_{axis}",
        )
    ]
    cell_sql = """struct(
        first_x + cell_no % count_x AS x,
        first_y + cell_no div count_x % count_y AS y,
        first_z + cell_no div count_x div count_y AS z) AS cell"""
    return (
        df.selectExpr("*", *range_exprs)
        .selectExpr(
            "*", "explode(sequence(0, count_x * count_y * count_z - 1)) AS cell_no"
        )
        .selectExpr(*df.columns, cell_sql)
    )
