"""Exact k-nearest-neighbour search over stations, avoiding all-pairs comparisons in a region."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsmill.functions.columns import alias_columns
from obsmill.functions.geo import (
    AXES,
    chord_to_arc,
    bounding_box,
    grid_cell,
    norm,
    with_cartesian,
    explode_nearby_cells,
)
from obsmill.sources.folders import materialize

# Distances are rounded to metres, so a station slightly farther away can still win a tie.
ROUNDING_MARGIN_M = 1.01

_CELL_EDGE_SQL = "pow(2, level)"


def find_nearest_stations(
    stations: DataFrame, k: int = 5, max_distance_m: int = 300_000
) -> DataFrame:
    """Return each station's `k` nearest neighbours within `max_distance_m`.

    Neighbours are ranked by distance in whole metres, then by id. Co-located stations share one
    search, and only the first `k + 1` of them by id can be neighbours. Each search uses a radius
    guaranteed to contain enough stations and a matching grid resolution, so its cost does not
    depend on station density.
    """
    k_with_self = k + 1
    max_radius = max_distance_m + ROUNDING_MARGIN_M
    stations = materialize(
        with_cartesian(stations).select("wigos_id", *AXES), "stations"
    )
    station_cells = (
        _limit_per_position(stations, k_with_self, "wigos_id")
        .selectExpr(
            "*", f"explode(sequence(0, {math.ceil(math.log2(max_radius))})) AS level"
        )
        .withColumn("cell", grid_cell(_CELL_EDGE_SQL))
    )
    search_cells = explode_nearby_cells(
        _compute_search_radii(station_cells, k_with_self, max_radius),
        "radius",
        _CELL_EDGE_SQL,
    )
    neighbours = station_cells.select(
        "level", "cell", F.struct("wigos_id", *AXES).alias("other")
    )
    neighbour_columns = alias_columns(
        distance_m=F.floor(chord_to_arc(norm("{0} - other.{0}")) + 0.5),
        neighbour_id=F.col("other.wigos_id"),
    )
    candidates = (
        search_cells.join(neighbours, ["level", "cell"])
        .select(*AXES, "radius", *neighbour_columns)
        .filter(f"distance_m <= least(radius, {max_distance_m})")
    )
    nearest_by_position = (
        _limit_per_position(candidates, k_with_self, "distance_m", "neighbour_id")
        .groupBy(*AXES)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(distance_m, neighbour_id))) AS shortlist"
            )
        )
    )
    without_self = (
        f"slice(filter(shortlist, each -> each.neighbour_id != wigos_id), 1, {k})"
    )
    return (
        stations.join(nearest_by_position, list(AXES))
        .selectExpr("wigos_id", f"posexplode({without_self}) AS (place, near)")
        .selectExpr(
            "wigos_id",
            "place + 1 AS neighbour_rank",
            "near.neighbour_id",
            "near.distance_m",
        )
    )


def _limit_per_position(df: DataFrame, limit: int, *order_by: str) -> DataFrame:
    """Keep the first `limit` rows per position.

    Spark also applies the window group limit before the shuffle, so a hot key shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*AXES).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def _compute_search_radii(
    station_cells: DataFrame, min_stations: int, max_radius: float
) -> DataFrame:
    """Compute each position's search `radius`, capped at `max_radius`, and its grid `level`.

    The radius contains at least `min_stations` stations if `max_radius` does. Any cell with enough
    stations gives an upper bound: the distance to the farthest corner of their bounding box.
    """
    dense_cells = (
        station_cells.groupBy("level", "cell")
        .agg(F.count("*").alias("stations"), *bounding_box())
        .filter(F.col("stations") >= min_stations)
    )
    radius_bound = (
        chord_to_arc(norm("greatest({0} - low_{0}, high_{0} - {0})"))
        + ROUNDING_MARGIN_M
    )
    return (
        station_cells.filter("place = 1")
        .join(dense_cells, ["level", "cell"], "left")
        .groupBy(*AXES)
        .agg(F.least(F.min(radius_bound), F.lit(max_radius)).alias("radius"))
        .withColumn("level", F.expr("int(ceil(log2(radius)))"))
    )
