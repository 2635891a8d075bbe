"""Single-linkage clustering of nearby stations into sites."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmill.analytics.stations import label_components
from obsmill.functions.geo import (
    AXES,
    bounding_box,
    grid_cell,
    arc_to_chord,
    norm,
    with_cartesian,
    explode_nearby_cells,
)
from obsmill.operators.components import with_component
from obsmill.sources.folders import materialize

# Just under 1/sqrt(3), so that a cell's diagonal is shorter than the maximum link distance.
CELL_EDGE_RATIO = 0.577
PAIRS_TO_COMPARE = 1024
FINEST_EDGE_M = 1e-6


def cluster_stations_into_sites(
    stations: DataFrame,
    max_distance_m: int = 10_000,
    pairs_to_compare: int = PAIRS_TO_COMPARE,
) -> DataFrame:
    """Assign each station to a site: a connected component with links of up to `max_distance_m`.

    All stations in one grid cell are within range of each other, so the graph uses cells as nodes
    and a dense cluster adds no more edges than a single station.
    """
    max_chord = arc_to_chord(max_distance_m + 0.5)
    cell_size = max_chord * CELL_EDGE_RATIO
    station_nodes = with_cartesian(stations).withColumn(
        "node", grid_cell(cell_size).cast("string")
    )
    station_nodes = materialize(
        station_nodes.select("wigos_id", "node", *AXES), "stations"
    )
    links = _find_linked_cells(
        station_nodes.select("node", *AXES).distinct(),
        cell_size,
        max_chord,
        pairs_to_compare,
    )
    sites = label_components(
        with_component(station_nodes, "node", links), "wigos_id", "site"
    )
    return sites.select("wigos_id", "site_id", "site_size")


def _find_linked_cells(
    points: DataFrame, cell_size: float, max_chord: float, pairs_to_compare: int
) -> DataFrame:
    """Return the cell pairs `(a, b)` whose closest points are less than `max_chord` apart.

    Bounding boxes resolve most pairs. Of the rest, small pairs are compared point by point, and
    large pairs are split into octants and re-evaluated, stopping as soon as a link is found.
    """
    boxes = _compute_bounding_boxes(points, cell_size)
    # Search from one corner of each box, padding the radius by the cell size to cover the cell.
    corners = boxes.selectExpr(
        "box AS one", *(f"box.low_{axis} AS {axis}" for axis in AXES)
    )
    pairs = (
        explode_nearby_cells(corners, max_chord + cell_size, cell_size)
        .join(boxes.selectExpr("box.cell", "box AS other"), "cell")
        .filter("one.node < other.node")
    )
    min_distance = norm(
        "greatest(0, one.low_{0} - other.high_{0}, other.low_{0} - one.high_{0})"
    )
    max_distance = norm(
        "greatest(one.high_{0} - other.low_{0}, other.high_{0} - one.low_{0})"
    )
    pair_exprs = (
        "one.node AS a",
        "other.node AS b",
        "one.cell AS one_cell",
        "other.cell AS other_cell",
    )
    links = []
    while True:
        is_small = (F.expr("one.size * other.size") <= pairs_to_compare) | (
            cell_size < FINEST_EDGE_M
        )
        status = (
            F.when(max_distance < max_chord, "linked")
            .when(is_small, "compare")
            .otherwise("split")
        )
        classified = pairs.filter(min_distance < max_chord).select(
            *map(F.expr, pair_exprs), status.alias("verdict")
        )
        classified = materialize(classified, "cell-pairs")
        cell_points = points.select(grid_cell(cell_size), F.struct(*AXES))
        point_pairs = _join_cell_pairs(
            classified.filter("verdict = 'compare'"), cell_points
        )
        matches = point_pairs.filter(norm("one.{0} - other.{0}") < max_chord).select(
            "a", "b"
        )
        links.append(
            classified.filter("verdict = 'linked'").select("a", "b").union(matches)
        )
        pairs_to_split = classified.filter("verdict = 'split'")
        if pairs_to_split.isEmpty():
            return reduce(DataFrame.union, links)
        cell_size /= 2
        unresolved = pairs_to_split.join(links[-1], ["a", "b"], "left_anti")
        pairs = _join_cell_pairs(unresolved, _compute_bounding_boxes(points, cell_size))


def _compute_bounding_boxes(points: DataFrame, cell_size: float) -> DataFrame:
    """Return each cell's `parent` (twice the size) and a `box` with its point count and bounds."""
    cells = points.groupBy(
        "node",
        grid_cell(2 * cell_size).alias("parent"),
        grid_cell(cell_size).alias("cell"),
    )
    boxes = cells.agg(F.count("*").alias("size"), *bounding_box())
    return boxes.select("parent", F.struct("*").alias("box"))


def _join_cell_pairs(pairs: DataFrame, cell_values: DataFrame) -> DataFrame:
    """Join (cell, value) rows to both cells of each pair, as `one` and `other`."""
    for side in ("one", "other"):
        pairs = pairs.join(cell_values.toDF(f"{side}_cell", side), f"{side}_cell")
    return pairs
