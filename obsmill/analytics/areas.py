"""Point-in-polygon join between stations and the areas described in notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmill.functions.documents import Json, parse_json
from obsmill.operators.validation import is_valid_geometry
from obsmill.schemas import POSITION_COLUMNS
from obsmill.sources.folders import materialize

# The grid cell size is 2^level degrees.
FINEST_LEVEL = -10

# Ray casting (even-odd rule): count the edges of `ring` crossed by a ray east from the station.
_POINT_IN_RING_SQL = """aggregate(
    zip_with(ring, concat(slice(ring, 2, size(ring)), slice(ring, 1, 1)), (p, q) ->
        (p[1] > latitude) != (q[1] > latitude)
        AND longitude < p[0] + try_divide((latitude - p[1]) * (q[0] - p[0]), q[1] - p[1])),
    false, (inside, crossed) -> inside != crossed)"""


def extract_polygons(log: DataFrame) -> DataFrame:
    """Extract `rings` from every record with a valid Polygon, ignoring other validation errors."""
    records, notification = parse_json(log)
    geometry = notification["geometry"]
    rings = geometry["coordinates"].each(
        lambda ring: ring.each(lambda vertex: vertex.each(Json.number))
    )
    polygons = records.filter(
        (geometry["type"].text() == "Polygon") & is_valid_geometry(geometry)
    )
    return polygons.select(*POSITION_COLUMNS, rings.alias("rings"))


def join_stations_to_areas(areas: DataFrame, stations: DataFrame) -> DataFrame:
    """Join each area to the stations inside its exterior ring and outside all of its holes.

    Longitude and latitude are treated as planar coordinates. Each area is joined at the grid level
    where its bounding box spans at most five cells per axis, so areas of any size are compared
    only with nearby stations.
    """

    def bound_sql(agg_name: str, axis: int) -> str:
        return f"array_{agg_name}(transform(get(rings, 0), corner -> corner[{axis}]))"

    def cell_sql(coordinate: str) -> str:
        return f"floor({coordinate} / pow(2, level))"

    area_bounds = areas.selectExpr(
        "*",
        f"greatest({bound_sql('min', 0)}, -180) AS west",
        f"least({bound_sql('max', 0)}, 180) AS east",
        f"greatest({bound_sql('min', 1)}, -90) AS south",
        f"least({bound_sql('max', 1)}, 90) AS north",
        f"greatest(ceil(log2(greatest(east - west, north - south))) - 2, {FINEST_LEVEL}) AS level",
    )
    has_valid_bounds = "size(rings) > 0 AND west <= east AND south <= north"
    area_bounds = materialize(area_bounds, "areas").filter(has_valid_bounds)
    area_cells = area_bounds.selectExpr(
        "*", f"explode(sequence({cell_sql('west')}, {cell_sql('east')})) AS cell_x"
    ).selectExpr(
        "*", f"explode(sequence({cell_sql('south')}, {cell_sql('north')})) AS cell_y"
    )
    station_cells = (
        stations.withColumn("levels", area_bounds.agg(F.collect_set("level")).scalar())
        .selectExpr(*stations.columns, "explode_outer(levels) AS level")
        .selectExpr(
            "*",
            f"{cell_sql('longitude')} AS cell_x",
            f"{cell_sql('latitude')} AS cell_y",
        )
    )
    return (
        area_cells.join(station_cells, ["level", "cell_x", "cell_y"])
        .filter("longitude BETWEEN west AND east AND latitude BETWEEN south AND north")
        .filter(
            f"array_min(transform(rings, (ring, ring_no) -> ({_POINT_IN_RING_SQL}) = (ring_no = 0)))"
        )
        .select(*POSITION_COLUMNS, "wigos_id")
    )
