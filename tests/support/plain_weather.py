"""Brute-force reference implementations for station readings, distances and graph algorithms."""

import math
from operator import itemgetter

RECENCY_KEY = itemgetter("ktimestamp", "partition_id", "koffset")


def is_finite(value):
    return value is not None and math.isfinite(value)


def has_valid_coordinates(row):
    latitude = row["latitude"]
    longitude = row["longitude"]
    return (
        None not in (latitude, longitude)
        and abs(latitude) <= 90
        and abs(longitude) <= 180
    )


def get_latest_readings(rows, property_name):
    """Return the latest valid row for an observed property, keyed by station and result time."""
    return {
        (row["wigos_id"], row["result_time"]): row
        for row in sorted(rows, key=RECENCY_KEY)
        if row["observed_property"] == property_name
        and is_finite(row["observed_value"])
        if row["wigos_id"] is not None and row["result_time"]
    }


def get_station_coordinates(rows):
    return {
        row["wigos_id"]: (row["latitude"], row["longitude"])
        for row in sorted(rows, key=RECENCY_KEY)
        if row["wigos_id"] is not None and has_valid_coordinates(row)
    }


def haversine_metres(point_1, point_2):
    (lat_1, lon_1), (lat_2, lon_2) = map(math.radians, point_1), map(
        math.radians, point_2
    )
    lon_term = math.cos(lat_1) * math.cos(lat_2) * math.sin((lon_2 - lon_1) / 2) ** 2
    return (
        2
        * 6_371_000
        * math.asin(min(1, math.sqrt(math.sin((lat_2 - lat_1) / 2) ** 2 + lon_term)))
    )


def get_grid_cell(row):
    return (
        min(math.floor(row["latitude"]), 89),
        (math.floor(row["longitude"]) + 180) % 360 - 180,
    )


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components
