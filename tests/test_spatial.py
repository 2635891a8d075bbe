import random
from itertools import combinations, pairwise
from statistics import fmean, median

import pytest

from obsmill.analytics.buddies import buddy_check
from obsmill.analytics.neighbours import find_nearest_stations
from obsmill.analytics.sites import cluster_stations_into_sites
from obsmill.plans import analytics
from tests.support import plain_weather as plain
from tests.support.builders import START, make_observation
from tests.support.plain_feed import group_by, records
from tests.support.plain_json import get_path, validate_geometry
from tests.support.plain_weather import haversine_metres
from tests.support.tables import assert_rows, make_df, collect_rows


@pytest.fixture(scope="module")
def crowds():
    """Generate station clusters of varying density, some about 10 km or 100 km apart."""
    rng = random.Random(11)
    clusters = [
        *(
            (50.0, 8.0, 0.0),
            (50.0, 8.0, 1e-5),
            (50.0, 8.0, 0.004),
            (50.097, 8.0, 0.002),
        ),
        *((50.0, 8.16, 0.002), (50.9, 8.0, 0.01), (50.0, 8.0, 1.0), (0.0, 180.0, 0.1)),
        *(
            (89.9, 0.0, 0.03),
            (-30.0, 0.0, 15.0),
            (20.0, 0.0, 0.003),
            (20.0, 0.111, 0.003),
        ),
    ]
    return {
        f"s{rng.randrange(10**9)}": (
            max(-90.0, min(90.0, rng.gauss(latitude, stddev))),
            (rng.gauss(longitude, stddev) + 180) % 360 - 180,
        )
        for latitude, longitude, stddev in clusters
        for _ in range(35)
    }


def make_station_df(spark, locations):
    rows = [(wigos_id, *coords) for wigos_id, coords in locations.items()]
    return spark.createDataFrame(
        rows, "wigos_id string, latitude double, longitude double"
    )


def expected_sites(locations):
    pairs = combinations(locations, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if round(haversine_metres(locations[a], locations[b])) <= 10_000
    ]
    return [
        {"wigos_id": wigos_id, "site_id": min(site), "site_size": len(site)}
        for wigos_id, site in plain.find_connected_components(locations, edges).items()
    ]


def test_sites(spark, data):
    expected = expected_sites(plain.get_station_coordinates(data["observations"]))
    assert_rows(analytics.station_site_groups(spark, data.path), expected)


def test_sites_when_dense_cells_are_split(spark, crowds):
    assert_rows(
        cluster_stations_into_sites(
            make_station_df(spark, crowds), pairs_to_compare=60
        ),
        expected_sites(crowds),
    )


def test_nearest_stations_across_densities(spark, crowds):
    expected = []
    for wigos_id, coords in crowds.items():
        neighbours = sorted(
            (round(haversine_metres(coords, crowds[o])), o)
            for o in crowds
            if o != wigos_id
        )
        expected += [
            {
                "wigos_id": wigos_id,
                "neighbour_rank": rank,
                "neighbour_id": neighbour_id,
                "distance_m": metres,
            }
            for rank, (metres, neighbour_id) in enumerate(neighbours[:5], start=1)
            if metres <= 300_000
        ]
    assert_rows(find_nearest_stations(make_station_df(spark, crowds)), expected)


def test_buddy_check_medians_are_exact_in_dense_clusters(spark, crowds):
    rng = random.Random(12)
    rows = [
        make_observation(i, wigos_id, START, float(rng.randrange(-8, 9)))
        | {"latitude": coords[0], "longitude": coords[1]}
        | {"altitude": rng.choice([0.0, 130.0, 900.0])}
        for i, (wigos_id, coords) in enumerate(crowds.items())
    ]
    expected = []
    for row in rows:
        coords, value = crowds[row["wigos_id"]], row["observed_value"]
        adjusted = [
            other["observed_value"] + 0.0065 * (other["altitude"] - row["altitude"])
            for other in rows
            if other is not row
            and haversine_metres(coords, crowds[other["wigos_id"]]) <= 100_000
        ]
        if len(adjusted) > 1:
            buddy_median = median(adjusted)
            qc_result = {
                "expected": buddy_median,
                "suspect": round(abs(value - buddy_median), 6) > 5,
            }
            expected.append(
                row | qc_result | {"temperature": value, "buddies": len(adjusted)}
            )
    assert_rows(buddy_check(make_df(spark, "observations", rows)), expected)


def test_stations_in_areas(spark, data):
    def contains_point(ring, y, x):
        crossings = sum(
            (p[1] > y) != (q[1] > y)
            and x < p[0] + (y - p[1]) * (q[0] - p[0]) / (q[1] - p[1])
            for p, q in pairwise([*ring, ring[0]])
        )
        return crossings % 2 == 1

    locations = plain.get_station_coordinates(data["observations"])
    expected = []
    for row in records(data, "notification_log"):
        geometry = get_path(row["value"], "geometry")
        if validate_geometry(geometry) == ("Polygon", True) and geometry["coordinates"]:
            exterior, *holes = geometry["coordinates"]
            expected += [
                row | {"wigos_id": wigos_id}
                for wigos_id, coords in locations.items()
                if contains_point(exterior, *coords)
                and not any(contains_point(hole, *coords) for hole in holes)
            ]
    assert_rows(analytics.stations_in_notice_areas(spark, data.path), expected)


def test_rain_systems(spark, data):
    def are_adjacent(box_a, box_b):
        time_diff, lat_diff, lon_diff = (abs(a - b) for a, b in zip(box_a, box_b))
        return (
            time_diff.total_seconds() <= 3 * 3600
            and lat_diff <= 1
            and lon_diff in (0, 1, 359)
        )

    def get_box_key(row):
        time = row["result_time"]
        slot = time.replace(hour=time.hour // 3 * 3, minute=0, second=0, microsecond=0)
        return slot, *plain.get_grid_cell(row)

    readings = plain.get_latest_readings(data["observations"], "precipitation").values()
    rain_by_box = group_by(
        (
            r
            for r in readings
            if r["observed_value"] > 0 and plain.has_valid_coordinates(r)
        ),
        get_box_key,
    )
    systems = plain.find_connected_components(
        rain_by_box,
        (pair for pair in combinations(rain_by_box, 2) if are_adjacent(*pair)),
    )
    expected = [
        dict(zip(("first_slot", "cell_lat", "cell_lon"), box))
        | {"last_slot": max(system)[0], "boxes": len(system)}
        | {
            "stations": len(
                {row["wigos_id"] for member in system for row in rain_by_box[member]}
            )
        }
        | {
            "max_value": max(
                row["observed_value"]
                for member in system
                for row in rain_by_box[member]
            )
        }
        for box, system in systems.items()
        if box == min(system)
    ]
    assert_rows(analytics.rain_systems(spark, data.path), expected)


def test_grid_is_filled_iteratively_from_adjacent_cells(spark, data):
    key_columns = ("report_date", "cell_lat", "cell_lon")
    seed_rows = collect_rows(analytics.grid_temperature_means(spark, data.path))
    cells = {
        tuple(row[name] for name in key_columns): (0, row["temperature"])
        for row in seed_rows
    }
    for round_no in range(1, 6):
        candidates = [
            ((day, lat + lat_step, (lon + lon_step + 180) % 360 - 180), value)
            for (day, lat, lon), (_, value) in cells.items()
            for lat_step, lon_step in ((1, 0), (-1, 0), (0, 1), (0, -1))
            if -90 <= lat + lat_step <= 89
        ]
        for cell, group in group_by(candidates, lambda candidate: candidate[0]).items():
            cells.setdefault(cell, (round_no, fmean(value for _, value in group)))
    columns = (*key_columns, "round_no", "temperature")
    expected = [dict(zip(columns, (*cell, *filled))) for cell, filled in cells.items()]
    assert_rows(analytics.fill_temperature_grid(spark, data.path), expected)
