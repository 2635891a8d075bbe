from bisect import bisect_left, bisect_right
from collections import Counter
from operator import itemgetter
from statistics import fmean, pstdev

import pytest

from obsmill.analytics.sensors import CLIPPED_PROPERTIES, compute_clipped_statistics
from obsmill.monitoring.sketches import find_hot_keys
from obsmill.plans import analytics, monitoring
from obsmill.warehouse.seen_ids import IdBloomFilter
from tests.support import plain_weather as plain
from tests.support.builders import after_start, make_observation
from tests.support.plain_feed import flat_rows, group_by
from tests.support.tables import assert_rows, make_df, collect_rows


def expected_clipping_results(rows):
    expected = []
    for property_name in CLIPPED_PROPERTIES:
        for group in group_by(
            plain.get_latest_readings(rows, property_name).values(),
            itemgetter("wigos_id"),
        ).values():
            values, rounds = [row["observed_value"] for row in group], 0
            while True:
                mean, stddev = fmean(values), pstdev(values)
                inliers = [
                    value for value in values if abs(value - mean) <= 3 * stddev + 1e-6
                ]
                if inliers == values:
                    break
                values, rounds = inliers, rounds + 1
            counts = {
                "kept": len(values),
                "removed": len(group) - len(values),
                "rounds": rounds,
            }
            expected.append(
                group[0] | counts | {"mean_value": mean, "deviation": stddev}
            )
    return expected


def test_clipped_statistics(spark, data):
    result = analytics.clipped_station_statistics(spark, data.path)
    assert_rows(result, expected_clipping_results(data["observations"]))


@pytest.mark.parametrize("values_per_row", [0, 3, 32])
def test_high_volume_sensors_are_clipped_in_distributed_passes(spark, values_per_row):
    series = {
        "busy": [0.1] * 40 + [10.0, -1e3, 1e5],
        "steady": [1.0, 2.0] * 20,
        "small": [0.0] * 20 + [9.0],
    }
    readings = [
        (wigos_id, value) for wigos_id, values in series.items() for value in values
    ]
    rows = [
        make_observation(n, wigos_id, after_start(minutes=n), value)
        for n, (wigos_id, value) in enumerate(readings)
    ]
    result = compute_clipped_statistics(
        make_df(spark, "observations", rows), values_per_row=values_per_row
    )
    assert_rows(result, expected_clipping_results(rows))


def test_station_id_groups(spark, data):
    pairs = {
        (row["wigos_id"], row["notification_wigos_id"]) for row in data["observations"]
    }
    ids = {station_id for pair in pairs for station_id in pair if station_id}
    row_counts = Counter(row["wigos_id"] for row in data["observations"])
    expected = [
        {"station_id": station_id, "stored_rows": row_counts[station_id]}
        | {"group_id": min(group), "group_size": len(group)}
        for station_id, group in plain.find_connected_components(
            ids, filter(all, pairs)
        ).items()
    ]
    assert_rows(analytics.station_id_groups(spark, data.path), expected)


def test_approx_distinct_counts(spark, data):
    rows = [
        row
        for row in data["observations"]
        if row["meta_topic"] is not None and row["result_time"]
    ]
    groups = {
        **group_by(
            rows,
            lambda row: ("topic_day", row["meta_topic"], row["result_time"].date()),
        ),
        **group_by(rows, lambda row: ("topic", row["meta_topic"], None)),
        ("all", None, None): rows,
    }
    for row in monitoring.approx_distinct_traffic(spark, data.path).collect():
        group = groups.pop((row.grain, row.meta_topic, row.report_date))
        assert row.row_count == len(group)
        estimates = {"wigos_id": row.stations, "notification_data_id": row.data_ids}
        for column, estimate in estimates.items():
            exact = len({record[column] for record in group} - {None})
            assert abs(estimate - exact) <= (max(0.05 * exact, 2) if exact else 0)
    assert not groups


def test_approx_quantiles(spark, data):
    rows = [
        row
        for row in data["observations"]
        if row["observed_property"] is not None and row["result_time"]
        if plain.is_finite(row["observed_value"])
    ]
    groups = group_by(
        rows, lambda row: (row["observed_property"], row["result_time"].date())
    )
    result = monitoring.approx_value_quantiles(spark, data.path).collect()
    assert {row[:3] for row in result} == {
        (*key, p) for key in groups for p in (1, 25, 50, 75, 99)
    }
    for property_name, day, percentile, count, estimate in result:
        values = sorted(row["observed_value"] for row in groups[property_name, day])
        assert count == len(values) and estimate in values
        assert bisect_left(values, estimate) <= (percentile / 100 + 0.005) * count + 1
        assert bisect_right(values, estimate) >= (percentile / 100 - 0.005) * count - 1


def assert_heavy_hitters(result, keys):
    exact_counts, total = Counter(keys), len(keys)
    reported = {row.record_key: row for row in result.collect()}
    assert {
        key for key, count in exact_counts.items() if count > 0.002 * total
    } <= reported.keys()
    for key, row in reported.items():
        assert exact_counts[key] >= 0.001 * total and row.total_records == total
        assert abs(row.estimated_records - exact_counts[key]) <= 0.001 * total


def test_hot_keys(spark, data):
    keys = [
        row["record_key"]
        for row in data["notification_log"]
        if row["record_key"] is not None
    ]
    assert_heavy_hitters(monitoring.approx_flooding_keys(spark, data.path), keys)


def test_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN '' WHEN id % 320 = 1 THEN 'warm' WHEN id % 800 = 2 THEN 'cool'"
    log = spark.range(300_000).selectExpr(
        f"{key_expr} ELSE string(id) END AS record_key"
    )
    assert_heavy_hitters(
        find_hot_keys(log), [row["record_key"] for row in collect_rows(log)]
    )


def test_bloom_filter_persists_across_runs(spark, folder):
    def make_ids_df(start, end):
        return spark.range(start, end).selectExpr("string(id) AS notification_data_id")

    assert (
        IdBloomFilter(folder).screen(make_ids_df(0, 9)).filter("maybe_stored").count()
        == 0
    )
    IdBloomFilter(folder).rebuild(make_ids_df(0, 50_000))
    assert (
        IdBloomFilter(folder)
        .screen(make_ids_df(0, 50_000))
        .filter("NOT maybe_stored")
        .count()
        == 0
    )
    assert (
        IdBloomFilter(folder)
        .screen(make_ids_df(50_000, 100_000))
        .filter("maybe_stored")
        .count()
        < 200
    )
