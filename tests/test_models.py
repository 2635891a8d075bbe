from datetime import timedelta
from itertools import product
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from obsmill.models.climates import MEANS, cluster_stations
from obsmill.models.mirror_failures import predict_failure_probabilities
from obsmill.models.temperature import fit_daily_gradients, forecast
from obsmill.plans import analytics
from obsmill.plans.analytics import MIRROR_TRAINING_END, WEATHER_TRAINING_END
from obsmill.sources.tables import read_table
from tests.support import plain_weather as plain
from tests.support.builders import START, make_observation
from tests.support.plain_feed import group_by, simulate_request
from tests.support.tables import assert_rows, make_df, collect_rows


def get_observed_values(data, property_name):
    readings = plain.get_latest_readings(data["observations"], property_name)
    return {key: row["observed_value"] for key, row in readings.items()}


def error_ratio(rows, label_col, training_labels):
    """Return the Brier score relative to always predicting the training base rate."""
    base_rate = fmean(training_labels)
    squared_error = sum((row["probability"] - row[label_col]) ** 2 for row in rows)
    return squared_error / sum((base_rate - row[label_col]) ** 2 for row in rows)


def test_forecast_outperforms_persistence_baseline(spark, data, awkward):
    temperatures = get_observed_values(data, "air_temperature")
    expected = [
        {
            "wigos_id": station,
            "result_time": time,
            "actual": value,
            "baseline": previous_day_value,
        }
        for (station, time), value in temperatures.items()
        if time >= WEATHER_TRAINING_END
        and (station, time - timedelta(hours=6)) in temperatures
        if (previous_day_value := temperatures.get((station, time - timedelta(days=1))))
        is not None
    ]
    result_df = analytics.forecast_temperature(spark, data.path)
    assert_rows(result_df.drop("predicted"), expected)
    rows = collect_rows(result_df)
    assert all(plain.is_finite(row["predicted"]) for row in rows)
    if data is not awkward and len(rows) >= 200:
        model_mae, baseline_mae = (
            fmean(abs(row[column] - row["actual"]) for row in rows)
            for column in ("predicted", "baseline")
        )
        assert model_mae <= 0.95 * baseline_mae


def test_forecast_has_no_leakage_from_last_six_hours(spark, sample):
    observations_df = read_table(spark, sample.path, "observations")
    cutoff = WEATHER_TRAINING_END + timedelta(hours=12)
    shift = F.when(F.col("result_time") >= cutoff, 25).otherwise(0)
    perturbed_df = observations_df.withColumn(
        "observed_value", F.col("observed_value") + shift
    ).repartition(3)

    def collect_predictions(df):
        result_df = forecast(df, WEATHER_TRAINING_END).drop("actual")
        return sorted(
            result_df.filter(
                F.col("result_time") < cutoff + timedelta(hours=6)
            ).collect()
        )

    assert collect_predictions(perturbed_df) == collect_predictions(observations_df)


def test_precipitation_probabilities(spark, data, awkward):
    humidity = get_observed_values(data, "relative_humidity")
    pressure = get_observed_values(data, "sea_level_pressure")
    examples = [
        {"wigos_id": key[0], "result_time": key[1], "wet": amount != 0}
        for key, amount in get_observed_values(data, "precipitation").items()
        if key in humidity and key in pressure
    ]
    split = group_by(
        examples, lambda example: example["result_time"] < WEATHER_TRAINING_END
    )
    result_df = analytics.predict_precipitation(spark, data.path)
    assert_rows(result_df.drop("probability"), split[False])
    rows = collect_rows(result_df)
    assert all(0 <= row["probability"] <= 1 for row in rows)
    if data is not awkward and sum(row["wet"] for row in rows) >= 30:
        assert (
            error_ratio(rows, "wet", [example["wet"] for example in split[True]]) <= 0.8
        )


def test_mirror_failure_probabilities(spark, data, awkward):
    responses = data["mirror_responses"]
    examples = [
        row | {"failed": not simulate_request(data, row["url"])["ok"]}
        for row in responses
    ]
    split = group_by(
        examples, lambda example: example["requested_at"] < MIRROR_TRAINING_END
    )
    result_df = analytics.predict_mirror_failures(spark, data.path)
    assert_rows(result_df.drop("probability"), split[False])
    rows = collect_rows(result_df)
    assert all(0 <= row["probability"] <= 1 for row in rows)
    if len(rows) >= 200:
        assert (
            error_ratio(rows, "failed", [example["failed"] for example in split[True]])
            <= 0.95
        )


def test_failure_probability_has_no_leakage_from_current_or_later_requests(
    spark, sample
):
    responses_df = read_table(spark, sample.path, "mirror_responses")
    request_times = sorted(row["requested_at"] for row in sample["mirror_responses"])
    cutoff = request_times[-100]
    masked_status = F.when(F.col("requested_at") < cutoff, F.col("http_status"))

    def collect_probabilities(df):
        result_df = predict_failure_probabilities(df, MIRROR_TRAINING_END).drop(
            "failed"
        )
        through_cutoff_df = df.filter(F.col("requested_at") <= cutoff)
        return sorted(result_df.join(through_cutoff_df, "url", "semi").collect())

    assert collect_probabilities(
        responses_df.withColumn("http_status", masked_status)
    ) == collect_probabilities(responses_df)


def test_gradients_match_least_squares(spark, data):
    readings = plain.get_latest_readings(
        data["observations"], "air_temperature"
    ).values()
    valid_readings = [
        row
        for row in readings
        if plain.has_valid_coordinates(row) and plain.is_finite(row["altitude"])
    ]
    expected = []
    for day, rows in group_by(
        valid_readings, lambda row: row["result_time"].date()
    ).items():
        station_groups = group_by(rows, lambda row: row["wigos_id"]).values()
        terms = [
            [
                (1, r["altitude"] / 1000, abs(r["latitude"]), r["observed_value"])
                for r in group
            ]
            for group in station_groups
        ]
        points = np.array([np.mean(group, axis=0) for group in terms])
        coefficients, rss, rank, _ = np.linalg.lstsq(points[:, :3], points[:, 3])
        fit = [None] * 4
        if len(points) >= 10 and rank == 3:
            fit = [*coefficients.tolist(), float(np.sqrt(rss[0] / len(points)))]
        columns = (
            "report_date",
            "stations",
            "intercept",
            "per_km",
            "per_degree",
            "rmse",
        )
        expected.append(dict(zip(columns, (day, len(points), *fit))))
    assert_rows(analytics.fit_temperature_gradients(spark, data.path), expected)


@pytest.mark.parametrize("metres_per_degree", [0, 37.3])
def test_gradients_are_null_without_a_unique_fit(spark, metres_per_degree):
    rows = [
        make_observation(n, f"s{n}", START, float(n % 4))
        | {"latitude": 1.1 * n, "altitude": 0.1 + metres_per_degree * n}
        for n in range(12)
    ]
    fit = fit_daily_gradients(make_df(spark, "observations", rows)).first()
    assert fit[1:] == (12, None, None, None, None)


def test_climate_clusters(spark, data):
    series = {
        column: group_by(
            get_observed_values(data, property_name).items(), lambda item: item[0][0]
        )
        for column, property_name in MEANS.items()
    }
    expected = [
        {"wigos_id": station}
        | {
            column: fmean(value for _, value in by_station[station])
            for column, by_station in series.items()
        }
        for station in set.intersection(*map(set, series.values()))
    ]
    result_df = analytics.cluster_station_climates(spark, data.path)
    assert_rows(result_df.drop("cluster_no"), expected)
    rows = collect_rows(result_df)
    points = np.array([[row[column] for column in MEANS] for row in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row["cluster_no"] for row in rows])
    assert set(labels) == set(range(min(5, len(rows))))
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in sorted(set(labels))]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(rows)), labels].sum() <= 0.6 * (points**2).sum()
    )
    repartitioned_df = read_table(spark, data.path, "observations").repartition(5)
    assert_rows(cluster_stations(repartitioned_df), rows)


@pytest.mark.parametrize("distinct", [0, 1, 3])
def test_one_cluster_per_distinct_point_when_fewer_than_k(spark, distinct):
    rows = [
        make_observation(
            offset, f"s{station}", START, float(station % distinct), property_name
        )
        for offset, (station, property_name) in enumerate(
            product(range(4 * distinct), MEANS.values())
        )
    ]
    result = cluster_stations(make_df(spark, "observations", rows)).collect()
    assert {row.cluster_no for row in result} == set(range(distinct))
    assert len({(row.mean_wind, row.cluster_no) for row in result}) == distinct
