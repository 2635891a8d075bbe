"""Sensor health: stuck-value detection and sigma-clipped statistics."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmill.analytics.readings import get_latest_readings
from obsmill.functions.columns import snap_to_zero
from obsmill.functions.times import HOUR, seconds_between, slot_number
from obsmill.operators.ordered import find_consecutive_runs
from obsmill.session import register_module_by_value
from obsmill.sources.folders import materialize

register_module_by_value(__name__)

SENSOR_KEYS = ["wigos_id", "observed_property"]
SMOOTH_PROPERTIES = ("air_temperature", "dewpoint_temperature", "station_pressure")
CLIPPED_PROPERTIES = (*SMOOTH_PROPERTIES, "wind_speed")

CLIP_DEVIATIONS = 3
CLIP_TOLERANCE = 1e-6
VALUES_PER_ROW = 100_000


def find_stuck_periods(
    observations: DataFrame,
    properties: Sequence[str] = SMOOTH_PROPERTIES,
    min_readings: int = 4,
    min_duration: timedelta = 12 * HOUR,
) -> DataFrame:
    """Find periods in which a sensor kept reporting exactly the same value."""
    readings = get_latest_readings(observations, properties)
    hour = slot_number("result_time", HOUR)
    return (
        find_consecutive_runs(
            readings, SENSOR_KEYS, hour, ["result_time"], "observed_value"
        )
        .selectExpr(
            *SENSOR_KEYS,
            "run_first.result_time AS started_at",
            "run_last.result_time AS ended_at",
            "run_length AS readings",
            "observed_value AS stuck_value",
        )
        .filter(F.col("readings") >= min_readings)
        .filter(
            seconds_between("started_at", "ended_at") >= min_duration.total_seconds()
        )
    )


def compute_clipped_statistics(
    observations: DataFrame,
    properties: Sequence[str] = CLIPPED_PROPERTIES,
    values_per_row: int = VALUES_PER_ROW,
) -> DataFrame:
    """Compute each sensor's mean and standard deviation, sigma-clipping until no outliers remain.

    Readings are quantized, so a histogram of values is compact even for high-volume sensors. A
    sensor with at most `values_per_row` distinct values is clipped in a single task. Readings of
    higher-cardinality sensors stay distributed, with one aggregation per iteration.
    """
    readings = get_latest_readings(observations, properties).select(
        *SENSOR_KEYS, "observed_value"
    )
    value_counts = materialize(
        readings.groupBy(*SENSOR_KEYS, "observed_value").count(), "sensor-tallies"
    )
    sizes = value_counts.groupBy(*SENSOR_KEYS).agg(
        F.sum("count").alias("total"), F.count("*").alias("steps")
    )
    high_cardinality = materialize(
        sizes.filter(F.col("steps") > values_per_row).drop("steps"), "busy-sensors"
    )
    results = [
        _sigma_clip_in_tasks(
            value_counts.join(high_cardinality, SENSOR_KEYS, "left_anti")
        )
    ]
    if not high_cardinality.isEmpty():
        results += _sigma_clip_distributed(
            materialize(
                readings.join(high_cardinality, SENSOR_KEYS, "left_semi"), "busy"
            ),
            high_cardinality,
        )
    return reduce(DataFrame.unionByName, results).select(
        *SENSOR_KEYS,
        "kept",
        F.expr("total - kept AS removed"),
        "rounds",
        *(
            snap_to_zero(F.col(name)).alias(name)
            for name in ("mean_value", "deviation")
        ),
    )


def _sigma_clip(
    values: np.ndarray, counts: np.ndarray
) -> tuple[int, int, float, float]:
    """Sigma-clip a histogram and return (retained count, iterations, mean, standard deviation)."""
    iterations = 0
    while True:
        weights = counts / counts.sum()
        mean = (weights * values).sum()
        stddev = np.sqrt((weights * (values - mean) ** 2).sum())
        is_outlier = np.abs(values - mean) > CLIP_DEVIATIONS * stddev + CLIP_TOLERANCE
        if not is_outlier.any():
            return counts.sum(), iterations, mean, stddev
        values = values[~is_outlier]
        counts = counts[~is_outlier]
        iterations = iterations + 1


def _sigma_clip_in_tasks(value_counts: DataFrame) -> DataFrame:
    @F.arrow_udf("kept bigint, rounds int, mean_value double, deviation double")
    def clip(histograms: pa.Array) -> pa.Array:
        count_fields = {"kept": pa.int64(), "rounds": pa.int32()}
        result_type = pa.struct(
            {**count_fields, "mean_value": pa.float64(), "deviation": pa.float64()}
        )
        clipped = (
            _sigma_clip(*map(np.asarray, histogram.values.flatten()))
            for histogram in histograms
        )
        return pa.array(clipped, result_type)

    histogram = F.sort_array(F.collect_list(F.struct("observed_value", "count")))
    return (
        value_counts.groupBy(*SENSOR_KEYS)
        .agg(F.sum("count").alias("total"), histogram.alias("tally"))
        .select(*SENSOR_KEYS, "total", clip("tally").alias("result"))
        .select(*SENSOR_KEYS, "total", "result.*")
    )


def _sigma_clip_distributed(readings: DataFrame, sensors: DataFrame) -> list[DataFrame]:
    """Sigma-clip with one distributed aggregation per iteration.

    Retained values always form an interval, so only its bounds are carried between iterations.
    """
    bounds = sensors.selectExpr(
        "*", "double('-Infinity') AS low", "double('Infinity') AS high"
    )
    threshold = f"({CLIP_DEVIATIONS} * deviation + {CLIP_TOLERANCE})"
    has_converged = "low = least_kept AND high = greatest_kept"
    results = []
    while not bounds.isEmpty():
        inliers = readings.join(bounds, SENSOR_KEYS).filter(
            "observed_value BETWEEN low AND high"
        )
        summary = inliers.groupBy(*SENSOR_KEYS, "total").agg(
            F.count("*").alias("kept"),
            F.avg("observed_value").alias("mean_value"),
            F.stddev_pop("observed_value").alias("deviation"),
            F.min("observed_value").alias("least_kept"),
            F.max("observed_value").alias("greatest_kept"),
        )
        new_bounds = materialize(summary, "clipping").selectExpr(
            "*",
            f"{len(results)} AS rounds",
            f"greatest(least_kept, nanvl(mean_value - {threshold}, NULL)) AS low",
            f"least(greatest_kept, mean_value + {threshold}) AS high",
        )
        result_columns = ("total", "kept", "rounds", "mean_value", "deviation")
        results.append(
            new_bounds.filter(has_converged).select(*SENSOR_KEYS, *result_columns)
        )
        bounds = new_bounds.filter(f"NOT ({has_converged})").select(
            *SENSOR_KEYS, "total", "low", "high"
        )
    return results
