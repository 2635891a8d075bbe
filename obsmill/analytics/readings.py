"""Deduplicated readings and station positions derived from the observation table.

The table keeps every delivery of a report. Analyses use only the latest row, by log timestamp and
then log position. Deduplication uses map-side partial aggregation, so each task shuffles a single
row per key regardless of the number of duplicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsmill.functions.columns import is_finite, not_null
from obsmill.functions.geo import is_valid_position

AIR_TEMPERATURE = "air_temperature"
STATION_AND_TIME = ["wigos_id", "result_time"]
POSITION_COLUMNS = ("latitude", "longitude", "altitude")


def get_latest_records(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the given columns of the latest record for each key."""
    latest = df.groupBy(*keys).agg(F.max(_recency_struct(*columns)).alias("newest"))
    return latest.select(*keys, *(f"newest.{name}" for name in columns))


def get_latest_readings(
    observations: DataFrame,
    properties: Sequence[str],
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Return the latest finite value per station, time and property, with `extra_columns`."""
    keys = [*STATION_AND_TIME, "observed_property"]
    return get_latest_records(
        _filter_valid_observations(observations, properties),
        keys,
        ["observed_value", *extra_columns],
    )


def pivot_readings(observations: DataFrame, properties: Sequence[str]) -> DataFrame:
    """Pivot to one row per station and time and one column per property, in a single shuffle."""
    value = _recency_struct("observed_value")
    property_col = F.col("observed_property")
    columns = (
        F.max(F.when(property_col == prop, value))["observed_value"].alias(prop)
        for prop in properties
    )
    return (
        _filter_valid_observations(observations, properties)
        .groupBy(*STATION_AND_TIME)
        .agg(*columns)
    )


def get_temperatures(
    observations: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return air temperature readings, with the value aliased as `temperature`."""
    readings = get_latest_readings(observations, [AIR_TEMPERATURE], extra_columns)
    return readings.selectExpr(
        *STATION_AND_TIME, "observed_value AS temperature", *extra_columns
    )


def get_geolocated_temperatures(observations: DataFrame) -> DataFrame:
    """Return temperature readings whose own row has a valid position and a finite altitude."""
    return get_temperatures(observations, POSITION_COLUMNS).filter(
        is_valid_position() & is_finite("altitude")
    )


def get_latest_station_positions(observations: DataFrame) -> DataFrame:
    """Return the latest valid position reported by each station."""
    geolocated = observations.filter(not_null("wigos_id") & is_valid_position())
    return get_latest_records(geolocated, ["wigos_id"], ["latitude", "longitude"])


def report_date() -> Column:
    return F.to_date("result_time").alias("report_date")


def _recency_struct(*columns: str) -> Column:
    return F.expr(f"struct(ktimestamp, partition_id, koffset, {', '.join(columns)})")


def _filter_valid_observations(
    observations: DataFrame, properties: Sequence[str]
) -> DataFrame:
    is_requested = F.col("observed_property").isin(*properties)
    return observations.filter(
        is_requested & not_null(*STATION_AND_TIME) & is_finite("observed_value")
    )
