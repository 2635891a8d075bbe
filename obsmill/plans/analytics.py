"""Analytics and modelling jobs over the stored observations."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from obsmill.analytics import (
    areas,
    buddies,
    grids,
    neighbours,
    sensors,
    sites,
    stations,
    temperature,
    weather,
)
from obsmill.analytics.readings import get_latest_station_positions, pivot_readings
from obsmill.models.climates import cluster_stations
from obsmill.models.mirror_failures import predict_failure_probabilities
from obsmill.models.precipitation import predict_precipitation_probabilities
from obsmill.models.temperature import fit_daily_gradients, forecast
from obsmill.plans.inputs import read_stored_observations
from obsmill.sources.tables import read_for_parsing, read_table

MAIN_PROPERTIES = (
    "air_temperature",
    "dewpoint_temperature",
    "relative_humidity",
    "station_pressure",
    "sea_level_pressure",
    "wind_direction",
    "wind_speed",
    "visibility",
)
# Training cutoffs: models are trained on earlier data and score the rest.
WEATHER_TRAINING_END = datetime(2024, 3, 1, tzinfo=UTC)
MIRROR_TRAINING_END = datetime(2024, 3, 9, tzinfo=UTC)


def station_position_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 station dimension with a new version for each position change."""
    return stations.build_position_history(read_stored_observations(spark, data_dir))


def station_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily station coverage of the four six-hour periods, including days with no reports."""
    return stations.compute_availability(read_stored_observations(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each station's reports, relative to its typical reporting interval."""
    return stations.find_reporting_gaps(read_stored_observations(spark, data_dir))


def station_id_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the IDs that refer to the same station across any number of ID changes."""
    return stations.group_station_ids(read_stored_observations(spark, data_dir))


def station_site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into sites by transitively linking those up to 10 km apart."""
    return sites.cluster_stations_into_sites(
        get_latest_station_positions(read_stored_observations(spark, data_dir))
    )


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's five nearest neighbours within 300 km."""
    return neighbours.find_nearest_stations(
        get_latest_station_positions(read_stored_observations(spark, data_dir))
    )


def stations_in_notice_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the known stations inside the area of each Polygon notification."""
    polygons_df = areas.extract_polygons(
        read_for_parsing(spark, data_dir, "notification_log")
    )
    return areas.join_stations_to_areas(
        polygons_df,
        get_latest_station_positions(read_stored_observations(spark, data_dir)),
    )


def wide_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the main measurements into columns, with one row per station and time."""
    return pivot_readings(read_stored_observations(spark, data_dir), MAIN_PROPERTIES)


def daily_temperature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily min, max and mean temperature per station, and rank stations within each day."""
    return temperature.compute_daily_summary(read_stored_observations(spark, data_dir))


def hourly_temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each station's temperature to whole hours, interpolating short gaps."""
    return temperature.interpolate_hourly(read_stored_observations(spark, data_dir))


def temperature_quality_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add range, spike and dew point flags to each temperature, plus the preceding day's mean."""
    return temperature.add_quality_flags(read_stored_observations(spark, data_dir))


def temperature_buddy_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each temperature with the median of simultaneous readings within 100 km."""
    return buddies.buddy_check(read_stored_observations(spark, data_dir))


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a sensor repeatedly reported exactly the same value."""
    return sensors.find_stuck_periods(read_stored_observations(spark, data_dir))


def clipped_station_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and spread per station and property, clipping outliers until convergence."""
    return sensors.compute_clipped_statistics(read_stored_observations(spark, data_dir))


def precipitation_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily precipitation per station without double-counting nested periods."""
    return weather.compute_precipitation_totals(
        read_stored_observations(spark, data_dir)
    )


def wind_roses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wind frequency and speed per station for each of twelve direction sectors."""
    return weather.wind_roses(read_stored_observations(spark, data_dir))


def present_weather_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily frequency of each reported weather type."""
    codes_df = read_table(spark, data_dir, "bufr_codes")
    return weather.compute_present_weather_frequency(
        read_stored_observations(spark, data_dir), codes_df
    )


def rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track precipitation areas across space and time."""
    return weather.find_rain_systems(read_stored_observations(spark, data_dir))


def grid_temperature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily mean temperature on a one-degree grid."""
    return grids.build_temperature_grid(read_stored_observations(spark, data_dir))


def fill_temperature_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the daily temperature grid up to five cells beyond those that contain stations."""
    return grids.fill_grid(grid_temperature_means(spark, data_dir))


def fit_temperature_gradients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit daily temperature gradients with respect to elevation and latitude."""
    return fit_daily_gradients(read_stored_observations(spark, data_dir))


def forecast_temperature(
    spark: SparkSession, data_dir: str, *, train_before: datetime = WEATHER_TRAINING_END
) -> DataFrame:
    """Return six-hour forecasts after the training cutoff, with actual and previous-day values."""
    return forecast(read_stored_observations(spark, data_dir), train_before)


def predict_precipitation(
    spark: SparkSession, data_dir: str, *, train_before: datetime = WEATHER_TRAINING_END
) -> DataFrame:
    """Predict the precipitation probability for each report after the training cutoff."""
    return predict_precipitation_probabilities(
        read_stored_observations(spark, data_dir), train_before
    )


def predict_mirror_failures(
    spark: SparkSession, data_dir: str, *, train_before: datetime = MIRROR_TRAINING_END
) -> DataFrame:
    """Predict the failure probability for each mirror request after the training cutoff."""
    return predict_failure_probabilities(
        read_table(spark, data_dir, "mirror_responses"), train_before
    )


def cluster_station_climates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into five climate groups by mean temperature, humidity and wind."""
    return cluster_stations(read_stored_observations(spark, data_dir))
