"""Precipitation probability estimated from a station's other measurements."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmill.analytics.readings import STATION_AND_TIME, pivot_readings
from obsmill.models.linear import clip_feature, fit_logistic
from obsmill.sources.folders import materialize

REQUIRED_PROPERTIES = ["precipitation", "relative_humidity", "sea_level_pressure"]
OPTIONAL_PROPERTIES = ["air_temperature", "dewpoint_temperature", "wind_speed"]
STANDARD_PRESSURE_PA = 101_325


def predict_precipitation_probabilities(
    observations: DataFrame, train_before: datetime
) -> DataFrame:
    """Train on reports before `train_before` and predict the precipitation probability of the rest.

    Trace amounts count as wet. A gauge that consistently disagrees with the model should be checked.
    """
    examples = pivot_readings(
        observations, REQUIRED_PROPERTIES + OPTIONAL_PROPERTIES
    ).dropna(subset=REQUIRED_PROPERTIES)
    examples = materialize(
        examples.withColumn("wet", F.expr("precipitation != 0")), "gauge-cases"
    )
    humidity = clip_feature("(relative_humidity - 70) / 10", 7)
    pressure = clip_feature(f"(sea_level_pressure - {STANDARD_PRESSURE_PA}) / 1000", 6)
    features = [
        humidity,
        pressure,
        humidity * pressure,
        F.greatest(humidity, F.lit(0.0)),
        F.least(pressure, F.lit(0.0)),
        clip_feature("(air_temperature - dewpoint_temperature - 5) / 5", 3),
        clip_feature("(wind_speed - 5) / 5", 4),
    ]
    is_training = F.col("result_time") < train_before
    probability = fit_logistic(examples.filter(is_training), features, F.col("wet"))
    return examples.filter(~is_training).select(
        *STATION_AND_TIME, "wet", probability.alias("probability")
    )
