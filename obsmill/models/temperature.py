"""Six-hour temperature forecasts, and daily temperature gradients by altitude and latitude."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmill.analytics.readings import (
    STATION_AND_TIME,
    get_geolocated_temperatures,
    report_date,
    get_temperatures,
)
from obsmill.functions.columns import alias_columns
from obsmill.models.linear import clip_feature, fit_linear
from obsmill.sources.folders import materialize

LAG_HOURS = (6, 12, 18, 24, 30)
MAX_TEMPERATURE_CHANGE = 8

MIN_STATIONS_FOR_FIT = 10
# Thresholds below which a predictor is treated as constant, and two predictors as collinear.
MIN_VARIANCE = 1e-18
COLLINEARITY_TOLERANCE = 1e-12


def forecast(observations: DataFrame, train_before: datetime) -> DataFrame:
    """Train on readings before `train_before` and forecast the rest with a six-hour lead time.

    The baseline is the temperature 24 hours earlier, adjusted for changes since then and for the
    diurnal cycle at local solar time. Each example needs readings exactly 6 and 24 hours earlier.
    """
    # Explode each reading to its target timestamps to build all lag features in one shuffle.
    examples = (
        get_temperatures(observations, ["longitude"])
        .selectExpr("*", f"explode(array{(0, *LAG_HOURS)}) AS lag")
        .groupBy(
            "wigos_id", F.expr("timestampadd(HOUR, lag, result_time) AS result_time")
        )
        .agg(
            F.expr("max(if(lag = 0, temperature, NULL)) AS actual"),
            F.expr(
                "min_by(longitude, if(abs(longitude) <= 360, lag, NULL)) AS longitude"
            ),
            *(
                F.expr(f"max(if(lag = {lag}, temperature, NULL)) AS ago_{lag}")
                for lag in LAG_HOURS
            ),
        )
        .dropna(subset=["actual", "ago_6", "ago_24"])
    )
    examples = materialize(examples, "forecast-cases")
    solar_angle = (
        "radians(hour(result_time) * 15 + minute(result_time) / 4 + longitude)"
    )
    features = [
        clip_feature("ago_6 - ago_30", MAX_TEMPERATURE_CHANGE),
        *(
            clip_feature(f"ago_{lag} - ago_24", 2 * MAX_TEMPERATURE_CHANGE)
            for lag in (6, 12, 18)
        ),
        *(clip_feature(f"{trig_fn}({solar_angle})", 1) for trig_fn in ("sin", "cos")),
    ]
    is_training = F.col("result_time") < train_before
    label = clip_feature("actual - ago_24", MAX_TEMPERATURE_CHANGE)
    predicted_change = fit_linear(examples.filter(is_training), features, label)
    predictions = alias_columns(
        baseline=F.col("ago_24"), predicted=F.col("ago_24") + predicted_change
    )
    return examples.filter(~is_training).select(
        *STATION_AND_TIME, "actual", *predictions
    )


def fit_daily_gradients(observations: DataFrame) -> DataFrame:
    """Regress station mean temperature on altitude and |latitude| for each day by least squares.

    With two predictors the normal equations have a closed form, so all days are fitted by one
    aggregation. The coefficients are null with too few stations or no unique solution.
    """
    # t is temperature, h is altitude in kilometres and d is degrees from the equator.
    means = alias_columns(
        t=F.avg("temperature"), h=F.avg("altitude") / 1000, d=F.avg(F.abs("latitude"))
    )
    station_means = (
        get_geolocated_temperatures(observations)
        .groupBy(report_date(), "wigos_id")
        .agg(*means)
    )
    moments = station_means.groupBy("report_date").agg(
        F.count("*").alias("stations"),
        *(F.avg(name).alias(f"mean_{name}") for name in "thd"),
        *(F.covar_pop(*pair).alias(pair) for pair in ("hh", "dd", "hd", "ht", "dt")),
    )
    is_solvable = f"""stations >= {MIN_STATIONS_FOR_FIT} AND least(hh, dd) > {MIN_VARIANCE}
        AND hh * dd - hd * hd > {COLLINEARITY_TOLERANCE} * hh * dd"""
    coefficients = moments.selectExpr(
        "report_date",
        "stations",
        f"if({is_solvable}, hh * dd - hd * hd, NULL) AS determinant",
        "(ht * dd - dt * hd) / determinant AS per_km",
        "(dt * hh - ht * hd) / determinant AS per_degree",
        "mean_t - per_km * mean_h - per_degree * mean_d AS intercept",
    )
    # Compute residuals directly. Deriving them from the moments loses precision on a close fit.
    return (
        station_means.join(coefficients, "report_date")
        .groupBy("report_date", "stations", "intercept", "per_km", "per_degree")
        .agg(
            F.expr(
                "sqrt(avg(pow(t - intercept - per_km * h - per_degree * d, 2))) AS rmse"
            )
        )
    )
