"""Temperature series: daily summaries, hourly resampling and quality flags."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsmill.analytics.readings import (
    AIR_TEMPERATURE,
    STATION_AND_TIME,
    report_date,
    get_temperatures,
    pivot_readings,
)
from obsmill.functions.columns import is_true, alias_columns, snap_to_zero
from obsmill.functions.times import HOUR, seconds_between, slot_number, slot_start
from obsmill.operators.ordered import log_scale_bucket, with_preceding_aggregate
from obsmill.sources.folders import materialize

# Quality flag thresholds, in degrees Celsius.
PLAUSIBLE_RANGE = (-90, 60)
SPIKE_THRESHOLD = 10
DEWPOINT_TOLERANCE = 0.5

SPIKE_MAX_GAP = 6 * HOUR
TRAILING_HOURS = 24


def compute_daily_summary(observations: DataFrame) -> DataFrame:
    """Compute each station's daily min, max and mean, and rank each day's stations by their max."""
    daily_stats = (
        get_temperatures(observations)
        .groupBy("wigos_id", report_date())
        .agg(
            F.count("*").alias("readings"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
            snap_to_zero(F.avg("temperature")).alias("mean_temperature"),
            F.expr("min(struct(-temperature, result_time)).result_time AS time_of_max"),
        )
    )
    daily_stats = materialize(daily_stats, "station-days")
    warmer_counts = with_preceding_aggregate(
        daily_stats.groupBy("report_date", "max_temperature").count(),
        keys=["report_date"],
        block=log_scale_bucket(-F.col("max_temperature")),
        order=[F.desc("max_temperature")],
        fold=F.sum,
        value="count",
    )
    ranked = daily_stats.join(warmer_counts, ["report_date", "max_temperature"])
    return ranked.selectExpr(
        *daily_stats.columns, "coalesce(preceding, 0) + 1 AS warmth_rank"
    )


def interpolate_hourly(
    observations: DataFrame, max_gap: timedelta = 6 * HOUR
) -> DataFrame:
    """Resample to whole hours, interpolating linearly between readings at most `max_gap` apart."""
    gap = seconds_between("before.result_time", "head.result_time")
    can_interpolate = gap <= max_gap.total_seconds()
    # Each hour with readings generates a row for itself and for the empty hours preceding it.
    first_hour = F.when(
        can_interpolate, slot_number("before.result_time", HOUR) + 1
    ).otherwise(F.col("hour_no"))
    resampled = (
        _summarise_hours(get_temperatures(observations))
        .withColumn("filled_no", F.explode(F.sequence(first_hour, "hour_no")))
        .withColumn("hour_start", slot_start(F.col("filled_no"), HOUR))
    )
    is_exact = F.expr("hour_start = head.result_time")
    fraction = seconds_between("before.result_time", "hour_start") / gap
    delta = F.expr("head.temperature - before.temperature")
    interpolated = snap_to_zero(F.col("before.temperature") + delta * fraction)
    fields = alias_columns(
        temperature=F.when(is_exact, F.col("head.temperature")).otherwise(interpolated),
        interpolated=~is_exact,
    )
    return resampled.filter(is_exact | can_interpolate).select(
        "wigos_id", "hour_start", *fields
    )


def add_quality_flags(observations: DataFrame) -> DataFrame:
    """Flag implausible temperatures and add the mean of the 24 hours preceding each reading."""
    readings = pivot_readings(observations, [AIR_TEMPERATURE, "dewpoint_temperature"])
    readings = readings.toDF(*STATION_AND_TIME, "temperature", "dewpoint").filter(
        "temperature IS NOT NULL"
    )
    temperature = F.col("temperature")

    def delta_from(adjacent_col: str) -> Column:
        gap = F.abs(seconds_between(f"{adjacent_col}.result_time", "result_time"))
        delta = F.round(temperature - F.col(f"{adjacent_col}.temperature"), 2)
        return F.when(gap <= SPIKE_MAX_GAP.total_seconds(), delta)

    previous_delta = delta_from("previous")
    next_delta = delta_from("next")
    is_peak = (previous_delta > SPIKE_THRESHOLD) & (next_delta > SPIKE_THRESHOLD)
    is_dip = (previous_delta < -SPIKE_THRESHOLD) & (next_delta < -SPIKE_THRESHOLD)
    flags = alias_columns(
        out_of_range=~temperature.between(*PLAUSIBLE_RANGE),
        spike=is_true(is_peak | is_dip),
        below_dewpoint=is_true(
            F.round(F.col("dewpoint") - temperature, 2) > DEWPOINT_TOLERANCE
        ),
        trailing_mean=snap_to_zero(F.try_divide("trailing_sum", "trailing_count")),
    )
    enriched = _with_window_context(materialize(readings, "temperatures"))
    return enriched.select(*STATION_AND_TIME, "temperature", *flags)


def _summarise_hours(readings: DataFrame) -> DataFrame:
    """Summarise each hour in which a station has readings.

    `head` is the hour's first reading, `before` and `after` are the nearest readings outside it,
    and `inner_sum` and `inner_count` cover the preceding 23 hours. The windows process at most 24
    rows per station and day, regardless of reporting frequency.
    """
    point = F.struct("result_time", "temperature")
    hourly_stats = readings.groupBy(
        "wigos_id", slot_number("result_time", HOUR).alias("hour_no")
    ).agg(
        *alias_columns(
            head=F.min(point),
            tail=F.max(point),
            total=F.sum("temperature"),
            size=F.count("*"),
        )
    )
    window = Window.partitionBy("wigos_id").orderBy("hour_no")
    trailing_window = window.rangeBetween(1 - TRAILING_HOURS, -1)
    context_columns = alias_columns(
        before=F.lag("tail").over(window),
        after=F.lead("head").over(window),
        inner_sum=F.sum("total").over(trailing_window),
        inner_count=F.sum("size").over(trailing_window),
    )
    return hourly_stats.select("wigos_id", "hour_no", "head", *context_columns)


def _with_window_context(readings: DataFrame) -> DataFrame:
    """Add `previous`, `next`, `trailing_sum` and `trailing_count`, using hourly window partitions.

    The 24 hours before a reading consist of the end of the same hour a day earlier, 23 full hours
    and the start of its own hour. Each reading is therefore duplicated 24 hours later, so two
    running sums within the hour replace a sliding frame, whose cost would be quadratic in the
    reporting rate.
    """
    shifted_time = f"result_time + INTERVAL {TRAILING_HOURS} HOURS"
    exploded = (
        readings.selectExpr("*", "explode(array(true, false)) AS own")
        .withColumn("result_time", F.expr(f"if(own, result_time, {shifted_time})"))
        .withColumn("hour_no", slot_number("result_time", HOUR))
    )
    hour_window = Window.partitionBy("wigos_id", "hour_no")
    preceding = hour_window.orderBy("result_time", F.desc("own")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    following = hour_window.orderBy(F.desc("result_time"), "own").rowsBetween(
        Window.unboundedPreceding, -1
    )
    point = F.expr("if(own, struct(result_time, temperature), NULL)")
    value = F.expr("if(own, temperature, NULL)")
    shifted_value = F.expr("if(own, NULL, temperature)")

    def aggregate_trailing(
        agg_func: Callable[[Column], Column], full_hours_col: str
    ) -> Column:
        parts = (
            agg_func(shifted_value).over(following),
            F.col(full_hours_col),
            agg_func(value).over(preceding),
        )
        return sum(F.zeroifnull(part) for part in parts)

    context_columns = {
        "previous": F.coalesce(
            F.last(point, ignorenulls=True).over(preceding), "before"
        ),
        "next": F.coalesce(F.last(point, ignorenulls=True).over(following), "after"),
        "trailing_sum": aggregate_trailing(F.sum, "inner_sum"),
        "trailing_count": aggregate_trailing(F.count, "inner_count"),
    }
    return (
        exploded.join(_summarise_hours(readings), ["wigos_id", "hour_no"])
        .withColumns(context_columns)
        .filter("own")
    )
