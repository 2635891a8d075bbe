"""Notification latency and consistency with the stored reports."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmill.functions.columns import is_finite, alias_columns, not_null
from obsmill.functions.times import seconds_between
from obsmill.operators.ordered import log_scale_bucket, with_preceding_aggregate

DELIVERY_COLUMNS = (
    "meta_topic",
    "notification_data_id",
    "result_time",
    "notification_pubtime",
    "meta_time_received",
)
PERCENTILES = {"median_s": 50, "p95_s": 95}


def compute_lag_percentiles(observations: DataFrame) -> DataFrame:
    """Compute exact percentiles of the publish, receive and process lags for each topic.

    Spark's built-in exact percentile holds a whole group in one task's memory, and the feed can be
    heavily skewed towards one topic. The lags are ranked in buckets instead.
    """
    group_keys = ["meta_topic", "leg"]
    stage_lags = {
        "publish": seconds_between("result_time", "notification_pubtime"),
        "receive": seconds_between("notification_pubtime", "meta_time_received"),
        "process": seconds_between("meta_time_received", "logged_at"),
    }
    lag_counts = (
        observations.filter(not_null(*DELIVERY_COLUMNS))
        .groupBy(*DELIVERY_COLUMNS)
        .agg(F.timestamp_millis(F.min("ktimestamp")).alias("logged_at"))
        .unpivot("meta_topic", alias_columns(**stage_lags), "leg", "lag_s")
        .groupBy(*group_keys, "lag_s")
        .agg(F.count("*").alias("times"))
    )
    totals = lag_counts.groupBy(*group_keys).agg(
        *alias_columns(deliveries=F.sum("times"), max_s=F.max("lag_s"))
    )
    ranked = with_preceding_aggregate(
        lag_counts,
        group_keys,
        log_scale_bucket(F.col("lag_s")),
        ["lag_s"],
        F.sum,
        "times",
    )
    scaled_rank = "100 * (coalesce(preceding, 0) + times)"
    return (
        ranked.join(totals, group_keys)
        .groupBy(*group_keys)
        .agg(
            F.max("deliveries").alias("deliveries"),
            F.expr("sum(if(lag_s < 0, times, 0)) AS negative"),
            *(
                F.expr(
                    f"min(if({scaled_rank} >= {percentile} * deliveries, lag_s, NULL)) AS {name}"
                )
                for name, percentile in PERCENTILES.items()
            ),
            F.max("max_s").alias("max_s"),
        )
    )


def count_notification_mismatches(observations: DataFrame) -> DataFrame:
    """Count station id and timestamp mismatches between notifications and reports, per topic."""

    def normalise_id(column: str) -> str:
        return f"translate(trim({column}), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"

    station_match = f"""CASE
        WHEN (wigos_id != '' AND notification_wigos_id != '') IS NOT TRUE THEN 'unknown'
        WHEN wigos_id = notification_wigos_id THEN 'equal'
        WHEN {normalise_id("wigos_id")} = {normalise_id("notification_wigos_id")} THEN 'spelling'
        ELSE 'other' END"""
    distinct_pairs = observations.select(
        *("meta_topic", "notification_data_id", "wigos_id", "notification_wigos_id"),
        *("result_time", "notification_datetime"),
    ).distinct()
    time_gap = F.abs(seconds_between("result_time", "notification_datetime"))
    match_types = ("unknown", "equal", "spelling", "other")
    return (
        distinct_pairs.withColumns(
            {"station": F.expr(station_match), "gap_s": time_gap}
        )
        .groupBy("meta_topic")
        .agg(
            F.count("*").alias("cases"),
            *(
                F.expr(f"count_if(station = '{match_type}') AS station_{match_type}")
                for match_type in match_types
            ),
            F.expr("count_if(gap_s IS NULL) AS time_unknown"),
            F.expr("count_if(gap_s > 0) AS time_differs"),
            F.max("gap_s").alias("max_time_gap_s"),
        )
    )


def summarize_corrections(observations: DataFrame) -> DataFrame:
    """Summarize how often and by how much republished reports change each property's value.

    `longest_delay_s` indicates how long a value stays provisional. If one publication has several
    values for a property and period, as with cloud layers, the maximum is used.
    """
    key_columns = (
        "wigos_id",
        "result_time",
        "notification_data_id",
        "observed_property",
    )
    is_valid = not_null(*key_columns, "notification_pubtime") & is_finite(
        "observed_value"
    )
    republished = (
        observations.filter(is_valid & F.expr("notification_data_id != ''"))
        .groupBy(*key_columns, "phenomenon_time")
        .agg(
            F.expr(
                "min(struct(notification_pubtime AS at, -observed_value AS negated)) AS first"
            ),
            F.expr(
                "max(struct(notification_pubtime AS at, observed_value AS value)) AS last"
            ),
        )
        .filter("first.at < last.at")
    )
    abs_change = F.expr("abs(last.value + first.negated)")
    aggregations = alias_columns(
        republished=F.count("*"),
        changed=F.count_if(abs_change > 0),
        mean_change=F.avg(F.when(abs_change > 0, abs_change)),
        max_change=F.max(abs_change),
        longest_delay_s=F.max(
            F.when(abs_change > 0, seconds_between("first.at", "last.at"))
        ),
    )
    return republished.groupBy("observed_property").agg(*aggregations)
