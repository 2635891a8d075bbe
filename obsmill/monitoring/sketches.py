"""Single-pass estimates from mergeable sketches, for metrics too expensive to compute exactly."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmill.functions.columns import is_finite, not_null

# 2^14 registers give a standard error of 0.8%.
HLL_REGISTER_BITS = 14
QUANTILE_ACCURACY = 2000


def estimate_distinct_counts(observations_df: DataFrame) -> DataFrame:
    """Estimate distinct stations and data ids per topic and day, per topic and overall.

    The table is scanned once; the coarser grains merge the daily HyperLogLog sketches.
    """
    columns_by_metric = {"stations": "wigos_id", "data_ids": "notification_data_id"}
    daily_sketches_df = (
        observations_df.filter(not_null("meta_topic", "result_time"))
        .groupBy("meta_topic", F.to_date("result_time").alias("report_date"))
        .agg(
            F.count("*").alias("row_count"),
            # Prefix every value so that empty strings, which the sketch ignores, are counted.
            *(
                F.hll_sketch_agg(F.concat(F.lit("#"), column), HLL_REGISTER_BITS).alias(
                    metric
                )
                for metric, column in columns_by_metric.items()
            ),
        )
    )
    grain_sql = (
        "CASE grouping_id() WHEN 0 THEN 'topic_day' WHEN 1 THEN 'topic' ELSE 'all' END"
    )
    rollup_df = daily_sketches_df.rollup("meta_topic", "report_date").agg(
        F.expr(grain_sql).alias("grain"),
        F.sum("row_count").alias("row_count"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(metric)).alias(metric)
            for metric in columns_by_metric
        ),
    )
    return rollup_df.select(
        "grain", "meta_topic", "report_date", "row_count", *columns_by_metric
    )


def estimate_value_quantiles(
    observations_df: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate daily percentiles per property, with rank error at most 1/`QUANTILE_ACCURACY`."""
    probabilities = [percentile / 100 for percentile in percentiles]
    is_valid = not_null("observed_property", "result_time") & is_finite(
        "observed_value"
    )
    daily_quantiles_df = (
        observations_df.filter(is_valid)
        .groupBy("observed_property", F.to_date("result_time").alias("report_date"))
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx(
                "observed_value", probabilities, QUANTILE_ACCURACY
            ).alias("estimates"),
        )
    )
    estimates_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return daily_quantiles_df.select(
        "*", F.explode(estimates_by_percentile).alias("pct", "estimate")
    ).select("observed_property", "report_date", "pct", "value_count", "estimate")


def find_hot_keys(log_df: DataFrame, support: float = 0.002) -> DataFrame:
    """Find all keys whose share of the keyed records exceeds `support`, and none below half of it.

    Each task emits one fixed-size frequent-items sketch, which avoids a shuffle by key. The sketch
    error is under 3.5 / `max_items_tracked` of all records, which is less than the `support` / 4
    margin between the threshold and either bound.
    """
    max_keys = math.ceil(2 / support)
    max_items_tracked = math.ceil(20 / support)
    summary_df = log_df.filter("record_key IS NOT NULL").agg(
        F.count("*").alias("total_records"),
        F.expr(
            f"approx_top_k(record_key, {max_keys}, {max_items_tracked}) AS frequent"
        ),
    )
    key_counts_df = summary_df.selectExpr(
        "inline(frequent) AS (record_key, estimated_records)", "total_records"
    )
    return key_counts_df.filter(
        F.col("estimated_records") >= 0.75 * support * F.col("total_records")
    )
