"""Mirror latency, reliability and data integrity metrics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsmill.functions.payloads import DIGEST_METHODS, checksum
from obsmill.functions.text import link_host
from obsmill.functions.times import MINUTE, seconds_between, slot_number
from obsmill.operators.content import get_pending_downloads, read_payload_metadata
from obsmill.operators.downloads import download
from obsmill.operators.notifications import get_valid_notifications
from obsmill.operators.ordered import find_consecutive_runs
from obsmill.schemas import POSITION_COLUMNS
from obsmill.sources.mirrors import Mirrors, RecordedMirrors, is_request_successful


def responses_to_requests(responses_df: DataFrame) -> DataFrame:
    """Convert recorded responses to request rows: `url`, `host`, `requested_at` and `failed`."""
    failed = (~is_request_successful()).alias("failed")
    return responses_df.select(
        "url", link_host("url").alias("host"), "requested_at", failed
    )


def summarize_download_latency(attempts_df: DataFrame) -> DataFrame:
    """Return the count and total and mean latency of successful attempts, per host and overall."""
    host_stats_df = (
        attempts_df.filter("ok")
        .groupBy("host")
        .agg(
            F.count("*").alias("downloads"), F.sum("latency_ms").alias("latency_sum_ms")
        )
    )
    overall_df = host_stats_df.selectExpr(
        "'all'", "'*'", "coalesce(sum(downloads), 0)", "sum(latency_sum_ms)"
    )
    return (
        host_stats_df.selectExpr("'host' AS scope", "*")
        .union(overall_df)
        .withColumn("latency_mean_ms", F.try_divide("latency_sum_ms", "downloads"))
    )


def summarize_cache_reliability(log_df: DataFrame, mirrors: Mirrors) -> DataFrame:
    """Count required downloads and their attempts per hour; the ideal `attempt_mean` is 1."""
    pending_df = get_pending_downloads(log_df).select(
        *POSITION_COLUMNS, "logged_at", "links"
    )
    return (
        download(pending_df, mirrors)
        .groupBy(F.date_trunc("hour", "logged_at").alias("hour_start"))
        .agg(
            F.count("*").alias("wanted"),
            F.count("attempt_no").alias("succeeded"),
            F.sum("failed_tries").alias("failed_tries"),
            F.expr("coalesce(sum(attempt_no), 0) AS attempt_sum"),
            F.avg("attempt_no").alias("attempt_mean"),
        )
    )


def compare_mirror_coverage_and_lag(log_df: DataFrame) -> DataFrame:
    """Return the share of data ids that each host announces and its lag behind the fastest host."""
    announcements_df = (
        get_valid_notifications(log_df)
        .filter("data_id != ''")
        .select("data_id", "logged_at", F.explode_outer("links").alias("url"))
        .filter("url IS NOT NULL")
        .groupBy("data_id", link_host("url").alias("host"))
        .agg(F.min("logged_at").alias("announced_at"))
    )
    # Each data id now has one row per host, so duplicates cannot skew this window.
    data_id_window = Window.partitionBy("data_id")
    ranked_df = announcements_df.select(
        "host",
        seconds_between(
            F.min("announced_at").over(data_id_window), "announced_at"
        ).alias("lag_s"),
        F.count("*").over(data_id_window).alias("hosts"),
        F.row_number()
        .over(data_id_window.orderBy("announced_at", "host"))
        .alias("place"),
    )
    data_id_count = ranked_df.agg(F.expr("count_if(place = 1)")).scalar()
    host_stats_df = ranked_df.groupBy("host").agg(
        F.count("*").alias("announced"),
        F.expr("count_if(lag_s = 0) AS firsts"),
        F.expr("count_if(hosts = 1) AS sole"),
        F.avg("lag_s").alias("mean_lag_s"),
        F.max("lag_s").alias("max_lag_s"),
    )
    coverage = (F.col("announced") / data_id_count).alias("coverage")
    return host_stats_df.select(
        "host", "announced", coverage, "firsts", "sole", "mean_lag_s", "max_lag_s"
    )


def find_outages(
    responses_df: DataFrame,
    min_requests: int = 3,
    min_duration: timedelta = 30 * MINUTE,
) -> DataFrame:
    """Find runs of consecutive failed requests per host, with the time of the next request."""
    runs_df = find_consecutive_runs(
        responses_to_requests(responses_df),
        keys=["host"],
        block=slot_number("requested_at", 5 * MINUTE),
        order=["requested_at", "url"],
        value="failed",
    )
    return (
        runs_df.filter("failed")
        .selectExpr(
            "host",
            "run_first.requested_at AS started_at",
            "run_last.requested_at AS last_failed_at",
            "run_length AS failed_requests",
            "run_next.requested_at AS recovered_at",
        )
        .filter(F.col("failed_requests") >= min_requests)
        .filter(
            seconds_between("started_at", "last_failed_at")
            >= min_duration.total_seconds()
        )
    )


def audit_mirror_checksums(log_df: DataFrame, mirrors: RecordedMirrors) -> DataFrame:
    """Verify every link against its announced checksum to find hosts that serve corrupt data."""
    checks_df = (
        read_payload_metadata(log_df)
        .filter(F.col("method").isin(*DIGEST_METHODS) & F.isnotnull("announced"))
        .select(F.explode("links").alias("url"), "method", "announced")
        .distinct()
    )
    checksum_matches = checksum(F.col("body"), F.col("method")) == F.col("announced")
    return (
        mirrors.request_each(checks_df)
        .withColumn("matches", checksum_matches)
        .groupBy(link_host("url").alias("host"))
        .agg(
            F.count("*").alias("checks"),
            F.expr("count_if(latency_ms IS NULL) AS unlisted"),
            F.expr("count_if(latency_ms IS NOT NULL AND NOT ok) AS failed"),
            F.expr("count_if(matches) AS intact"),
            F.expr("count_if(NOT matches) AS altered"),
        )
        .withColumn("altered_share", F.expr("try_divide(altered, intact + altered)"))
    )
