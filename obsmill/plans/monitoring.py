"""Monitoring reports for brokers, publishers, mirrors and logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsmill.monitoring import deliveries, logs, mirrors, reports, sketches, traffic
from obsmill.operators.content import get_pending_downloads
from obsmill.operators.downloads import list_download_attempts
from obsmill.plans.inputs import load_recorded_mirrors, read_stored_observations
from obsmill.schemas import LOGS
from obsmill.sources.descriptors import DescriptorTables
from obsmill.sources.tables import read_for_parsing, read_table

CANDIDATE_SUBSCRIPTIONS = (
    "cache/a/wxnet/#",
    "cache/a/wxnet/+/+/data/core/weather/surface-based-observations/synop",
    "cache/a/wxnet/+/data/core/weather/surface-based-observations/synop",
    "origin/a/wxnet/+/data/#",
)


def subscription_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages per topic that match each candidate subscription."""
    messages = read_table(spark, data_dir, "raw_messages")
    return traffic.count_subscription_matches(messages, CANDIDATE_SUBSCRIPTIONS)


def broker_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message throughput per broker and minute."""
    return traffic.compute_broker_throughput(
        read_for_parsing(spark, data_dir, "raw_messages")
    )


def conflicting_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find data IDs whose duplicate notifications have conflicting checksums."""
    return traffic.find_checksum_conflicts(
        read_for_parsing(spark, data_dir, "notification_log")
    )


def download_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every download attempt for the pending notifications, including mirror failovers."""
    pending_downloads = get_pending_downloads(
        read_for_parsing(spark, data_dir, "pending_log")
    )
    return list_download_attempts(
        pending_downloads, load_recorded_mirrors(spark, data_dir)
    )


def download_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the latency of successful downloads, per mirror and overall."""
    return mirrors.summarize_download_latency(download_attempts(spark, data_dir))


def cache_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize attempts per download and downloads that never succeeded, by hour."""
    log = read_for_parsing(spark, data_dir, "pending_log")
    return mirrors.summarize_cache_reliability(
        log, load_recorded_mirrors(spark, data_dir)
    )


def mirror_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mirrors by feed coverage and lag behind the fastest mirror."""
    return mirrors.compare_mirror_coverage_and_lag(
        read_for_parsing(spark, data_dir, "notification_log")
    )


def mirror_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which every request to a mirror failed."""
    return mirrors.find_outages(read_table(spark, data_dir, "mirror_responses"))


def mirror_content_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each mirror serves content that doesn't match the notification's checksum."""
    log = read_for_parsing(spark, data_dir, "pending_log")
    return mirrors.audit_mirror_checksums(log, load_recorded_mirrors(spark, data_dir))


def delivery_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-topic lag percentiles from observation to publication, receipt and logging."""
    return deliveries.compute_lag_percentiles(read_stored_observations(spark, data_dir))


def notice_payload_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count station and time mismatches between notifications and reports, per topic."""
    return deliveries.count_notification_mismatches(
        read_stored_observations(spark, data_dir)
    )


def notice_position_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count station location mismatches between notifications and reports, per topic."""
    log = read_for_parsing(spark, data_dir, "content_log")
    return reports.count_position_mismatches(
        log, DescriptorTables.read(spark, data_dir, versions=True)
    )


def correction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the frequency, magnitude and delay of value corrections, per property."""
    return deliveries.summarize_corrections(read_stored_observations(spark, data_dir))


def unknown_descriptors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find descriptors that appear in reports but are missing from the descriptor tables."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("bufr_elements", "bufr_sequences")
    )
    return reports.find_unknown_descriptors(
        read_for_parsing(spark, data_dir, "content_log"), *tables
    )


def log_partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize partition skew for each log."""
    return logs.summarize_partition_balance(
        {name: read_table(spark, data_dir, name) for name in LOGS}
    )


def flat_field_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flat records that load with a null, by topic, column and cause."""
    return logs.count_null_causes(read_for_parsing(spark, data_dir, "observation_log"))


def approx_distinct_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct station and data ID counts per topic and day, per topic and overall."""
    return sketches.estimate_distinct_counts(read_stored_observations(spark, data_dir))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles for each property."""
    return sketches.estimate_value_quantiles(read_stored_observations(spark, data_dir))


def approx_flooding_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys in the notification log and estimate their counts."""
    return sketches.find_hot_keys(read_table(spark, data_dir, "notification_log"))
