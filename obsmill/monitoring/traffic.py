"""Traffic volume and data quality metrics for brokers and publishers."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmill.functions.text import topic_matches
from obsmill.functions.times import MINUTE, slot_number, slot_start
from obsmill.operators import ingest
from obsmill.operators.notifications import get_valid_notifications
from obsmill.schemas import POSITION_COLUMNS

OUTCOME_GROUPS = {
    "unreadable": ("empty", "bad_json"),
    "invalid": ("invalid",),
    "merged": ("merged",),
    "unavailable": ("no_mirror",),
    "corrupt": ("integrity_error",),
    "unusable": ("undecodable", "no_measurements", "no_position"),
    "stored": ("stored",),
}


def count_subscription_matches(
    messages_df: DataFrame, patterns: Sequence[str]
) -> DataFrame:
    """Return traffic per topic and matching pattern, numbered from 1; 0 means no match."""
    topic_stats_df = messages_df.groupBy("topic").agg(
        F.count("*").alias("messages"),
        F.sum(F.length("payload")).alias("payload_bytes"),
    )
    pattern_numbers = (
        F.when(topic_matches(F.col("topic"), pattern), number)
        for number, pattern in enumerate(patterns, start=1)
    )
    matched_pattern_no = F.explode_outer(
        F.array_compact(F.array(*pattern_numbers))
    ).alias("pattern_no")
    return topic_stats_df.select(matched_pattern_no, *topic_stats_df.columns).fillna(
        {"pattern_no": 0}
    )


def compute_broker_throughput(
    messages_df: DataFrame,
    subscription: str = ingest.SURFACE_REPORTS_SUBSCRIPTION,
    window_size: timedelta = MINUTE,
) -> DataFrame:
    """Return the count and rate of messages forwarded by ingest, per broker and time window."""
    parsed_df, _ = ingest.read_messages(
        ingest.filter_by_subscription(messages_df, subscription)
    )
    window_start = slot_start(
        slot_number("received_at", window_size), window_size
    ).alias("window_start")
    return (
        parsed_df.filter(F.col("outcome").isin(*ingest.FORWARDED_OUTCOMES))
        .groupBy("broker", window_start)
        .agg(F.count("*").alias("messages"))
        .withColumn("per_second", F.col("messages") / window_size.total_seconds())
    )


def build_publisher_scorecard(outcomes_df: DataFrame) -> DataFrame:
    """Count message outcomes per topic and day. `yield_share` excludes merged duplicates."""
    outcome = F.col("fate")
    return (
        outcomes_df.groupBy("topic", F.to_date("received_at").alias("received_date"))
        .agg(
            F.count("*").alias("messages"),
            *(
                F.count_if(outcome.isin(*group)).alias(name)
                for name, group in OUTCOME_GROUPS.items()
            ),
            F.sum("stored_rows").alias("stored_rows"),
        )
        .withColumn("yield_share", F.expr("try_divide(stored, messages - merged)"))
    )


def find_checksum_conflicts(log_df: DataFrame) -> DataFrame:
    """Find data ids whose valid notifications announce different checksums.

    Deduplication keeps the earliest record, which may hide a later correction or have a less
    common checksum than other duplicates (`outvoted`).
    """
    notifications_df = get_valid_notifications(log_df).filter("method IS NOT NULL")
    # Unpivot each record into two rows to count checksums and publication times separately.
    unpivoted_df = notifications_df.selectExpr(
        "data_id",
        f"struct(logged_at, {', '.join(POSITION_COLUMNS)}) AS arrival",
        "stack(2, method, announced, NULL, pubtime) AS (method, choice)",
    )
    value_counts_df = unpivoted_df.groupBy("data_id", "method", "choice").agg(
        F.count("method").alias("votes"),
        F.expr("min(if(method IS NULL, NULL, arrival)) AS arrival"),
    )
    data_id_stats_df = value_counts_df.groupBy("data_id").agg(
        F.sum("votes").alias("copies"),
        F.count("method").alias("versions"),
        F.expr("count_if(method IS NULL) AS pubtimes"),
        F.min_by("votes", "arrival").alias("first_votes"),
        F.max("votes").alias("most_votes"),
    )
    return data_id_stats_df.filter("versions > 1").selectExpr(
        *("data_id", "copies", "versions", "pubtimes"),
        "if(pubtimes > 1, 'correction', 'conflict') AS kind",
        "first_votes",
        "most_votes > first_votes AS outvoted",
    )
