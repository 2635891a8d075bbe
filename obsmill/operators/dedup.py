"""Stage 2: reject invalid notifications and deduplicate by data id, keeping the earliest record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsmill.functions.columns import floor_div, alias_columns
from obsmill.functions.documents import parse_json
from obsmill.functions.json_text import with_member
from obsmill.operators.notifications import validate_notifications
from obsmill.operators.ordered import with_preceding_aggregate
from obsmill.operators.skew import SaltedGroups
from obsmill.operators.stage import Stage
from obsmill.schemas import POSITION_COLUMNS
from obsmill.sources.folders import materialize

POLL_SIZE = 50
OFFSETS_PER_BLOCK = 1 << 16

COUNTERS = {
    "invalid_messages_total": "count(reason)",
    "duplicate_messages_total": "sum(copies - 1)",
}
REPORT = {
    "data_id": "string",
    "partition_id": "bigint",
    "koffset": "bigint",
    "notice_id": "string",
    "pubtime": "string",
    "has_content": "boolean",
    "copies": "bigint",
    "cache_links": "array<string>",
}


def merge_duplicates(notifications_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the earliest record (`survivor`), `last_seen`, `copies` and all `cache_links` per key.

    Every aggregate is combined map-side and links are collected as a set, so each task shuffles
    one row of distinct links per key, regardless of the number of duplicates.
    """
    is_first_link = F.expr("coalesce(link_no, 0) = 0")
    sortable_record = F.struct("logged_at", *POSITION_COLUMNS, "record_json")
    return (
        notifications_df.select(
            "*", F.posexplode_outer("links").alias("link_no", "link")
        )
        .groupBy(*keys)
        .agg(
            F.min(F.when(is_first_link, sortable_record)).alias("survivor"),
            F.max("logged_at").alias("last_seen"),
            F.count_if(is_first_link).alias("copies"),
            F.sort_array(F.collect_set("link")).alias("cache_links"),
        )
    )


def with_cache_links() -> Column:
    """Return `record_json` with the `cache_links` column stored in the notification's `_meta`."""
    return with_member(
        F.col("record_json"), "cache_links", F.col("cache_links"), parent="_meta"
    )


def dedup_stage() -> Stage:
    """Build the stage that deduplicates its entire input: a full log or a streaming micro-batch."""

    def apply(log_df: DataFrame) -> DataFrame:
        is_valid = F.col("valid")
        # Give each invalid record a unique grouping key, so the log is read and validated once.
        invalid_record_key = F.when(~is_valid, F.struct(*POSITION_COLUMNS)).alias(
            "alone"
        )
        merged_df = merge_duplicates(
            validate_notifications(log_df), "valid", "data_id", invalid_record_key
        )
        deduplicated_df, notification = parse_json(merged_df.select("*", "survivor.*"))
        output_columns = alias_columns(
            record_key=F.col("data_id"),
            record_json=F.when(is_valid, with_cache_links()).otherwise(
                F.col("record_json")
            ),
            reason=F.when(~is_valid, "non valid"),
            notice_id=notification["id"].text(),
            pubtime=notification["properties"]["pubtime"].text(),
            has_content=notification["properties"]["content"].is_present(),
        )
        return deduplicated_df.select(
            *POSITION_COLUMNS,
            "logged_at",
            *output_columns,
            "data_id",
            "copies",
            "cache_links",
        )

    return Stage("validate", apply, COUNTERS)


def deduplicate_within_polls(
    log_df: DataFrame, poll_size: int = POLL_SIZE
) -> DataFrame:
    """Deduplicate only within each partition's polls of `poll_size` records, as a consumer would.

    `leaked` flags the remaining records that deduplicating the whole log would have removed.
    """
    validated_df = validate_notifications(log_df).select(
        *POSITION_COLUMNS, "valid", "data_id", "links"
    )
    numbered_df = with_preceding_aggregate(
        materialize(validated_df, "judged").withColumn("one", F.lit(1)),
        keys=["partition_id"],
        block=floor_div(F.col("koffset"), OFFSETS_PER_BLOCK),
        order=["koffset"],
        fold=F.sum,
        value="one",
    )
    poll_no = F.expr(f"coalesce(preceding, 0) div {poll_size}").alias("poll_no")
    # Each group is bounded by the poll size, so `collect_list` is safe here.
    distinct_links = F.array_distinct(F.flatten(F.collect_list("links")))
    deduplicated_df = (
        numbered_df.filter("valid")
        .groupBy("partition_id", poll_no, "data_id")
        .agg(
            F.min("koffset").alias("koffset"),
            F.count("*").alias("copies"),
            F.size(distinct_links).cast("bigint").alias("link_count"),
        )
    )
    position = F.struct(*POSITION_COLUMNS)
    data_id_groups = SaltedGroups(
        materialize(deduplicated_df, "polls"), ["data_id"], piece="poll_no"
    )
    is_missed_duplicate = (position != F.col("first")).alias("leaked")
    return data_id_groups.with_totals(first=(F.min, position)).select(
        *deduplicated_df.columns, is_missed_duplicate
    )
