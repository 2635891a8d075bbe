"""Snapshot expiration: find and remove table folders that readers no longer need."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsmill.functions.columns import floor_div
from obsmill.functions.times import HOUR, MINUTE, to_micros
from obsmill.operators.ordered import with_preceding_aggregate
from obsmill.schemas import STORED_FOLDER, TABLE_READER, to_ddl
from obsmill.sources.folders import Folder, materialize, scratch_scope
from obsmill.sources.stored import BatchTable

GRACE_PERIOD = HOUR
RETENTION = HOUR


def with_expiry_status(
    folders: DataFrame,
    readers: DataFrame,
    clock: datetime | None = None,
    grace_period: timedelta = GRACE_PERIOD,
) -> DataFrame:
    """Add `superseded_at`, `status` and `expired` columns to a folder listing.

    A folder is superseded by a later folder of the same table that covers its publication time and
    was published by `clock` (default: the latest write time). It stays `in_use` while a reader that
    opened the table between the two publications holds a lease. An unpublished folder is `writing`
    for `grace_period`, then `abandoned`.

    Finding the superseding folder and the reader are both forward as-of lookups. They use running
    minimums bucketed by table and minute, avoiding a self-join or a single-task sort per table.
    """
    now = folders.agg(F.max("written_at")).scalar() if clock is None else F.lit(clock)
    replacements = folders.filter(
        F.isnotnull("covers_until") & (F.col("published_at") <= now)
    )
    upper_bound_expr = "least(unix_micros(covers_until), unix_micros(published_at) - 1)"
    active_readers = readers.filter(
        F.isnull("lease_until") | (F.col("lease_until") > now)
    )
    annotated = _with_first_event_time(
        folders, replacements, upper_bound_expr, "published_at", "superseded_at"
    )
    annotated = materialize(annotated, "superseded")
    annotated = _with_first_event_time(
        annotated, active_readers, "unix_micros(opened_at)", "opened_at", "opened_at"
    )
    is_unpublished = F.isnull("published_at")
    status = (
        F.when(
            is_unpublished & (F.col("written_at") > now - F.lit(grace_period)),
            "writing",
        )
        .when(is_unpublished, "abandoned")
        .when(F.isnull("superseded_at"), "current")
        .when(F.expr("opened_at < superseded_at"), "in_use")
        .otherwise("superseded")
    )
    is_expired = F.col("status").isin("abandoned", "superseded")
    return (
        annotated.withColumn("status", status)
        .withColumn("expired", is_expired)
        .drop("opened_at")
    )


def expire_snapshots(
    spark: SparkSession,
    tables: Iterable[BatchTable],
    readers: DataFrame | None = None,
    retention: timedelta = RETENTION,
) -> list[str]:
    """Delete expired snapshots written by this run and return the paths of the other expired ones.

    A snapshot expires `retention` after it is superseded, unless one of `readers` still uses it.
    Readers identify a table by its folder URI. Snapshots from earlier runs are left to their owner.
    Folders are listed on the driver, so run this often enough to keep the listing small.
    """
    entries = [
        (table.folder.uri, *entry)
        for table in tables
        for entry in _list_table_folders(table)
    ]
    if not entries:
        return []
    rows = [
        (
            folder_id,
            table_name,
            folder.uri,
            None,
            None,
            timestamp,
            timestamp,
            timestamp if is_snapshot else None,
        )
        for folder_id, (table_name, folder, timestamp, is_snapshot) in enumerate(
            entries
        )
    ]
    listing = spark.createDataFrame(rows, to_ddl(STORED_FOLDER))
    readers = (
        spark.createDataFrame([], to_ddl(TABLE_READER)) if readers is None else readers
    )
    with scratch_scope(spark):
        statuses = with_expiry_status(listing, readers, datetime.now(UTC) - retention)
        expired_ids = sorted(
            row.folder_id for row in statuses.filter("expired").collect()
        )
    expired_folders = (entries[folder_id][1] for folder_id in expired_ids)
    return [folder.uri for folder in expired_folders if not folder.remove_if_own()]


def _list_table_folders(table: BatchTable) -> list[tuple[Folder, datetime, bool]]:
    """List a table's folders in batch order, each with its timestamp and a full-snapshot flag."""
    batch_folders = [
        (batch, table.batch_folder(batch), True) for batch in table.batches()
    ]
    if changes := table.changes:
        batch_folders += [
            (batch, changes.batch_folder(batch), False) for batch in changes.batches()
        ]
    entries = []
    timestamp = datetime.fromtimestamp(0, UTC)
    for _, folder, is_snapshot in sorted(batch_folders, key=lambda entry: entry[0]):
        # File system timestamps may be coarse, so force them to increase in batch order.
        modified_at = datetime.fromtimestamp(folder.modified_ms() / 1000, UTC)
        timestamp = max(modified_at, timestamp + timedelta(microseconds=1))
        entries.append((folder, timestamp, is_snapshot))
    return entries


def _with_first_event_time(
    folders: DataFrame,
    events: DataFrame,
    upper_bound_expr: str,
    time_column: str,
    output_column: str,
) -> DataFrame:
    """Add the earliest `time_column` of each folder's matching events as `output_column`.

    An event matches if it belongs to the same table and its `upper_bound_expr` is at or after the
    folder's publication time.
    """
    timeline = folders.selectExpr(
        "*", "unix_micros(coalesce(published_at, written_at)) AS reach"
    )
    timeline = timeline.unionByName(
        events.selectExpr(
            "table_name", f"{upper_bound_expr} AS reach", f"{time_column} AS event_time"
        ),
        allowMissingColumns=True,
    )
    bucket = floor_div(-F.col("reach"), to_micros(MINUTE))
    order_by = [F.desc("reach"), F.isnull("event_time")]
    return (
        with_preceding_aggregate(
            timeline, ["table_name"], bucket, order_by, F.min, "event_time"
        )
        .filter("event_time IS NULL")
        .selectExpr(
            *folders.columns,
            f"if(published_at IS NULL, NULL, preceding) AS {output_column}",
        )
    )
