"""Session-based deduplication of notifications across micro-batches."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsmill.functions.columns import alias_columns
from obsmill.functions.times import HOUR, MINUTE, slot_number
from obsmill.operators.dedup import merge_duplicates, with_cache_links
from obsmill.operators.notifications import get_valid_notifications
from obsmill.operators.ordered import sessionize
from obsmill.schemas import LOG_RECORD
from obsmill.sources.folders import Folder, materialize
from obsmill.sources.stored import BatchTable, HourlyAppendTable
from obsmill.streaming.runner import StreamJob

SESSION_SCHEMA = {
    "data_id": "string",
    "survivor": "struct<logged_at:timestamp,partition_id:bigint,koffset:bigint,record_json:string>",
    "last_seen": "timestamp",
    "copies": "bigint",
    "cache_links": "array<string>",
}
# A session's copy count only increases, so these columns uniquely identify a session version.
VERSION_SCHEMA = {"partition_id": "bigint", "koffset": "bigint", "copies": "bigint"}


class DedupSessions(StreamJob):
    """Deduplicate notifications by data ID in session windows with an inactivity timeout of `gap`.

    A session stays open, including across restarts, until the latest log time passes its end by
    `gap` plus `allowed_lateness`. Its earliest record is then written to the survivor log with the
    cache links of all duplicates. A record that arrives after that reopens any sessions within
    `gap` of it: their survivors are retracted and replaced by one for the merged session. Each
    session therefore has exactly one current survivor.
    """

    def __init__(
        self,
        folder: Folder,
        gap: timedelta = 10 * MINUTE,
        allowed_lateness: timedelta = HOUR,
    ):
        super().__init__(folder)
        self._gap, self._patience = gap, allowed_lateness
        self._open = BatchTable(folder / "open", SESSION_SCHEMA)
        self._closed = HourlyAppendTable(
            folder / "closed", SESSION_SCHEMA | {"withdrawn": "boolean"}
        )
        self._survivors = BatchTable(
            folder / "output", LOG_RECORD | VERSION_SCHEMA, part="survivors"
        )
        self._withdrawn = BatchTable(
            folder / "output", VERSION_SCHEMA, part="withdrawn"
        )

    def process(self, rows: DataFrame, batch: int) -> None:
        # Micro-batches use even steps, reserving the following odd step for `finish`.
        step = 2 * batch
        if self._open.has(step):
            return
        time_bucket = slot_number("logged_at", self._gap).alias("slot")
        incoming = merge_duplicates(
            get_valid_notifications(rows), "data_id", time_bucket
        ).select(*SESSION_SCHEMA)
        incoming = materialize(incoming, "arrived")
        reopened = self._touched_by(incoming, step)
        partial_sessions = incoming.union(reopened).union(self._open.latest(step))
        sessions = materialize(self._stitched(partial_sessions), "sessions")
        max_log_time = sessions.agg(F.max("last_seen")).scalar()
        is_closed = (
            F.col("last_seen") + F.lit(self._gap + self._patience) < max_log_time
        )
        self._publish(sessions, is_closed, reopened, step)

    def finish(self) -> None:
        """Close all open sessions. Call once the stream has stopped and no more input is expected."""
        step = self._open.next_batch()
        if step % 2:
            self._publish(
                self._open.latest(), F.lit(True), self._open.latest().limit(0), step
            )

    def snapshot_tables(self) -> list[BatchTable]:
        return [self._open]

    def sessions(self) -> DataFrame:
        """Return all sessions, both open and closed."""
        closed = _get_active_versions(self._closed.read(before=self._open.next_batch()))
        return closed.union(self._open.latest()).selectExpr(
            "data_id",
            "survivor.logged_at AS first_seen",
            "last_seen",
            "copies",
            "survivor.partition_id",
            "survivor.koffset",
            "cache_links",
        )

    def survivors(self, closed_only: bool = False) -> DataFrame:
        """Return each session's current earliest record, as a log keyed by data ID."""
        published = self._survivors.read().join(
            self._withdrawn.read(), list(VERSION_SCHEMA), "left_anti"
        )
        current = (
            published
            if closed_only
            else published.unionByName(_to_log_records(self._open.latest()))
        )
        return current.select(*LOG_RECORD)

    def _stitched(self, partial_sessions: DataFrame) -> DataFrame:
        """Merge partial sessions that share a data ID and are within `gap` of each other."""
        intervals = partial_sessions.withColumn(
            "first_seen", F.col("survivor.logged_at")
        )
        aggregates = alias_columns(
            survivor=F.min("survivor"),
            last_seen=F.max("last_seen"),
            copies=F.sum("copies"),
            cache_links=F.sort_array(
                F.array_distinct(F.flatten(F.collect_list("cache_links")))
            ),
        )
        sessionized = sessionize(intervals, ["data_id"], self._gap)
        return (
            sessionized.groupBy("data_id", "session_no")
            .agg(*aggregates)
            .select(*SESSION_SCHEMA)
        )

    def _touched_by(self, incoming: DataFrame, step: int) -> DataFrame:
        """Return closed sessions within `gap` of an incoming partial session for the same data ID."""
        gap = F.lit(self._gap)
        range_columns = alias_columns(
            piece_id=F.col("data_id"),
            since=F.col("survivor.logged_at") - gap,
            until=F.col("last_seen") + gap,
        )
        ranges = incoming.select(*range_columns)
        join_condition = (
            "data_id = piece_id AND survivor.logged_at <= until AND last_seen >= since"
        )
        closed = self._closed.earlier(step, ranges, "since", "until")
        return _get_active_versions(
            closed.join(ranges, F.expr(join_condition), "left_semi")
        )

    def _publish(
        self, sessions: DataFrame, is_closed: Column, reopened: DataFrame, step: int
    ):
        """Write a step's output. Writing the open sessions commits it; until then, retries are safe."""
        closed = sessions.filter(is_closed)
        changelog = closed.withColumn("withdrawn", F.lit(False)).union(
            reopened.withColumn("withdrawn", F.lit(True))
        )
        self._closed.append(changelog, step, "survivor.logged_at", "last_seen")
        if not self._survivors.has(step):
            with self._survivors.staged(step) as staging:
                self._survivors.save(_to_log_records(closed), staging)
                self._withdrawn.save(
                    _to_log_records(reopened).select(*VERSION_SCHEMA), staging
                )
        self._open.write(sessions.filter(~is_closed), step)


def _get_active_versions(changelog: DataFrame) -> DataFrame:
    """Return closed, unretracted session versions, deduplicated across hourly partitions."""
    by_version = changelog.groupBy(
        "survivor.partition_id", "survivor.koffset", "copies"
    )
    deduplicated = by_version.agg(
        F.max(F.struct("withdrawn", *SESSION_SCHEMA)).alias("entry")
    )
    return (
        deduplicated.select("entry.*").filter("NOT withdrawn").select(*SESSION_SCHEMA)
    )


def _to_log_records(sessions: DataFrame) -> DataFrame:
    record_columns = {"record_key": F.col("data_id"), "record_json": with_cache_links()}
    return (
        sessions.select("*", "survivor.*")
        .withColumns(record_columns)
        .select(*LOG_RECORD, "copies")
    )
