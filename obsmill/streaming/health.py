"""Streaming alert tables for content stage outcomes and inactive topics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsmill.functions.columns import alias_columns
from obsmill.functions.times import MINUTE, seconds_between, slot_number
from obsmill.operators.content import fetch_and_verify
from obsmill.operators.ordered import sessionize
from obsmill.sources.folders import Folder
from obsmill.sources.mirrors import Mirrors
from obsmill.sources.stored import BatchTable, PartitionedSnapshotTable
from obsmill.streaming.runner import StreamJob
from obsmill.streaming.upsert import upsert

OUTCOME_COUNT_SCHEMA = {
    "hour_start": "timestamp",
    "route": "string",
    "outcome": "string",
    "records": "bigint",
    "verified_bytes": "bigint",
}
ACTIVITY_PERIOD_SCHEMA = {
    "topic": "string",
    "first_seen": "timestamp",
    "last_seen": "timestamp",
    "resumed_at": "timestamp",
    "silent_s": "double",
}


class ContentHealth(StreamJob):
    """Counts download and verification outcomes by hour. Late records count in the hour logged."""

    def __init__(self, folder: Folder, mirrors: Mirrors):
        super().__init__(folder)
        self._mirrors = mirrors.for_small_batches()
        self._counts = PartitionedSnapshotTable(folder / "counts", OUTCOME_COUNT_SCHEMA)

    def process(self, df: DataFrame, batch: int) -> None:
        outcomes = fetch_and_verify(df, self._mirrors).selectExpr(
            "date_trunc('hour', logged_at) AS hour_start",
            "route",
            "outcome",
            "1L AS records",
            "coalesce(size_bytes, 0) AS verified_bytes",
        )
        totals = alias_columns(
            records=F.sum("records"), verified_bytes=F.sum("verified_bytes")
        )
        upsert(
            self._counts,
            outcomes,
            batch,
            slot=F.to_date("hour_start"),
            fold=lambda counts: counts.groupBy("hour_start", "route", "outcome").agg(
                *totals
            ),
        )

    def snapshot_tables(self) -> list[BatchTable]:
        return self._counts.snapshot_tables()

    def counts(self) -> DataFrame:
        return self._counts.read()


class TopicSilences(StreamJob):
    """Alerts on topics that receive no messages for longer than `max_gap`.

    The table stores each topic's activity sessions and the gap after each. It grows with the number
    of alerts rather than message volume. A late message merges into a session or starts a new one.
    """

    def __init__(self, folder: Folder, max_gap: timedelta = 5 * MINUTE):
        super().__init__(folder)
        self._limit = max_gap
        self._spells = BatchTable(folder / "spells", ACTIVITY_PERIOD_SCHEMA)

    def process(self, df: DataFrame, batch: int) -> None:
        new_spans = df.groupBy("topic", slot_number("received_at", self._limit)).agg(
            *alias_columns(
                first_seen=F.min("received_at"), last_seen=F.max("received_at")
            )
        )
        columns = ("topic", "first_seen", "last_seen")
        spans = new_spans.select(*columns).union(
            self._spells.latest(before=batch).select(*columns)
        )
        sessions = (
            sessionize(spans, ["topic"], self._limit)
            .groupBy("topic", "session_no")
            .agg(
                *alias_columns(
                    first_seen=F.min("first_seen"), last_seen=F.max("last_seen")
                )
            )
        )
        resumed_at = F.lead("first_seen").over(
            Window.partitionBy("topic").orderBy("session_no")
        )
        # Measure an ongoing gap up to the latest message across all topics.
        gap_end = F.coalesce("resumed_at", spans.agg(F.max("last_seen")).scalar())
        with_gaps = sessions.withColumn("resumed_at", resumed_at)
        with_gaps = with_gaps.withColumn(
            "silent_s", seconds_between("last_seen", gap_end)
        )
        self._spells.write(with_gaps.select(*ACTIVITY_PERIOD_SCHEMA), batch)

    def snapshot_tables(self) -> list[BatchTable]:
        return [self._spells]

    def alerts(self) -> DataFrame:
        """Return all gaps longer than `max_gap`; `resumed_at` is null while a gap is ongoing."""
        gaps = self._spells.latest().filter(
            F.col("silent_s") > self._limit.total_seconds()
        )
        return gaps.selectExpr(
            "topic", "last_seen AS silent_since", "resumed_at", "silent_s"
        )
