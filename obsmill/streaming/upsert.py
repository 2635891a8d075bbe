"""Idempotent upserts of micro-batches into a partitioned snapshot table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame

from obsmill.sources.folders import materialize
from obsmill.sources.stored import PartitionedSnapshotTable


def upsert(
    table: PartitionedSnapshotTable,
    rows: DataFrame,
    batch: int,
    slot: Column,
    fold: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge `rows` into `table`, rewriting only the affected partitions.

    `fold` reduces rows in the table's schema to one per key, and must be associative and
    commutative. `slot` is a low-cardinality partition expression derived from that key, such as a
    date. Each batch reads the snapshot that precedes it, so a replay does not double-count.
    """
    changes = materialize(fold(rows), "changes")
    affected_partitions = [
        value for (value,) in changes.select(slot.cast("string")).distinct().collect()
    ]
    merged = fold(
        changes.unionByName(table.read(affected_partitions, before=batch))
    ).withColumn("slot", slot)
    table.revise(merged.hint("rebalance", "slot"), batch)
