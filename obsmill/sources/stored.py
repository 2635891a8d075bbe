"""File-based table layouts for output written in batches.

Each batch is committed under its batch ID and never rewritten, so replays are idempotent. Data is
stored as plain Parquet or ORC in Hive-style `name=value` partitions that any tool can read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from obsmill.functions.times import HOUR, slot_number
from obsmill.schemas import Schema, to_ddl
from obsmill.session import defaults
from obsmill.sources.folders import Folder

WRITE_OPTIONS = {
    "parquet": {"compression": "zstd"},
    # Dictionary-encoding strings doubles the write time and saves only 10% of the size after zstd.
    "orc": {"compression": "zstd", "orc.dictionary.key.threshold": "0"},
}
# Lets a task write to a few partitions concurrently instead of sorting its rows first.
UNSORTED_WRITES = {"spark.sql.maxConcurrentOutputFileWriters": "4"}


@dataclass(frozen=True)
class _Table:
    folder: Folder
    schema: Schema
    file_format: str = "parquet"
    # Partition columns, declared because the type of an all-null column cannot be inferred.
    partitions: Schema = field(default_factory=dict, kw_only=True)

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.file_format).options(
            **WRITE_OPTIONS[self.file_format]
        )

    def _load(self, folders: Sequence[Folder], **options: str) -> DataFrame:
        spark = self.folder.spark
        if not folders:
            columns = (
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in self.schema.items()
            )
            return spark.range(1).selectExpr(*columns).limit(0)
        reader = spark.read.schema(to_ddl({**self.schema, **self.partitions})).options(
            **options
        )
        return reader.load([path.uri for path in folders], self.file_format).select(
            *self.schema
        )


@dataclass(frozen=True)
class BatchTable(_Table):
    """Table stored as `<folder>/batch=N`, read as an append-only table or as per-batch snapshots.

    Tables that must be committed atomically share a folder, each as a `part` of every batch. A
    snapshot table may store the deltas between snapshots in a separate `changes` table.
    """

    part: str = ""
    changes: BatchTable | None = None

    def batches(self) -> list[int]:
        return sorted(
            int(_get_partition_value(child)) for child in self.folder.children("batch=")
        )

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def batch_folder(self, batch: int) -> Folder:
        return self.folder / f"batch={batch}"

    def has(self, batch: int) -> bool:
        return self.batch_folder(batch).exists()

    @contextmanager
    def staged(self, batch: int) -> Iterator[Folder]:
        """Yield a staging folder for `save`, and commit it as the batch if the block succeeds."""
        with self.folder.temporary_child() as staging:
            yield staging
            staging.publish_as(self.batch_folder(batch))

    def save(
        self, df: DataFrame, staging: Folder, partition_by: Sequence[str] = ()
    ) -> None:
        with defaults(df.sparkSession, UNSORTED_WRITES):
            self.writer(df).partitionBy(*partition_by).save((staging / self.part).uri)

    def write(
        self, df: DataFrame, batch: int, partition_by: Sequence[str] = ()
    ) -> None:
        """Commit `df` as a batch, unless a previous attempt already did."""
        if not self.has(batch):
            with self.staged(batch) as staging:
                self.save(df, staging, partition_by)

    def read(self, after: int = -1) -> DataFrame:
        """Read all batches, or those `after` an ID. A declared `batch` column gets the batch ID."""
        folders = [
            self.batch_folder(n) / self.part for n in self.batches() if n > after
        ]
        read_root = folders and after < 0 and not self.part
        return self._load(
            [self.folder] if read_root else folders, basePath=self.folder.uri
        )

    def read_batch(self, batch: int) -> DataFrame:
        return self._load([self.batch_folder(batch) / self.part])

    def latest_folders(self, before: int | None = None) -> list[Folder]:
        batch_ids = [
            batch for batch in self.batches() if before is None or batch < before
        ]
        return [self.batch_folder(batch) / self.part for batch in batch_ids[-1:]]

    def latest(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, optionally prior to batch `before`; empty if there is none."""
        return self._load(self.latest_folders(before))


class PartitionedSnapshotTable(_Table):
    """Snapshot table stored as `<folder>/slot=S/batch=N`, partitioned by e.g. day or hash bucket.

    Each batch writes new snapshots only for the partitions it affects.
    """

    def slots(self) -> list[str]:
        return [_get_partition_value(child) for child in self.folder.children("slot=")]

    def read(
        self, slots: Iterable[object] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the latest snapshots of the given partitions, optionally prior to batch `before`."""
        tables = map(self._snapshots, self.slots() if slots is None else slots)
        return self._load(
            [folder for table in tables for folder in table.latest_folders(before)]
        )

    def snapshot_tables(self) -> list[BatchTable]:
        return list(map(self._snapshots, self.slots()))

    def next_batch(self) -> int:
        return max((table.next_batch() for table in self.snapshot_tables()), default=0)

    def revise(self, df: DataFrame, batch: int) -> None:
        """Commit `df` as the new snapshot of each partition in its `slot` column."""
        with self.folder.temporary_child() as staging:
            self.writer(df).partitionBy("slot").save(staging.uri)
            for staged_partition in staging.children("slot="):
                snapshots = self._snapshots(_get_partition_value(staged_partition))
                snapshots.folder.create()
                if not snapshots.has(batch):
                    staged_partition.publish_as(snapshots.batch_folder(batch))

    def _snapshots(self, slot: object) -> BatchTable:
        return BatchTable(self.folder / f"slot={slot}", self.schema, self.file_format)


class HourlyAppendTable(PartitionedSnapshotTable):
    """Append-only table stored as `<folder>/slot=H/batch=N`, where H is hours since the epoch.

    Holds streaming state that never expires. Each batch reads only the hourly partitions it
    affects, so its cost doesn't grow with the history.
    """

    def append(
        self,
        df: DataFrame,
        batch: int,
        start: Column | str,
        end: Column | str | None = None,
    ) -> None:
        """Idempotently append each row to every hourly partition from `start` to `end`."""
        exploded = df.select(*self.schema, _explode_hour_slots(start, end))
        self.revise(exploded.hint("rebalance", "slot"), batch)

    def earlier(
        self,
        batch: int,
        df: DataFrame,
        start: Column | str,
        end: Column | str | None = None,
    ) -> DataFrame:
        """Read prior batches from the partitions spanning `start` to `end` of any row in `df`."""
        # Safe to collect: the number of distinct hours is bounded by the batch's time range.
        hours = (
            df.select(_explode_hour_slots(start, end)).distinct().collect()
            if batch
            else []
        )
        return self.read((hour.slot for hour in hours), before=batch)

    def read(
        self, slots: Iterable[object] | None = None, before: int | None = None
    ) -> DataFrame:
        tables = map(self._snapshots, self.slots() if slots is None else slots)
        batches = ((table, batch) for table in tables for batch in table.batches())
        return self._load(
            [t.batch_folder(n) for t, n in batches if before is None or n < before]
        )


def _explode_hour_slots(start: Column | str, end: Column | str | None) -> Column:
    first = slot_number(start, HOUR)
    last = slot_number(start if end is None else end, HOUR)
    return F.explode(F.sequence(first, last)).alias("slot")


def _get_partition_value(folder: Folder) -> str:
    return folder.name.partition("=")[2]
