"""Stage 6: append the flattened log to an ORC table with exactly-once semantics."""

from __future__ import annotations

from contextlib import AbstractContextManager
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmill.functions.times import clock_time
from obsmill.operators.flatten import read_flat_records
from obsmill.schemas import LOAD_OFFSET, LOG_RECORD, OBSERVATION, POSITION_COLUMNS
from obsmill.sources.folders import Folder, cached, scratch_scope
from obsmill.sources.leases import LeaseHeldError, hold_lease
from obsmill.sources.stored import BatchTable
from obsmill.sources.tables import repartition_if_needed
from obsmill.warehouse.catalog import Catalog
from obsmill.warehouse.offsets import (
    advance_marks,
    filter_beyond_marks,
    get_initial_marks,
    filter_within_marks,
)
from obsmill.warehouse.positions import find_missing_records

LEASE_DURATION = timedelta(minutes=10)
DATE_PARTITION_SCHEMA = {"result_date": "date"}


class Warehouse:
    """An observation table, its quarantine table and its offset high-water marks, under one folder.

    A load first saves its target marks as a write-ahead intent, then publishes the rows up to those
    marks, and finally commits by renaming the intent into the offset table. If it is interrupted at
    any step, the next load finds the intent and completes the same offset range.

    `history` is an external table of observations. It is read in place and never modified.
    The warehouse's own rows and marks are registered as tables in `database`, updated on each load.
    """

    def __init__(
        self,
        folder: Folder,
        history: DataFrame | None = None,
        lease: timedelta = LEASE_DURATION,
        database: str | None = None,
    ):
        self.folder = folder
        self.rows = BatchTable(
            folder / "observations",
            OBSERVATION,
            "orc",
            partitions=DATE_PARTITION_SCHEMA,
        )
        self.quarantine = BatchTable(folder / "quarantine", LOG_RECORD)
        self.offsets = BatchTable(folder / "offsets", LOAD_OFFSET)
        self.catalog = Catalog(folder, self.rows, self.offsets, database)
        self.stream_folder = folder / "stream"
        self._intents = BatchTable(folder / "intents", LOAD_OFFSET)
        self._history = history
        self._lease = lease

    def observations(self) -> DataFrame:
        loaded = self.rows.read()
        return loaded if self._history is None else self._history.unionByName(loaded)

    def marks(self) -> DataFrame:
        return self.offsets.latest()

    def has_unfinished_load(self) -> bool:
        return self._intents.has(self.offsets.next_batch())

    def snapshot_tables(self) -> list[BatchTable]:
        return [self.offsets]

    def set_marks(
        self, marks: DataFrame, observations: DataFrame | None = None
    ) -> None:
        """Import the high-water marks, and optionally the rows, of an externally loaded table."""
        with self.exclusive():
            batch = self.offsets.next_batch()
            if observations is not None:
                self._store(observations, batch)
            self.publish_marks(marks, batch)

    def declare(self, log: DataFrame) -> None:
        """Register the log view and an existing warehouse's tables in this session's catalog."""
        self.catalog.name_log(log)
        self.publish_marks(self.marks(), self.offsets.next_batch() - 1)

    def publish_marks(self, marks: DataFrame, batch: int) -> None:
        """Commit a batch: register its partitions in the catalog, then update the high-water marks."""
        self.catalog.add_rows(batch)
        self.offsets.write(marks, batch)
        self.catalog.show_marks(batch)

    def set_up(self, log: DataFrame, clock: datetime | None = None) -> None:
        """Register the typed log view, create missing tables, and set the marks to the log's start.

        On an existing warehouse this resets the offsets. Stored rows are retained, and the next
        load rescans the whole log and appends only the positions missing from the table.
        """
        self.catalog.name_log(log)
        with self.exclusive():
            batch = self.offsets.next_batch()
            self._reset_marker(batch).create()
            self.publish_marks(
                get_initial_marks(log).withColumn("insert_time", clock_time(clock)),
                batch,
            )

    def load(self, log: DataFrame, clock: datetime | None = None) -> int:
        """Append records past the high-water marks, advance the marks, and return the batch ID."""
        with self.exclusive(), scratch_scope(self.folder.spark):
            batch = self.offsets.next_batch()
            if self.has_unfinished_load():
                self._complete(filter_beyond_marks(log, self.marks()), batch)
                batch += 1
            marks = self.marks()
            new_records = filter_beyond_marks(log, marks)
            target_marks = advance_marks(marks, new_records).withColumn(
                "insert_time", clock_time(clock)
            )
            self._intents.write(target_marks, batch)
            self._complete(new_records, batch)
        return batch

    def append(self, records: DataFrame, batch: int, since: int) -> None:
        """Write log records as a batch, and quarantine those that aren't JSON objects.

        `since` is the batch ID of the high-water marks that the records were filtered against.
        """
        records = repartition_if_needed(records)
        if self._reset_marker(since).exists():
            stored = self.observations()
            quarantined = self.quarantine.read()
            existing_positions = stored.select(*POSITION_COLUMNS).union(
                quarantined.select(*POSITION_COLUMNS)
            )
            records = find_missing_records(existing_positions, records)
        parsed = read_flat_records(records).selectExpr(
            *OBSERVATION,
            f"if(readable, NULL, struct({', '.join(LOG_RECORD)})) AS rejected",
        )
        with cached(parsed):
            self._store(parsed.filter("rejected IS NULL").drop("rejected"), batch)
            self.quarantine.write(
                parsed.filter("rejected IS NOT NULL").select("rejected.*"), batch
            )

    def exclusive(self) -> AbstractContextManager[None]:
        """Hold the write lease for a `with` block. Raise `LeaseHeldError` if another writer exists."""
        if self.stream_folder.exists():
            raise LeaseHeldError(f"a stream loads {self.folder.uri}")
        return hold_lease(self.folder / "leases", self._lease)

    def _complete(self, new_records: DataFrame, batch: int) -> None:
        self.append(
            filter_within_marks(new_records, self._intents.read_batch(batch)),
            batch,
            since=batch - 1,
        )
        self.catalog.add_rows(batch)
        self.offsets.folder.create()
        self._intents.batch_folder(batch).publish_as(self.offsets.batch_folder(batch))
        self.catalog.show_marks(batch)

    def _store(self, observations: DataFrame, batch: int) -> None:
        with_date = observations.withColumn("result_date", F.to_date("result_time"))
        self.rows.write(with_date, batch, partition_by=list(DATE_PARTITION_SCHEMA))

    def _reset_marker(self, batch: int) -> Folder:
        return self.folder / "resets" / str(batch)
