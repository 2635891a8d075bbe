"""Helpers for starting, awaiting and stopping streaming queries."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from obsmill.operators.ordered import with_preceding_aggregate
from obsmill.operators.stage import Stage, run_stage
from obsmill.sources.folders import Folder, create_scratch_folder, scratch_scope
from obsmill.sources.logs import LogSink
from obsmill.sources.stored import BatchTable
from obsmill.sources.tables import repartition_if_needed
from obsmill.warehouse.expiry import RETENTION, expire_snapshots

# Micro-batch schedule, as keyword arguments for `DataStreamWriter.trigger`.
Trigger = Mapping[str, object]
EVERY_MINUTE: Trigger = {"processingTime": "1 minute"}
AVAILABLE_NOW: Trigger = {"availableNow": True}


def build_trigger(every: str | None) -> Trigger:
    """Return a processing-time trigger for `every` (e.g. `1 minute`), or available-now if unset."""
    return {"processingTime": every} if every else AVAILABLE_NOW


def start(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], object],
    checkpoint: Folder,
    trigger: Trigger = EVERY_MINUTE,
    snapshot_tables: Callable[[], Iterable[BatchTable]] = list,
) -> StreamingQuery:
    """Start a query that calls `handle` sequentially with each micro-batch and its ID.

    Progress is stored in `checkpoint`. After a restart, the last uncommitted batch is replayed with
    the same ID and rows, so `handle` must be idempotent.
    Superseded snapshots in `snapshot_tables` are expired periodically.
    """
    last_expiry_time = time.monotonic()

    def handle_with_cleanup(rows: DataFrame, batch: int) -> None:
        nonlocal last_expiry_time
        # All earlier batches are committed by now, so no replay will need an old snapshot.
        if time.monotonic() - last_expiry_time > RETENTION.total_seconds():
            expire_snapshots(checkpoint.spark, snapshot_tables(), retention=RETENTION)
            last_expiry_time = time.monotonic()
        with scratch_scope(checkpoint.spark):
            handle(rows, batch)

    writer = stream.writeStream.option("checkpointLocation", checkpoint.uri)
    return writer.foreachBatch(handle_with_cleanup).trigger(**trigger).start()


def start_stage(
    stage: Stage,
    stream: DataFrame,
    sink: LogSink,
    checkpoint: Folder,
    trigger: Trigger = EVERY_MINUTE,
) -> StreamingQuery:
    """Run a stage as a streaming query from a source log to a sink log."""
    return start(
        stream,
        lambda rows, batch: run_stage(stage, repartition_if_needed(rows), sink, batch),
        checkpoint,
        trigger,
    )


def start_stage_in_polls(
    stage: Stage,
    log: DataFrame,
    sink: LogSink,
    state_folder: Folder,
    poll_size: int,
    trigger: Trigger = EVERY_MINUTE,
) -> StreamingQuery:
    """Run a stage in polls of at most `poll_size` records, writing one output batch per poll.

    A file source delivers whole files, so each micro-batch is split into polls in offset order. The
    split is saved in `state_folder` first, so a replay uses the same poll boundaries and IDs.
    """

    def read_split_markers(stream_batch: int) -> list[tuple[int, ...]]:
        markers = (state_folder / "polls" / str(stream_batch)).children("cut=")
        return [
            tuple(map(int, marker.name.removeprefix("cut=").split("_")))
            for marker in markers
        ]

    def handle(records: DataFrame, stream_batch: int) -> None:
        first_poll = read_split_markers(stream_batch - 1)[0][1] if stream_batch else 0
        if not read_split_markers(stream_batch):
            end_poll = first_poll - records.count() // -poll_size
            (
                state_folder
                / "polls"
                / str(stream_batch)
                / f"cut={poll_size}_{end_poll}"
            ).create()
        ((size, end_poll),) = read_split_markers(stream_batch)
        polls_folder = create_scratch_folder(state_folder.spark, "polls") / "records"
        _with_poll(records, first_poll, size).write.partitionBy("poll").parquet(
            polls_folder.uri
        )
        for poll in range(first_poll, end_poll):
            poll_records = state_folder.spark.read.schema(records.schema).parquet(
                (polls_folder / f"poll={poll}").uri
            )
            run_stage(stage, repartition_if_needed(poll_records), sink, poll)

    return start(log, handle, state_folder / "checkpoint", trigger)


def _with_poll(records: DataFrame, first: int, size: int) -> DataFrame:
    bucket = F.shiftright("koffset", 12)
    order_by = ["koffset", "partition_id"]
    ranked = with_preceding_aggregate(
        records.withColumn("one", F.lit(1)), [], bucket, order_by, F.sum, "one"
    )
    poll_expr = f"{first} + coalesce(preceding, 0) div {size} AS poll"
    return ranked.selectExpr(*records.columns, poll_expr)


def run_concurrently(starts: Iterable[Callable[[], StreamingQuery]]) -> None:
    """Start several queries and wait for all to terminate. If one fails, stop the others."""
    with ExitStack() as cleanup:
        active_queries = []
        for start_query in starts:
            active_queries.append(start_query())
            cleanup.callback(active_queries[-1].stop)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]


class StreamJob:
    """Base class for streaming jobs that store their tables and checkpoint in one folder."""

    def __init__(self, folder: Folder):
        self.folder = folder
        self.checkpoint = folder / "checkpoint"

    def process(self, rows: DataFrame, batch: int) -> None:
        """Apply one micro-batch to the job's tables. Implementations must be idempotent."""
        raise NotImplementedError

    def snapshot_tables(self) -> list[BatchTable]:
        """Return the tables in which each batch supersedes all earlier batches."""
        return []

    def start(
        self, stream: DataFrame, trigger: Trigger = EVERY_MINUTE
    ) -> StreamingQuery:
        def handle(rows: DataFrame, batch: int) -> None:
            self.process(repartition_if_needed(rows), batch)

        return start(stream, handle, self.checkpoint, trigger, self.snapshot_tables)

    def follow(self, stream: DataFrame, every: str | None = None) -> None:
        """Process all available input and stop, or keep running at the interval `every` if set."""
        self.start(stream, build_trigger(every)).awaitTermination()
