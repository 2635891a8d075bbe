"""Streaming ingestion of the flattened log into a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from obsmill.schemas import LOAD_OFFSET
from obsmill.sources.folders import Folder
from obsmill.sources.stored import BatchTable
from obsmill.streaming.runner import EVERY_MINUTE, Trigger, start
from obsmill.warehouse.loader import Warehouse
from obsmill.warehouse.offsets import advance_marks, filter_beyond_marks


def start_loading(
    log: DataFrame, warehouse: Warehouse, trigger: Trigger = EVERY_MINUTE
) -> StreamingQuery:
    """Append records past the warehouse's high-water marks, publishing new marks after each batch.

    Records are filtered against the marks from the stream's first start, not the current ones.
    The checkpoint already delivers each record once, so offsets may arrive out of order. Once
    started, the stream is the warehouse's only writer and batch loads are rejected.
    """
    first_batch = _get_first_batch_id(warehouse)

    def load_batch(records: DataFrame, stream_batch: int) -> None:
        batch = first_batch + stream_batch
        warehouse.append(records, batch, since=first_batch - 1)
        marks = advance_marks(warehouse.offsets.latest(before=batch), records)
        warehouse.publish_marks(
            marks.withColumn("insert_time", F.current_timestamp()), batch
        )

    # Copy the initial marks, because old snapshots of the offset table expire.
    initial_marks = BatchTable(warehouse.stream_folder / "marks", LOAD_OFFSET)
    initial_marks.write(warehouse.offsets.latest(before=first_batch), batch=0)
    new_records = filter_beyond_marks(log, initial_marks.latest())
    return start(
        new_records,
        load_batch,
        _get_checkpoint_folder(warehouse, first_batch),
        trigger,
        warehouse.snapshot_tables,
    )


def _get_first_batch_id(warehouse: Warehouse) -> int:
    """Return the warehouse batch ID for micro-batch 0, persisted in the checkpoint folder name."""
    if checkpoints := warehouse.stream_folder.children("from-"):
        return int(checkpoints[0].name.removeprefix("from-"))
    with warehouse.exclusive():
        if warehouse.has_unfinished_load():
            raise RuntimeError(
                "run a batch load first, to complete the one that was interrupted"
            )
        first_batch = warehouse.offsets.next_batch()
        _get_checkpoint_folder(warehouse, first_batch).create()
    return first_batch


def _get_checkpoint_folder(warehouse: Warehouse, first_batch: int) -> Folder:
    return warehouse.stream_folder / f"from-{first_batch}"
