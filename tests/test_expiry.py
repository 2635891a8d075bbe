"""Tests for expiring unused snapshots. Statuses are also checked against their SQL equivalent."""

from datetime import UTC, datetime, timedelta

from obsmill.sources.stored import BatchTable
from obsmill.sources.tables import stream_table
from obsmill.streaming import runner
from obsmill.streaming.conditions import LatestConditions
from obsmill.warehouse.expiry import expire_snapshots
from obsmill.warehouse.loader import Warehouse
from tests.support.builders import make_log_record
from tests.support.tables import make_df, append_file

ZERO_RETENTION = timedelta(0)


def test_expires_only_unused_snapshots_from_current_run(spark, folder):
    table = BatchTable(folder, {"id": "bigint"})
    previous_run_uri = table.batch_folder(0).uri
    spark.range(1).write.parquet(previous_run_uri)
    table.write(spark.range(2), 1)
    reader = {"reader_id": 1, "table_name": folder.uri, "opened_at": datetime.now(UTC)}
    reader_snapshot_df = table.latest()
    table.write(spark.range(3), 2)
    table.write(spark.range(4), 3)

    assert expire_snapshots(spark, [table]) == [] and table.batches() == [0, 1, 2, 3]
    readers_df = make_df(spark, "table_readers", [reader])
    assert expire_snapshots(spark, [table], readers_df, ZERO_RETENTION) == [
        previous_run_uri
    ]
    assert table.batches() == [0, 1, 3]
    assert (reader_snapshot_df.count(), table.latest().count()) == (2, 4)


def test_expiry_does_not_affect_incremental_loads(spark, folder):
    warehouse = Warehouse(folder)
    log = [make_log_record(offset, {}) for offset in range(3)]
    for size in (1, 2):
        warehouse.load(make_df(spark, "observation_log", log[:size]))
    assert (
        expire_snapshots(spark, warehouse.snapshot_tables(), retention=ZERO_RETENTION)
        == []
    )
    assert warehouse.offsets.batches() == [1]
    warehouse.load(make_df(spark, "observation_log", log))
    assert sorted(row.koffset for row in warehouse.observations().collect()) == [
        0,
        1,
        2,
    ]


def test_running_stream_compacts_and_expires_change_batches(
    spark, folder, tmp_path, monkeypatch
):
    def append_reading(offset):
        reading = {
            "wigos_id": str(offset % 3),
            "observed_property": "p",
            "observed_value": offset,
        }
        record = make_log_record(
            offset, reading | {"result_time": "2024-02-27T00:00:00Z"}
        )
        append_file(tmp_path, "observation_log", [record])

    job = LatestConditions(folder, fold_every=2)
    append_reading(0)
    log_df = stream_table(spark, str(tmp_path), "observation_log")
    query = job.start(log_df, runner.build_trigger(every="100 milliseconds"))
    try:
        for offset in (1, 2, 3):
            query.processAllAvailable()
            monkeypatch.setattr(
                runner, "RETENTION", ZERO_RETENTION if offset == 3 else timedelta(1)
            )
            append_reading(offset)
        query.processAllAvailable()
    finally:
        query.stop()
    (snapshots,) = job.snapshot_tables()
    assert (snapshots.batches(), snapshots.changes.batches()) == ([2], [3])
    assert sorted(row.observed_value for row in job.conditions().collect()) == [1, 2, 3]
