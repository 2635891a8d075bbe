"""Compaction of the observation table to a single delivery per report.

A report is the set of rows sharing a station, result time and non-empty data ID. A delivery is the
subset of a report's rows sharing a publication and receipt time. The best delivery has the latest
publication time, with ties broken by the earliest receipt time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsmill.operators.skew import SaltedGroups
from obsmill.schemas import OBSERVATION, POSITION_COLUMNS
from obsmill.session import defaults
from obsmill.sources.folders import Folder, materialize, scratch_scope
from obsmill.sources.stored import UNSORTED_WRITES, BatchTable, PartitionedSnapshotTable
from obsmill.warehouse.positions import find_missing_records, build_position_bitmaps

REPORT_KEY = ["wigos_id", "result_time", "notification_data_id"]
DELIVERY_COLUMNS = ["notification_pubtime", "meta_time_received"]

# Files hold ranges of 2^18 offsets, and skewed reports are salted by ranges of 2^8 offsets.
RUN_BITS, PIECE_BITS = 18, 8
# A row count above this in one bitmap word (64 consecutive offsets) indicates skew from duplicates.
HOT_WORD_THRESHOLD = 1024

_HAS_REPORT_KEY = (
    "wigos_id IS NOT NULL AND result_time IS NOT NULL AND notification_data_id != ''"
)


def _delivery_sort_key() -> Column:
    """Return a key that sorts a report's deliveries from worst to best. Null times rank lowest."""
    return F.expr(
        "struct(notification_pubtime, -unix_micros(meta_time_received) AS earliness)"
    )


def find_superseded_positions(df: DataFrame) -> DataFrame:
    """Return the position and result time of report rows that are not in the best delivery.

    Only the columns that identify a delivery are read, and only the few reports with multiple
    deliveries are joined.
    """
    projected = df.select(*POSITION_COLUMNS, *REPORT_KEY, *DELIVERY_COLUMNS).filter(
        _HAS_REPORT_KEY
    )
    reports = SaltedGroups(
        projected, REPORT_KEY, piece=F.shiftright("koffset", PIECE_BITS)
    )
    sort_key_bounds = reports.totals(
        best=(F.max, _delivery_sort_key()), worst=(F.min, _delivery_sort_key())
    )
    redelivered = materialize(sort_key_bounds.filter("best != worst"), "contested")
    return (
        reports.join(redelivered)
        .filter(F.col("best") != _delivery_sort_key())
        .select(*POSITION_COLUMNS, "result_time")
    )


def compact(observations: DataFrame) -> DataFrame:
    """Remove superseded and repeated deliveries, and deduplicate rows by log position."""
    return _compact_by_date(observations).drop("slot")


def _compact_by_date(observations: DataFrame) -> DataFrame:
    """Return compacted rows with their date partition column `slot`, sorted by it within each task.

    Full rows are shuffled once, by date and offset range. This co-locates duplicates, along with a
    tombstone if their position is superseded, and clusters the result for writing. If row counts
    show that duplicates would skew a range, they are first removed in a separate shuffle, which
    drops most of them on the map side.
    """
    tombstones = (
        find_superseded_positions(observations)
        .distinct()
        .withColumn("dead", F.lit(True))
    )
    df = observations.unionByName(tombstones, allowMissingColumns=True)
    if (
        not build_position_bitmaps(observations)
        .filter(F.col("row_count") > HOT_WORD_THRESHOLD)
        .isEmpty()
    ):
        df = _deduplicate_by(df, *POSITION_COLUMNS)
    shuffle_keys = ("slot", "partition_id", "run_no")
    clustered = (
        _with_date_slot(df)
        .withColumn("run_no", F.shiftright("koffset", RUN_BITS))
        .repartition(*shuffle_keys)
    )
    return (
        _deduplicate_by(clustered, *shuffle_keys, "koffset")
        .filter("dead IS NULL")
        .drop("run_no", "dead")
    )


def plan_merge_actions(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the merge action (inserted, replaced or kept) for each report in `changes`."""
    deliveries = (
        existing.withColumn("old", F.lit(True))
        .unionByName(changes.withColumn("old", F.lit(False)))
        .filter(_HAS_REPORT_KEY)
        .groupBy(*REPORT_KEY, *DELIVERY_COLUMNS)
        .agg(F.count_if("old").alias("old_rows"), F.count("*").alias("all_rows"))
    )
    reports = deliveries.groupBy(*REPORT_KEY).agg(
        F.sum("old_rows").alias("rows_before"),
        F.sum("all_rows").alias("rows_offered"),
        F.max_by(
            F.struct(*DELIVERY_COLUMNS, "old_rows", "all_rows"), _delivery_sort_key()
        ).alias("best"),
    )
    return reports.filter("rows_offered > rows_before").selectExpr(
        *REPORT_KEY,
        """CASE WHEN rows_before = 0 THEN 'inserted'
                WHEN best.old_rows = 0 THEN 'replaced'
                ELSE 'kept' END AS action""",
        "rows_before",
        "best.all_rows AS rows_after",
        *(f"best.{name}" for name in DELIVERY_COLUMNS),
    )


class CompactedTable:
    """An ORC table of compacted observations, partitioned by the date of `result_time`.

    A rebuild writes a new generation, and a merge writes new versions of the affected partitions.
    Superseded files are left in place so that in-flight reads can finish.
    """

    def __init__(self, folder: Folder):
        self._generations = BatchTable(folder, OBSERVATION, "orc")

    def exists(self) -> bool:
        return bool(self._generations.batches())

    def read(self) -> DataFrame:
        return self._current().read()

    def snapshot_tables(self) -> list[BatchTable]:
        return [self._generations, *self._current().snapshot_tables()]

    def rebuild(self, observations: DataFrame) -> None:
        """Compact `observations` into a staging folder, then publish it to replace the whole table."""
        generation = self._generations.staged(self._generations.next_batch())
        with scratch_scope(observations.sparkSession), generation as staging:
            _open_date_partitioned_table(staging.create()).revise(
                _compact_by_date(observations), batch=0
            )

    def merge(self, changes: DataFrame) -> DataFrame:
        """Upsert rows with unique log positions and return the result of `plan_merge_actions`.

        Only date partitions that receive new rows are rewritten. Their existing rows are already
        compacted, so only the replaced reports need to be removed.
        """
        table = self._current()
        changes = materialize(changes, "changes")
        existing = table.read(_collect_date_slots(changes))
        new_records = find_missing_records(existing, changes)
        actions = materialize(plan_merge_actions(existing, new_records), "actions")
        replaced = materialize(actions.filter("action = 'replaced'"), "replaced")
        inserts = _drop_superseded_rows(new_records, actions)
        retained = _drop_superseded_rows(
            table.read(_collect_date_slots(inserts)), replaced
        )
        clustered = (
            _with_date_slot(inserts)
            .hint("rebalance", "slot")
            .sortWithinPartitions("slot", *POSITION_COLUMNS)
        )
        with defaults(retained.sparkSession, UNSORTED_WRITES):
            table.revise(
                _with_date_slot(retained).unionByName(clustered), table.next_batch()
            )
        return actions

    def _current(self) -> PartitionedSnapshotTable:
        generation = max(self._generations.batches(), default=0)
        return _open_date_partitioned_table(self._generations.batch_folder(generation))


def _open_date_partitioned_table(folder: Folder) -> PartitionedSnapshotTable:
    return PartitionedSnapshotTable(folder, OBSERVATION, "orc")


def _with_date_slot(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "coalesce(string(date(result_time)), 'undated') AS slot")


def _collect_date_slots(df: DataFrame) -> list[str]:
    """Collect the distinct partition values. With one per date, the result fits on the driver."""
    return [row.slot for row in _with_date_slot(df).select("slot").distinct().collect()]


def _deduplicate_by(df: DataFrame, *keys: str) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc("dead"), "ktimestamp")
    )
    return df.withColumn("copy_no", row_number).filter("copy_no = 1").drop("copy_no")


def _drop_superseded_rows(df: DataFrame, best_deliveries: DataFrame) -> DataFrame:
    """Drop rows whose report appears in `best_deliveries` with a different delivery."""
    best_keys = best_deliveries.select(
        F.struct(*REPORT_KEY).alias("report"), _delivery_sort_key().alias("best")
    )
    same_report = [F.col(name) == F.col(f"report.{name}") for name in REPORT_KEY]
    return df.join(
        best_keys, [*same_report, F.col("best") != _delivery_sort_key()], "left_anti"
    )
