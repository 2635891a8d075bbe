"""Streaming views of the flat log: current conditions and hourly statistics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmill.functions.columns import (
    evaluate_once,
    alias_columns,
    not_null,
    snap_to_zero,
)
from obsmill.functions.times import HOUR, seconds_between
from obsmill.operators.flatten import read_flat_records
from obsmill.schemas import OBSERVATION
from obsmill.sources.folders import Folder, materialize
from obsmill.sources.stored import (
    BatchTable,
    HourlyAppendTable,
    PartitionedSnapshotTable,
)
from obsmill.streaming.runner import StreamJob
from obsmill.streaming.upsert import upsert

SENSOR_KEY = ("wigos_id", "observed_property")
RECENCY_COLUMNS = ("result_time", "ktimestamp", "partition_id", "koffset")
CONDITION_COLUMNS = ("observed_value", "observed_unit", "notification_data_id")

REQUIRED_COLUMNS = (
    "meta_topic",
    "wigos_id",
    "observed_property",
    "result_time",
    "observed_value",
)
MEASUREMENT_COLUMNS = (*REQUIRED_COLUMNS, "phenomenon_time")
HOURLY_KEY = ("meta_topic", "observed_property", "hour_start")
HOURLY_TOTAL_SCHEMA = {
    "meta_topic": "string",
    "observed_property": "string",
    "hour_start": "timestamp",
    "measurements": "bigint",
    "timely": "bigint",
    "min_value": "double",
    "max_value": "double",
    "value_sum": "double",
}


def _select_complete_rows(
    log: DataFrame, columns: Sequence[str], required: Sequence[str]
) -> DataFrame:
    """Select `columns` from the flat log, dropping rows with a null in any `required` column."""
    parsed = evaluate_once(read_flat_records(log), typed=F.struct(*columns))
    return parsed.select("typed.*").filter(not_null(*required))


class LatestConditions(StreamJob):
    """Tracks the latest value per station and property, by observation time and then log order.

    Updates are spread across the whole table, so each batch appends only its own latest values.
    These deltas are compacted into a new snapshot every `fold_every` batches, and any remaining
    deltas are merged on read.
    """

    def __init__(self, folder: Folder, fold_every: int = 32):
        super().__init__(folder)
        self._fold_every = fold_every
        schema = {
            name: OBSERVATION[name]
            for name in SENSOR_KEY + RECENCY_COLUMNS + CONDITION_COLUMNS
        }
        self._changes = BatchTable(folder / "changes", schema)
        self._snapshots = BatchTable(
            folder / "conditions", schema, changes=self._changes
        )

    def process(self, df: DataFrame, batch: int) -> None:
        required = (*SENSOR_KEY, "result_time", "observed_value")
        updates = _select_complete_rows(
            df, SENSOR_KEY + RECENCY_COLUMNS + CONDITION_COLUMNS, required
        )
        if batch % self._fold_every:
            self._changes.write(_latest(updates), batch)
        else:
            self._snapshots.write(_latest(self._stored().unionByName(updates)), batch)

    def snapshot_tables(self) -> list[BatchTable]:
        return [self._snapshots]

    def conditions(self) -> DataFrame:
        return _latest(self._stored()).select(
            *SENSOR_KEY, "result_time", *CONDITION_COLUMNS
        )

    def _stored(self) -> DataFrame:
        snapshot_id = self._snapshots.next_batch() - 1
        return self._snapshots.latest(snapshot_id + 1).union(
            self._changes.read(after=snapshot_id)
        )


def _latest(df: DataFrame) -> DataFrame:
    latest_record = F.max(F.struct(*RECENCY_COLUMNS, *CONDITION_COLUMNS)).alias(
        "newest"
    )
    return df.groupBy(*SENSOR_KEY).agg(latest_record).select(*SENSOR_KEY, "newest.*")


class HourlyStatistics(StreamJob):
    """Aggregates deduplicated measurements by topic, property and observation hour.

    Duplicates can arrive days after the original, so deduplication state never expires. The state
    is partitioned by hour, and each batch is checked only against the hours it contains.

    A measurement counts as late until one of its records is found to be logged within `deadline`.
    """

    def __init__(self, folder: Folder, deadline: timedelta = 3 * HOUR):
        super().__init__(folder)
        self._deadline = deadline
        fact_schema = {name: OBSERVATION[name] for name in MEASUREMENT_COLUMNS} | {
            "fact": "string"
        }
        self._facts = HourlyAppendTable(folder / "measurements", fact_schema)
        self._totals = PartitionedSnapshotTable(
            folder / "statistics", HOURLY_TOTAL_SCHEMA
        )

    def snapshot_tables(self) -> list[BatchTable]:
        return self._totals.snapshot_tables()

    def _new_facts(self, log: DataFrame, batch: int) -> DataFrame:
        """Store and return new facts: `exists` for each measurement, plus `timely` if on time.

        Facts are deduplicated across batches, so the totals are independent of arrival order.
        """
        is_timely = (
            seconds_between("result_time", "logged_at")
            <= self._deadline.total_seconds()
        )
        fact_types = F.when(is_timely, F.lit(["exists", "timely"])).otherwise(
            F.lit(["exists"])
        )
        records = _select_complete_rows(
            log, (*MEASUREMENT_COLUMNS, "logged_at"), REQUIRED_COLUMNS
        )
        facts = records.select(
            *MEASUREMENT_COLUMNS, F.explode(fact_types).alias("fact")
        )
        facts = materialize(facts.distinct(), "facts")
        existing_facts = self._facts.earlier(batch, facts, "result_time")
        join_condition = [
            facts[name].eqNullSafe(existing_facts[name]) for name in facts.columns
        ]
        new_facts = facts.join(existing_facts, join_condition, "left_anti")
        self._facts.append(new_facts, batch, "result_time")
        return new_facts

    def process(self, df: DataFrame, batch: int) -> None:
        changes = self._new_facts(df, batch).selectExpr(
            "meta_topic",
            "observed_property",
            "date_trunc('hour', result_time) AS hour_start",
            "bigint(fact = 'exists') AS measurements",
            "bigint(fact = 'timely') AS timely",
            "observed_value AS min_value",
            "observed_value AS max_value",
            "if(fact = 'exists', observed_value, 0) AS value_sum",
        )
        totals = alias_columns(
            measurements=F.sum("measurements"),
            timely=F.sum("timely"),
            min_value=F.min("min_value"),
            max_value=F.max("max_value"),
            value_sum=F.sum("value_sum"),
        )
        upsert(
            self._totals,
            changes,
            batch,
            slot=F.to_date("hour_start"),
            fold=lambda partial_totals: partial_totals.groupBy(*HOURLY_KEY).agg(
                *totals
            ),
        )

    def statistics(self) -> DataFrame:
        return self._totals.read().select(
            *HOURLY_KEY,
            "measurements",
            F.expr("measurements - timely AS late"),
            "min_value",
            "max_value",
            snap_to_zero(F.expr("value_sum / measurements")).alias("mean_value"),
        )
