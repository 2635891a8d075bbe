"""Per-partition audits of loaded, pending and missing records."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmill.sources.folders import materialize
from obsmill.warehouse.loader import Warehouse
from obsmill.warehouse.offsets import with_coverage
from obsmill.warehouse.positions import (
    WORD_KEY,
    is_offset_in_bitmap,
    build_position_bitmaps,
    with_word_no,
)


def summarize_load(warehouse: Warehouse, batch: int) -> DataFrame:
    """Return per-partition statistics for one load, read back from the warehouse."""
    batch_stats = _aggregate_by_partition(
        warehouse.rows.read_batch(batch),
        "count(*) AS rows_added",
        "count(DISTINCT wigos_id) AS stations_added",
        "max(result_time) AS latest_result_time",
    )
    summary = _outer_join_by_partition(
        warehouse.offsets.latest(batch).selectExpr(
            "partition_id", "max_offset AS old_offset"
        ),
        warehouse.offsets.read_batch(batch).selectExpr(
            "partition_id", "max_offset AS new_offset"
        ),
        _aggregate_by_partition(
            warehouse.quarantine.read_batch(batch), "count(*) AS rows_quarantined"
        ),
        _aggregate_by_partition(warehouse.observations(), "count(*) AS rows_stored"),
        batch_stats,
    )
    count_columns = ["rows_added", "rows_quarantined", "rows_stored", "stations_added"]
    return summary.fillna(0, count_columns).select(
        "partition_id", "old_offset", "new_offset", *count_columns, "latest_result_time"
    )


def reconcile(log: DataFrame, observations: DataFrame, marks: DataFrame) -> DataFrame:
    """Reconcile the log and table by position, counting backlog, lost records and duplicate rows.

    A record is lost if its partition's high-water mark covers it but it is missing from the table.
    """
    marks = marks.select("partition_id", "max_offset")
    bitmaps = materialize(build_position_bitmaps(observations), "positions")
    state = F.when(is_offset_in_bitmap(), "loaded").when(F.col("covered"), "lost")
    records = (
        with_word_no(with_coverage(log, marks))
        .join(bitmaps, WORD_KEY, "left")
        .withColumn("state", state.otherwise("backlog"))
    )
    log_stats = _aggregate_by_partition(
        records,
        "count(*) AS log_records",
        *(
            f"count_if(state = '{name}') AS {name}"
            for name in ("loaded", "lost", "backlog")
        ),
        "min(if(state = 'backlog', logged_at, NULL)) AS oldest_backlog",
    )
    table_stats = _aggregate_by_partition(
        bitmaps,
        "sum(row_count) AS stored_rows",
        "sum(row_count - bit_count(bits)) AS surplus_rows",
    )
    count_columns = [
        "log_records",
        "loaded",
        "lost",
        "backlog",
        "stored_rows",
        "surplus_rows",
    ]
    return _outer_join_by_partition(marks, log_stats, table_stats).fillna(
        0, count_columns
    )


def count_recent(
    log: DataFrame,
    clock: datetime | None = None,
    lookback: timedelta = timedelta(minutes=10),
) -> DataFrame:
    """Count records logged after the cutoff: `clock` minus `lookback`, truncated to the second.

    `clock` defaults to the latest timestamp in the log.
    """
    as_of = F.lit(clock)
    if clock is None:
        latest_micros = log.agg(F.unix_micros(F.max("logged_at"))).first()[0]
        as_of = F.timestamp_micros(F.lit(latest_micros).cast("bigint"))
    cutoff = F.date_trunc("second", as_of - F.lit(lookback))
    # Timestamps are compared at millisecond precision. A literal bound lets the scan skip older files.
    recent = log.filter(F.col("logged_at") >= cutoff + F.lit(timedelta(milliseconds=1)))
    return recent.agg(F.count("*").alias("recent_records")).select(
        as_of.alias("as_of"), cutoff.alias("cut_off"), "recent_records"
    )


def _aggregate_by_partition(df: DataFrame, *aggregates: str) -> DataFrame:
    return df.groupBy("partition_id").agg(*map(F.expr, aggregates))


def _outer_join_by_partition(*dfs: DataFrame) -> DataFrame:
    """Full outer join DataFrames with one row per `partition_id`, using a single shuffle."""
    unioned = reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
    return _aggregate_by_partition(
        unioned, *(f"max({name}) AS {name}" for name in unioned.columns[1:])
    )
