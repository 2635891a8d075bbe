"""Order-dependent operations that stay parallel under key skew.

A window partitioned by key sorts all of a key's rows in one task. Here the caller also supplies a
`block`, a coarse bucket of the sort order such as the hour of a timestamp. Rows are sorted only
within each key and block, and a key's blocks are combined using at most two summary rows each.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsmill.functions.columns import is_true
from obsmill.functions.times import to_micros

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)


def with_preceding_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[Column | str],
    fold: Callable[[str], Column],
    value: str,
) -> DataFrame:
    """Add `preceding`: the sum, maximum or minimum of `value` over the key's earlier rows.

    It is null for a key's first row. `block` must be non-decreasing when sorted by `order`.
    """
    with_blocks = df.withColumn("_block", block)
    across_blocks = (
        Window.partitionBy(*keys).orderBy("_block").rowsBetween(*_PRECEDING_FRAME)
    )
    prefix_aggregates = (
        with_blocks.groupBy(*keys, "_block")
        .agg(fold(value).alias(value))
        .withColumns({value: fold(value).over(across_blocks), "_carried": F.lit(True)})
    )
    within_block = Window.partitionBy(*keys, "_block").orderBy(
        F.desc("_carried"), *order
    )
    return (
        with_blocks.unionByName(prefix_aggregates, allowMissingColumns=True)
        .withColumn(
            "preceding", fold(value).over(within_block.rowsBetween(*_PRECEDING_FRAME))
        )
        .filter("_carried IS NULL")
        .drop("_block", "_carried")
    )


def with_adjacent_rows(
    df: DataFrame, keys: Sequence[str], block: Column, columns: Sequence[str]
) -> DataFrame:
    """Add `previous` and `next` structs with the lag and lead of `columns` within each key.

    `columns` also defines the sort order.
    """
    with_blocks = df.withColumns({"_block": block, "_point": F.struct(*columns)})
    across_blocks = Window.partitionBy(*keys).orderBy("_block")
    boundary_rows = (
        with_blocks.groupBy(*keys, "_block")
        .agg(F.min("_point").alias("head"), F.max("_point").alias("tail"))
        .withColumn(
            "beside",
            F.array(
                F.lag("tail").over(across_blocks), F.lead("head").over(across_blocks)
            ),
        )
        .select(*keys, "_block", F.explode("beside").alias("_point"))
        .filter("_point IS NOT NULL")
        .withColumn("_borrowed", F.lit(True))
    )
    within_block = Window.partitionBy(*keys, "_block").orderBy("_point")
    adjacent = {
        "previous": F.lag("_point").over(within_block),
        "next": F.lead("_point").over(within_block),
    }
    return (
        with_blocks.unionByName(boundary_rows, allowMissingColumns=True)
        .withColumns(adjacent)
        .filter("_borrowed IS NULL")
        .drop("_block", "_point", "_borrowed")
    )


def find_consecutive_runs(
    df: DataFrame, keys: Sequence[str], block: Column, order: Sequence[str], value: str
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same `value` (gaps and islands).

    Each row has the keys, the value and `run_length`. The structs `run_first`, `run_last` and
    `run_next` hold the `order` columns of the run's first row, last row and following row, if any.
    """
    within_block = Window.partitionBy(*keys, "_block").orderBy(*order)
    sort_key = F.struct(*order)
    is_block_start = F.row_number().over(within_block) == 1
    partial_runs = (
        df.withColumn("_block", block)
        .withColumns(
            {
                "starts": is_block_start
                | ~F.lag(value).over(within_block).eqNullSafe(F.col(value)),
                "step": F.struct(
                    sort_key.alias("at"),
                    F.lead(sort_key).over(within_block).alias("next"),
                ),
            }
        )
        .withColumn(
            "piece",
            F.count_if("starts").over(within_block.rowsBetween(*_CUMULATIVE_FRAME)),
        )
        .groupBy(*keys, "_block", "piece")
        .agg(
            F.first(value).alias(value),
            F.count("*").alias("size"),
            F.min("step.at").alias("head"),
            F.max("step").alias("tail"),
        )
        # Only a block's first and last runs can span blocks. The rest stay partitioned by block.
        .withColumn(
            "_inner", F.expr("if(piece > 1 AND tail.next IS NOT NULL, _block, NULL)")
        )
    )
    across_blocks = Window.partitionBy(*keys, "_inner").orderBy("_block", "piece")
    continues_run = F.expr("piece = 1") & F.lag(value).over(across_blocks).eqNullSafe(
        F.col(value)
    )
    next_sort_key = F.coalesce("tail.next", F.lead("head").over(across_blocks))
    return (
        partial_runs.withColumns({"starts": ~continues_run, "following": next_sort_key})
        .withColumn(
            "run",
            F.count_if("starts").over(across_blocks.rowsBetween(*_CUMULATIVE_FRAME)),
        )
        .groupBy(*keys, "_inner", "run")
        .agg(
            F.first(value).alias(value),
            F.sum("size").alias("run_length"),
            F.min("head").alias("run_first"),
            F.max("tail.at").alias("run_last"),
            F.max_by("following", "head").alias("run_next"),
        )
        .drop("_inner", "run")
    )


def sessionize(
    intervals: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Add `session_no` to `first_seen`/`last_seen` intervals, incrementing at gaps over `max_gap`.

    Pre-aggregate events to one interval per key and time bucket of length `max_gap`. A bucket never
    spans two sessions, and the rows per key are then bounded by the time range, not the event count.
    """
    window = Window.partitionBy(*keys).orderBy("first_seen", "last_seen")
    max_previous_end = F.max("last_seen").over(window.rowsBetween(*_PRECEDING_FRAME))
    is_new_session = is_true(
        F.unix_micros("first_seen") - F.unix_micros(max_previous_end)
        > to_micros(max_gap)
    )
    flagged = intervals.withColumn("_starts", is_new_session)
    return flagged.withColumn("session_no", F.count_if("_starts").over(window)).drop(
        "_starts"
    )


def log_scale_bucket(value: Column) -> Column:
    """Return a log-scale `block` for values of unknown range; ~1.6% steps keep the block count low."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) * 64)
