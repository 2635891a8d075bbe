"""High-water marks: the offset up to which each log partition is considered loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmill.schemas import POSITION_COLUMNS


def get_initial_marks(log: DataFrame) -> DataFrame:
    """Return high-water marks set to one below each partition's earliest offset."""
    return log.groupBy("partition_id").agg((F.min("koffset") - 1).alias("max_offset"))


def advance_marks(marks: DataFrame, records: DataFrame) -> DataFrame:
    """Advance each partition's high-water mark to its latest offset. Idle partitions keep theirs."""
    offsets = marks.select("partition_id", "max_offset").union(
        records.select(*POSITION_COLUMNS)
    )
    return offsets.groupBy("partition_id").agg(F.max("max_offset").alias("max_offset"))


def filter_beyond_marks(log: DataFrame, marks: DataFrame) -> DataFrame:
    """Return records above their partition's high-water mark, or in a partition without one."""
    return with_coverage(log, marks).filter("NOT covered").drop("covered")


def filter_within_marks(log: DataFrame, marks: DataFrame) -> DataFrame:
    """Return records at or below their partition's high-water mark."""
    return with_coverage(log, marks).filter("covered").drop("covered")


def with_coverage(log: DataFrame, marks: DataFrame) -> DataFrame:
    """Add a `covered` flag for records at or below their partition's high-water mark.

    There is only one mark per log partition, regardless of log size. The marks are collected and
    inlined into a single predicate, so that pushdown can skip files that are already loaded.
    """
    sorted_marks = sorted(marks.select("partition_id", "max_offset").collect())
    return log.withColumn(
        "covered",
        F.expr(_build_coverage_predicate(sorted_marks) if sorted_marks else "false"),
    )


def _build_coverage_predicate(marks: list[tuple[int, int]]) -> str:
    """Build a SQL predicate that binary-searches the sorted marks to limit comparisons per row."""
    mid = len(marks) // 2
    partition, max_offset = marks[mid]
    if len(marks) == 1:
        return f"(partition_id = {partition} AND koffset <= {max_offset})"
    left = f"partition_id < {partition} AND {_build_coverage_predicate(marks[:mid])}"
    return f"({left} OR partition_id >= {partition} AND {_build_coverage_predicate(marks[mid:])})"
