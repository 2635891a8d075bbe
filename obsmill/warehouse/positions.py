"""Bitmaps of the log positions (partition and offset) present in a table.

Offsets are nearly consecutive, so they pack densely into 64-bit words. The words are aggregated
before the shuffle, which makes the table's side of a join on position up to 64 times smaller.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsmill.sources.folders import materialize

WORD_KEY = ["partition_id", "word_no"]


def with_word_no(df: DataFrame) -> DataFrame:
    return df.withColumn("word_no", F.shiftright("koffset", 6))


def build_position_bitmaps(df: DataFrame) -> DataFrame:
    """Return the offset bitmap (`bits`) and `row_count`, including duplicates, per `WORD_KEY`."""
    bits = F.expr("bit_or(shiftleft(1L, int(koffset & 63))) AS bits")
    return (
        with_word_no(df).groupBy(*WORD_KEY).agg(bits, F.count("*").alias("row_count"))
    )


def is_offset_in_bitmap() -> Column:
    """Check whether a record's offset bit is set in the bitmap word it was joined to."""
    return F.expr("bit_get(bits, int(koffset & 63)) <=> 1")


def find_missing_records(table: DataFrame, records: DataFrame) -> DataFrame:
    """Return the records whose log positions are not in `table`."""
    bitmaps = materialize(build_position_bitmaps(table), "positions")
    joined_df = with_word_no(records).join(bitmaps, WORD_KEY, "left")
    return joined_df.filter(~is_offset_in_bitmap()).select(*records.columns)
