"""A persisted Bloom filter of data ids, for checking new reports against the full history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmill.sources.folders import Folder
from obsmill.sources.stored import BatchTable

# Six bits per id in a 64-bit word shared by three ids: about 0.15% false positives.
IDS_PER_WORD = 3
BITS_PER_ID = 6

FILTER_WORD_SCHEMA = {"word_no": "bigint", "bits": "bigint", "word_count": "bigint"}


class IdBloomFilter:
    """A blocked Bloom filter (Putze, Sanders and Singler, 2007) stored as a table of 64-bit words.

    All bits for an id fall in one word, so building is an aggregation and probing is a single
    join. The filter can grow with the history without having to fit on a single machine.
    """

    def __init__(self, folder: Folder, id_column: str = "notification_data_id"):
        self._words = BatchTable(folder, FILTER_WORD_SCHEMA)
        self._column = id_column

    def rebuild(self, history: DataFrame) -> None:
        """Rebuild the filter from `history`, sized by distinct id count rather than row count."""
        ids = history.filter(F.isnotnull(self._column)).select(self._column)
        distinct_count = ids.agg(F.approx_count_distinct(self._column)).first()[0]
        word_count = distinct_count // IDS_PER_WORD + 1
        words = (
            self._hashed(ids, word_count)
            .groupBy("word_no")
            .agg(F.bit_or("mask").alias("bits"))
        )
        filter_df = words.selectExpr("*", f"{word_count}L AS word_count")
        self._words.write(filter_df, self._words.next_batch())

    def screen(self, df: DataFrame) -> DataFrame:
        """Add a `maybe_stored` flag, true for every id in the history and rare false positives."""
        words = self._words.latest()
        first_row = words.first()
        probes = self._hashed(df, first_row.word_count if first_row else 1)
        return probes.join(words, "word_no", "left").selectExpr(
            *df.columns, "(bits & mask) <=> mask AS maybe_stored"
        )

    def _hashed(self, df: DataFrame, word_count: int) -> DataFrame:
        bit_exprs = (
            f"shiftleft(1L, int((choices >> {6 * i}) & 63))" for i in range(BITS_PER_ID)
        )
        return df.selectExpr(
            "*",
            f"pmod(xxhash64({self._column}), {word_count}L) AS word_no",
            f"xxhash64({self._column}, 1) AS choices",
            f"{' | '.join(bit_exprs)} AS mask",
        )
