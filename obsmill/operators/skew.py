"""Add group-level aggregates to every row, using salting to handle skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NUM_SALT_BUCKETS = 1024

# An aggregate function (`F.min`, `F.max` or `F.sum`) and its input column.
AggregateSpec = tuple[Callable[[Column | str], Column], Column | str]


class SaltedGroups:
    """Rows grouped by `keys`, with each group salted into at most `NUM_SALT_BUCKETS` buckets.

    A window over the keys sends a whole group to one task. So does joining an aggregate back to
    its rows: that join reuses the aggregate's partitions, which adaptive query execution cannot
    split. This class avoids the skew by including the salt in the join key.

    The salt is a hash of `piece`, which must vary within a large group. If adjacent rows share a
    value, such as an offset block, a small group stays in one bucket and has no salting overhead.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], piece: Column | str):
        self._rows = rows.withColumn(
            "_salt", F.pmod(F.hash(piece), F.lit(NUM_SALT_BUCKETS))
        )
        self._keys = list(keys)

    def totals(self, **aggregates: AggregateSpec) -> DataFrame:
        """Return one row per group and salt bucket, with aggregates over the whole group."""
        partial_totals_df = self._rows.groupBy(*self._keys, "_salt").agg(
            *(
                agg_func(column).alias(name)
                for name, (agg_func, column) in aggregates.items()
            )
        )
        group_window = Window.partitionBy(*self._keys)
        group_totals = {
            name: agg_func(name).over(group_window)
            for name, (agg_func, _) in aggregates.items()
        }
        return partial_totals_df.withColumns(group_totals)

    def join(self, totals_df: DataFrame, how: str = "inner") -> DataFrame:
        """Join the rows to `totals_df`, which may be pre-filtered to the groups of interest."""
        return self._rows.join(totals_df, [*self._keys, "_salt"], how).drop("_salt")

    def with_totals(self, **aggregates: AggregateSpec) -> DataFrame:
        return self.join(self.totals(**aggregates))
