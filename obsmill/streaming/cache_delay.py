"""Measures how long mirrors take to republish origin messages, and which they never republish."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsmill.functions.columns import floor_div, alias_columns
from obsmill.functions.times import MINUTE, to_micros
from obsmill.operators.ingest import read_messages
from obsmill.sources.folders import Folder, materialize
from obsmill.sources.stored import BatchTable, HourlyAppendTable
from obsmill.streaming.runner import StreamJob

ARRIVAL_SCHEMA = {
    "message_id": "bigint",
    "data_id": "string",
    "received_at": "timestamp",
    "is_origin": "boolean",
}
MATCH_SCHEMA = {
    "message_id": "bigint",
    "data_id": "string",
    "cache_copies": "bigint",
    "first_delay_s": "double",
}


class CacheDelays(StreamJob):
    """Matches each origin message to cache messages with the same data ID within a time range.

    Each batch appends only new matches: its origin messages against all cache messages so far, and
    earlier origin messages against its cache messages. Totals are independent of arrival order.
    """

    def __init__(
        self, folder: Folder, before: timedelta = MINUTE, after: timedelta = 10 * MINUTE
    ):
        super().__init__(folder)
        self._range = before, after
        self._sightings = HourlyAppendTable(folder / "sightings", ARRIVAL_SCHEMA)
        self._matches = BatchTable(folder / "matches", MATCH_SCHEMA)

    def process(self, df: DataFrame, batch: int) -> None:
        topic = F.col("topic")
        is_origin = topic.startswith("origin/")
        messages, _ = read_messages(df.filter(is_origin | topic.startswith("cache/")))
        arrivals = messages.filter("data_id != ''").withColumn("is_origin", is_origin)
        new_arrivals = materialize(arrivals.select(*ARRIVAL_SCHEMA), "sightings")
        self._sightings.append(new_arrivals, batch, "received_at")
        time = F.col("received_at")
        margin = F.lit(max(self._range))
        previous = self._sightings.earlier(
            batch, new_arrivals, time - margin, time + margin
        )
        candidates = new_arrivals.withColumn("is_new", F.lit(True)).unionByName(
            previous.join(new_arrivals, "data_id", "left_semi").withColumn(
                "is_new", F.lit(False)
            )
        )
        self._matches.write(find_new_matches(candidates, *self._range), batch)

    def delays(self) -> DataFrame:
        """Return one row per origin message; `first_delay_s` is null if it has no cache match."""
        totals = alias_columns(
            cache_copies=F.sum("cache_copies"), first_delay_s=F.min("first_delay_s")
        )
        return self._matches.read().groupBy("message_id", "data_id").agg(*totals)


def find_new_matches(
    arrivals: DataFrame, before: timedelta, after: timedelta
) -> DataFrame:
    """Per origin, count matches where either message `is_new` and find the overall minimum delay.

    A join would produce a Cartesian product of origin and cache messages for a skewed data ID.
    Instead, time is split into buckets as long as the match range, so each range covers the end of
    one bucket and the start of the next. Running aggregates in both directions then give each
    origin's result in two lookups.
    """
    cache_counts = (
        arrivals.filter("NOT is_origin")
        .groupBy("data_id", F.unix_micros("received_at").alias("instant"))
        .agg(F.count("*").alias("all_caches"), F.count_if("is_new").alias("new_caches"))
        .selectExpr("*", "instant AS cached_at", "0 AS side")
    )
    # Bounds are inclusive: on ties, the start sorts before cache messages and the end after them.
    start = f"origin_at - {to_micros(before)}"
    end = f"origin_at + {to_micros(after)}"
    range_bounds = (
        arrivals.filter("is_origin")
        .selectExpr(
            "message_id", "data_id", "is_new", "unix_micros(received_at) AS origin_at"
        )
        .selectExpr("*", f"stack(2, {start}, -1, {end}, 1) AS (instant, side)")
    )
    bucket = Window.partitionBy(
        "data_id", floor_div(F.col("instant"), to_micros(before + after))
    )
    running_frame = (Window.unboundedPreceding, Window.currentRow)
    asc_window = bucket.orderBy("instant", "side").rowsBetween(*running_frame)
    desc_window = bucket.orderBy(F.desc("instant"), F.desc("side")).rowsBetween(
        *running_frame
    )
    agg_funcs = {"all_caches": F.sum, "new_caches": F.sum, "cached_at": F.min}
    is_start = F.expr("side < 0")
    range_aggregates = {
        name: F.when(is_start, func(name).over(desc_window)).otherwise(
            func(name).over(asc_window)
        )
        for name, func in agg_funcs.items()
    }
    return (
        range_bounds.unionByName(cache_counts, allowMissingColumns=True)
        .withColumns(range_aggregates)
        .filter("side != 0")
        .groupBy("message_id", "data_id", "is_new")
        .agg(
            F.expr(
                "coalesce(sum(if(is_new, all_caches, new_caches)), 0) AS cache_copies"
            ),
            F.expr("min(cached_at - origin_at) / 1e6 AS first_delay_s"),
        )
        .filter("is_new OR cache_copies > 0")
        .drop("is_new")
    )
