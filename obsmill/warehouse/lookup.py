"""A copy of the observation table laid out for data skipping, as a substitute for indexes."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsmill.functions.columns import all_of
from obsmill.schemas import OBSERVATION
from obsmill.sources.folders import Folder
from obsmill.sources.stored import BatchTable

TimeRange = tuple[datetime | None, datetime | None]


@dataclass(frozen=True)
class Lookup:
    """Filters combined with AND. Ranges are half-open, [start, end); None means unbounded."""

    station: str | None = None
    observed_property: str | None = None
    topic: str | None = None
    observed: TimeRange = (None, None)
    received: TimeRange = (None, None)
    logged_ms: tuple[int | None, int | None] = (None, None)

    def condition(self) -> Column:
        values = {
            "wigos_id": self.station,
            "observed_property": self.observed_property,
            "meta_topic": self.topic,
        }
        ranges = {
            "result_time": self.observed,
            "meta_time_received": self.received,
            "ktimestamp": self.logged_ms,
        }
        filters = [
            F.col(name) == value for name, value in values.items() if value is not None
        ]
        filters += [
            F.col(name) >= start
            for name, (start, _) in ranges.items()
            if start is not None
        ]
        filters += [
            F.col(name) < end for name, (_, end) in ranges.items() if end is not None
        ]
        start, end = self.observed
        if start:
            filters.append(F.col("report_date") >= F.to_date(F.lit(start)))
        if end:
            filters.append(F.col("report_date").cast("timestamp") < end)
        return all_of([F.lit(True), *filters])


class LookupTable:
    """An ORC table that supports data skipping for every `Lookup` filter.

    The table is partitioned by date, which also narrows each file's range of receipt and log
    times. Within a partition, rows are clustered by property, topic and station, so ORC min/max
    statistics prune most row groups, and Bloom filters prune most of the rest.
    """

    def __init__(self, folder: Folder):
        self._versions = BatchTable(
            folder, {**OBSERVATION, "report_date": "date"}, "orc"
        )

    def rebuild(self, observations: DataFrame) -> None:
        sort_keys = [
            "report_date",
            "observed_property",
            "meta_topic",
            "wigos_id",
            "result_time",
        ]
        dated_df = observations.withColumn("report_date", F.to_date("result_time"))
        clustered_df = dated_df.hint("rebalance", *sort_keys[:2]).sortWithinPartitions(
            *sort_keys
        )
        with self._versions.staged(self._versions.next_batch()) as staging:
            writer = self._versions.writer(clustered_df).partitionBy("report_date")
            writer.option("orc.bloom.filter.columns", "wigos_id,meta_topic").save(
                staging.uri
            )

    def find(self, lookup: Lookup = Lookup()) -> DataFrame:
        return self._versions.latest().filter(lookup.condition()).drop("report_date")
