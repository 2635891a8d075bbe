"""End-to-end streaming feed job that deduplicates messages within receipt-time poll windows."""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsmill.functions.times import slot_start
from obsmill.operators import feed as steps
from obsmill.operators.feed import DEDUP_KEY, FeedConfig
from obsmill.schemas import Schema
from obsmill.sources.folders import Folder, materialize
from obsmill.sources.stored import BatchTable, HourlyAppendTable
from obsmill.streaming.runner import StreamJob

logger = logging.getLogger(__name__)

POLL_INTERVAL = timedelta(seconds=10)
# The last processing result of each message retained by deduplication.
DEDUP_STATE_SCHEMA = {
    **{name: steps.SCREENED_SCHEMA[name] for name in (*DEDUP_KEY, "message_id")},
    "copies": "bigint",
    "result": "bigint",
}


class FeedStream(StreamJob):
    """Writes observations as soon as messages arrive, and corrects them if duplicates arrive late.

    A watermark would delay every poll window and still drop later data. Instead, a batch that adds
    duplicates to an earlier window rereads that hourly partition and reprocesses the affected data
    IDs. Usually only the copy count changes. If the retained message or its download changes, the
    previous result is recorded as withdrawn and excluded by the read methods and `compact`.
    """

    def __init__(
        self, folder: Folder, config: FeedConfig, poll: timedelta = POLL_INTERVAL
    ):
        super().__init__(folder)
        self._feed = replace(config, mirrors=config.mirrors.for_small_batches())
        self._poll = poll
        self._messages = HourlyAppendTable(folder / "messages", steps.SCREENED_SCHEMA)
        self._settlements = HourlyAppendTable(
            folder / "settlements", DEDUP_STATE_SCHEMA
        )
        self._observations = self._part("observations", steps.STORED_ROW_SCHEMA, "orc")
        self._dead_letters = self._part("dead_letters", steps.REJECT_SCHEMA)
        self._verdicts = self._part("verdicts", steps.OUTCOME_SCHEMA)
        self._withdrawn = self._part(
            "withdrawn", {"message_id": "bigint", "with_rows": "boolean"}
        )
        self.compacted = BatchTable(
            folder / "compacted", steps.STORED_ROW_SCHEMA, "orc"
        )

    def process(self, df: DataFrame, batch: int) -> None:
        poll_start = slot_start(F.col("poll"), self._poll)
        if not self._observations.has(batch):
            self._settle(df, batch, poll_start)
        # Read state from the committed batch, since downloading again may give a different result.
        dedup_state = BatchTable(
            self.folder / "output", DEDUP_STATE_SCHEMA, part="verdicts"
        )
        self._settlements.append(dedup_state.read_batch(batch), batch, poll_start)

    def _settle(self, df: DataFrame, batch: int, poll_start: Column) -> None:
        config = self._feed
        screened = materialize(steps.screen(df, config, self._poll), "screened")
        valid = screened.filter("valid")
        history, prev_state = (
            table.earlier(batch, valid, poll_start).join(valid, DEDUP_KEY, "left_semi")
            for table in (self._messages, self._settlements)
        )
        results = steps.process_screened_messages(
            screened.unionByName(history.filter("valid")), config
        )
        result_hash = F.xxhash64("fate", "outcome", "measured")
        results = materialize(results.withColumn("result", result_hash), "settled")
        join_keys = ["message_id", "result"]
        latest = F.max_by(F.struct(*join_keys), "copies").alias("latest")
        prev_state = prev_state.groupBy(*DEDUP_KEY).agg(latest).select("latest.*")
        changed = results.join(prev_state, join_keys, "left_anti")
        withdrawn = prev_state.join(results, join_keys, "left").withColumn(
            "with_rows", F.isnull("fate")
        )
        self._messages.append(screened, batch, poll_start)
        with self._observations.staged(batch) as staging:
            self._observations.save(steps.observations(changed, config), staging)
            self._dead_letters.save(
                steps.get_rejected_records(screened, changed, config), staging
            )
            self._verdicts.save(
                results.select(*steps.OUTCOME_SCHEMA | DEDUP_STATE_SCHEMA), staging
            )
            self._withdrawn.save(withdrawn.select("message_id", "with_rows"), staging)
        logger.info(
            "feed batch %d: %s",
            batch,
            dict(steps.counters(screened, results).collect()),
        )

    def compact(self) -> None:
        """Compact the current observations into one plain ORC table, the base for later reads."""
        if last_batch := self._observations.batches()[-1:]:
            self.compacted.write(self._current_observations(*last_batch), *last_batch)

    def snapshot_tables(self) -> list[BatchTable]:
        return [self.compacted]

    def observations(self) -> DataFrame:
        return self._current_observations(self._observations.next_batch() - 1)

    def dead_letters(self) -> DataFrame:
        last_batch = self._dead_letters.next_batch() - 1
        return self._current(self._dead_letters.read(), last_batch, "with_rows")

    def counters(self) -> DataFrame:
        """Return cumulative counters. Unlike logged ones, they count a reprocessed window once."""
        last_batch = self._verdicts.next_batch() - 1
        outcomes = self._current(self._verdicts.read(), last_batch, "true")
        return steps.counters(self._messages.read(before=last_batch + 1), outcomes)

    def _part(
        self, name: str, schema: Schema, file_format: str = "parquet"
    ) -> BatchTable:
        return BatchTable(
            self.folder / "output", {**schema, "batch": "bigint"}, file_format, name
        )

    def _current_observations(self, last_batch: int) -> DataFrame:
        snapshot_id = max(
            (n for n in self.compacted.batches() if n <= last_batch), default=-1
        )
        compacted = self.compacted.latest(snapshot_id + 1).withColumn(
            "batch", F.lit(snapshot_id)
        )
        df = compacted.unionByName(self._observations.read(after=snapshot_id))
        return self._current(df, last_batch, "with_rows")

    def _current(
        self, df: DataFrame, last_batch: int, withdrawal_filter: str
    ) -> DataFrame:
        # Read both tables as of the same batch, in case one is committed between the file listings.
        batch_filter = F.col("batch") <= last_batch
        withdrawn = (
            self._withdrawn.read().filter(batch_filter).filter(withdrawal_filter)
        )
        withdrawn = withdrawn.selectExpr(
            "message_id AS withdrawn_id", "batch AS withdrawn_in"
        )
        is_superseded = F.expr("message_id = withdrawn_id AND batch < withdrawn_in")
        return (
            df.filter(batch_filter)
            .join(withdrawn, is_superseded, "left_anti")
            .drop("batch")
        )
