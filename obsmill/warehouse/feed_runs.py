"""Batch runs of the full feed pipeline and their output tables."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from obsmill.functions.times import clock_time
from obsmill.operators import feed as steps
from obsmill.operators.feed import FeedConfig
from obsmill.sources.folders import Folder, materialize, scratch_scope
from obsmill.sources.stored import BatchTable

logger = logging.getLogger(__name__)

COUNTER_SCHEMA = {"metric": "string", "total": "bigint", "run_at": "timestamp"}


class FeedRuns:
    """Observations, dead letters and counters, published together per run. Reads use the latest run."""

    def __init__(self, folder: Folder):
        self._observations = BatchTable(
            folder, steps.STORED_ROW_SCHEMA, "orc", part="observations"
        )
        self._dead_letters = BatchTable(
            folder, steps.REJECT_SCHEMA, part="dead_letters"
        )
        self._counters = BatchTable(folder, COUNTER_SCHEMA, part="counters")

    def run(
        self, messages: DataFrame, config: FeedConfig, clock: datetime | None = None
    ) -> dict[str, int]:
        """Process raw messages, deduplicating across the whole input, and return the stage counters."""
        batch = self._observations.next_batch()
        with scratch_scope(messages.sparkSession), self._observations.staged(
            batch
        ) as staging:
            screened = materialize(steps.screen(messages, config), "screened")
            processed = materialize(
                steps.process_screened_messages(screened, config), "settled"
            )
            counters = steps.counters(screened, processed).withColumn(
                "run_at", clock_time(clock)
            )
            self._observations.save(steps.observations(processed, config), staging)
            self._dead_letters.save(
                steps.get_rejected_records(screened, processed, config), staging
            )
            self._counters.save(counters, staging)
        totals = {row.metric: row.total for row in self.counters().collect()}
        logger.info("feed run: %s", totals)
        return totals

    def observations(self) -> DataFrame:
        return self._observations.latest()

    def dead_letters(self) -> DataFrame:
        return self._dead_letters.latest()

    def counters(self) -> DataFrame:
        return self._counters.latest()
