"""Common interface and runner for built-in and user-defined processing stages."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from obsmill.functions.columns import alias_columns
from obsmill.functions.json_text import to_json_text
from obsmill.schemas import POSITION_COLUMNS
from obsmill.session import defaults
from obsmill.sources.logs import ACCEPTED, REJECTED, LogSink

logger = logging.getLogger(__name__)

OFFSETS_PER_INPUT = 1 << 12
PARTITIONS_PER_LANE = 1 << 32
# Limit memory: a Python worker holds several copies of its Arrow batch (10,000 payloads by default).
SMALL_ARROW_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "256k"}


@dataclass(frozen=True)
class Stage:
    """A transformation from an input log to an output log.

    `apply` maps input records to outcomes: the log columns, a `reason` that is null for an accepted
    record, and optionally a `detail`. A rejected outcome keeps the input's `record_json`.
    `counters` maps metric names to SQL aggregates over the outcomes.

    An output record inherits the partition and offset of its input. A fan-out stage, which emits
    several records per input, sets `numbered_by` to the column holding their zero-based index.
    Output positions are then derived from the input position and that index.
    """

    name: str
    apply: Callable[[DataFrame], DataFrame]
    counters: Mapping[str, str] = field(default_factory=dict)
    numbered_by: str | None = None


def run_stage(
    stage: Stage, records: DataFrame, sink: LogSink, batch: int = 0
) -> dict[str, int]:
    """Write a stage's records and dead letters in one pass, and return its counters.

    If the batch already exists in the sink, skip it and return an empty dict.
    """
    if sink.has(batch):
        return {}
    counters = {
        ACCEPTED: "count_if(reason IS NULL)",
        REJECTED: "count(reason)",
        **stage.counters,
    }
    observation = Observation()
    outcomes_df = stage.apply(records).observe(
        observation,
        *(F.expr(aggregate).alias(name) for name, aggregate in counters.items()),
    )
    routed_df = route(stage.name, outcomes_df)
    with defaults(records.sparkSession, SMALL_ARROW_BATCHES):
        sink.write(
            (
                _assign_fan_out_offsets(routed_df, stage.numbered_by)
                if stage.numbered_by
                else routed_df
            ),
            batch,
        )
    metrics = {name: value or 0 for name, value in observation.get.items()}
    logger.info("stage %s, batch %d: %s", stage.name, batch, metrics)
    return metrics


def route(stage_name: str, outcomes_df: DataFrame) -> DataFrame:
    """Assign each outcome a channel, and convert rejected records to dead letters with null keys."""
    is_accepted = F.isnull("reason")
    dead_letter = _build_dead_letter(stage_name, outcomes_df)
    return outcomes_df.withColumns(
        {
            "channel": F.when(is_accepted, ACCEPTED).otherwise(REJECTED),
            "record_key": F.when(is_accepted, F.col("record_key")),
            "record_json": F.when(is_accepted, F.col("record_json")).otherwise(
                dead_letter
            ),
        }
    )


def error_log(runs: Iterable[tuple[Stage, DataFrame]]) -> DataFrame:
    """Apply each stage to its own input and union the dead letters into one log with null keys."""

    def get_dead_letters(stage: Stage, records_df: DataFrame) -> DataFrame:
        rejected_df = stage.apply(records_df).filter("reason IS NOT NULL")
        record_columns = alias_columns(
            record_key=F.lit(None).cast("string"),
            record_json=_build_dead_letter(stage.name, rejected_df),
        )
        return rejected_df.select(*POSITION_COLUMNS, "logged_at", *record_columns)

    return reduce(DataFrame.unionByName, (get_dead_letters(*run) for run in runs))


def _assign_fan_out_offsets(routed_df: DataFrame, number: str) -> DataFrame:
    """Allocate an offset range per input record, overflowing into extra partitions when it is full."""
    overflow_index = f"({number} div {OFFSETS_PER_INPUT})"
    relative_offset = f"{number} % {OFFSETS_PER_INPUT}"
    position_exprs = {
        "partition_id": f"partition_id + {overflow_index} * {PARTITIONS_PER_LANE}",
        "koffset": f"koffset * {OFFSETS_PER_INPUT} + {relative_offset}",
    }
    return routed_df.withColumns(
        {
            name: F.expr(f"if(reason IS NULL, {sql}, {name})")
            for name, sql in position_exprs.items()
        }
    )


def _build_dead_letter(stage_name: str, outcomes_df: DataFrame) -> Column:
    """Build dead-letter JSON, embedding the input as a string so unparsable text can be replayed."""
    fields = alias_columns(
        stage=F.lit(stage_name),
        reason=F.col("reason"),
        detail=F.col("detail") if "detail" in outcomes_df.columns else F.lit(None),
        data=F.col("record_json"),
    )
    return to_json_text(F.struct(*fields, *POSITION_COLUMNS))
