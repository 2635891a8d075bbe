"""Batch jobs that run each processing stage once on its input log.

An `output` folder that already contains the run's results is left unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsmill.operators import content, decode, dedup, flatten, ingest
from obsmill.operators.rekey import rekey_by_mirror
from obsmill.operators.reports import EXTENDED_DIALECT
from obsmill.operators.stage import Stage, error_log, run_stage
from obsmill.plans.inputs import (
    resolve_output_folder,
    load_recorded_mirrors,
    build_stages_by_input,
)
from obsmill.schemas import FLAT_OBSERVATION, LOG_RECORD, POSITION_COLUMNS
from obsmill.sources.descriptors import DescriptorTables
from obsmill.sources.folders import materialize
from obsmill.sources.http_mirrors import HttpMirrors
from obsmill.sources.logs import FolderSink, read_dead_letters, rejected_records
from obsmill.sources.stored import BatchTable
from obsmill.sources.tables import read_for_parsing


def _run_to_sink(stage: Stage, records: DataFrame, output: str | None) -> FolderSink:
    sink = FolderSink(resolve_output_folder(records.sparkSession, output))
    run_stage(stage, records, sink)
    return sink


def ingest_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    subscription: str = ingest.SURFACE_REPORTS_SUBSCRIPTION,
) -> DataFrame:
    """Write messages matching the subscription to a keyed log and return each message's outcome."""
    messages = read_for_parsing(spark, data_dir, "raw_messages")
    sink = _run_to_sink(ingest.ingest_stage(subscription), messages, output)
    return sink.read(ingest.REPORT).select(*ingest.REPORT)


def validate_and_dedup(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Keep the first valid notification per data ID, merging the mirror links of its duplicates."""
    sink = _run_to_sink(
        dedup.dedup_stage(),
        read_for_parsing(spark, data_dir, "notification_log"),
        output,
    )
    return sink.accepted(dedup.REPORT).select(*dedup.REPORT)


def fetch_and_verify_content(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fetch and verify each notification's payload, and return its route and outcome."""
    stage = content.content_stage(load_recorded_mirrors(spark, data_dir))
    return content.read_outcomes(
        _run_to_sink(stage, read_for_parsing(spark, data_dir, "pending_log"), output)
    )


def fetch_from_live_mirrors(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fetch and verify each payload like `fetch_and_verify_content`, but download over HTTP."""
    stage = content.content_stage(HttpMirrors())
    return content.read_outcomes(
        _run_to_sink(stage, read_for_parsing(spark, data_dir, "pending_log"), output)
    )


def replay_integrity_failures(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Search the mirrors for a valid copy of each payload that failed its integrity check."""
    stage = content.replay_stage(load_recorded_mirrors(spark, data_dir))
    sink = _run_to_sink(stage, read_for_parsing(spark, data_dir, "pending_log"), output)
    return sink.read(content.REPLAY_REPORT_SCHEMA).select(
        *POSITION_COLUMNS, *content.REPLAY_REPORT_SCHEMA
    )


def decode_reports(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Decode each BUFR report into one feature per measurement."""
    stage = decode.decode_stage(DescriptorTables.read(spark, data_dir, meanings=True))
    sink = _run_to_sink(stage, read_for_parsing(spark, data_dir, "content_log"), output)
    return sink.accepted(decode.REPORT_SCHEMA).select(
        "source.*", *decode.FEATURE_SCHEMA
    )


def replay_decoding_failures(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Replay the decode stage's dead letters with the extended decoder and return each outcome.

    Older editions and compressed bulletins are written to the feature log. A report that can't be
    fully decoded remains a dead letter, with the cause in `detail`.
    """
    tables = DescriptorTables.read(spark, data_dir, meanings=True, versions=True)
    stage = decode.decode_stage(tables)
    errors = error_log([(stage, read_for_parsing(spark, data_dir, "content_log"))])
    records = rejected_records(materialize(errors, "errors"), stage.name)
    sink = _run_to_sink(decode.decode_stage(tables, EXTENDED_DIALECT), records, output)
    outcomes = sink.read(decode.REPORT_SCHEMA | {"detail": "string"})
    # Include the inputs: a report with no measurements emits no rows but still counts as recovered.
    outcomes_with_inputs = outcomes.select(
        "source.*", "feature_no", "detail"
    ).unionByName(records.select(*POSITION_COLUMNS), allowMissingColumns=True)
    return outcomes_with_inputs.groupBy(*POSITION_COLUMNS).agg(
        (F.count("detail") == 0).alias("recovered"),
        F.count("feature_no").alias("features"),
        F.max("detail").alias("detail"),
    )


def flatten_observations(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    latitude_first: bool = False,
) -> DataFrame:
    """Flatten each feature and its notification into an observation row."""
    log = read_for_parsing(spark, data_dir, "feature_log")
    flat_df = _run_to_sink(flatten.flatten_stage(latitude_first), log, output).accepted(
        FLAT_OBSERVATION
    )
    return flat_df.selectExpr(
        *POSITION_COLUMNS, "record_key AS flat_key", *FLAT_OBSERVATION
    )


def run_custom_stage(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Run an example custom stage that rekeys notifications by their first mirror."""
    log = read_for_parsing(spark, data_dir, "pending_log")
    sink = _run_to_sink(Stage("rekey", rekey_by_mirror), log, output)
    return sink.read({"reason": "string"}).selectExpr(
        *POSITION_COLUMNS, "record_key AS new_key", "reason"
    )


def dead_letter_log(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the dead letters from stages 2 to 5 to one error log, each with its original record."""
    stages = build_stages_by_input(spark, data_dir)
    stage_inputs = [
        (stage, read_for_parsing(spark, data_dir, name))
        for name, stage in stages.items()
    ]
    error_table = BatchTable(resolve_output_folder(spark, output), LOG_RECORD)
    error_table.write(error_log(stage_inputs), batch=0)
    return read_dead_letters(error_table.read())


def dedup_per_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate only within polls of 50 records, and flag duplicates that remain across polls."""
    return dedup.deduplicate_within_polls(
        read_for_parsing(spark, data_dir, "notification_log")
    )
