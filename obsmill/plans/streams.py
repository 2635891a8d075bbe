"""Streaming jobs that each consume a table in the data folder.

A job stops after processing all available data, unless `every` sets a trigger interval.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsmill.operators import decode
from obsmill.operators.flatten import flatten_stage
from obsmill.operators.ingest import SURFACE_REPORTS_SUBSCRIPTION, ingest_stage
from obsmill.operators.stage import run_stage
from obsmill.plans.inputs import (
    STAGE_NAMES,
    build_feed_config,
    open_warehouse_with_offsets,
    resolve_output_folder,
    load_recorded_mirrors,
    build_stage,
    build_stages_by_input,
)
from obsmill.schemas import FLAT_OBSERVATION, LOG_RECORD, LOGS, POSITION_COLUMNS, to_ddl
from obsmill.sources import logs
from obsmill.sources.folders import Folder, create_scratch_folder
from obsmill.sources.logs import ACCEPTED, REJECTED, ErrorLog, FolderSink, KafkaSink
from obsmill.sources.tables import read_table, stream_table
from obsmill.streaming.cache_delay import CacheDelays
from obsmill.streaming.conditions import HourlyStatistics, LatestConditions
from obsmill.streaming.feed import FeedStream
from obsmill.streaming.health import ContentHealth, TopicSilences
from obsmill.streaming.loading import start_loading
from obsmill.streaming.runner import (
    AVAILABLE_NOW,
    run_concurrently,
    start,
    start_stage,
    start_stage_in_polls,
    build_trigger,
)
from obsmill.streaming.sessions import DedupSessions
from obsmill.warehouse.loader import Warehouse

ERROR_LOG = "error_log"
DEFAULT_POLLS = 4
LIVE_BATCH_SIZE = 1_000_000


def stream_messages_to_observations(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: str | None = None,
    subscription: str = SURFACE_REPORTS_SUBSCRIPTION,
    live_mirrors: bool = False,
    any_template: bool = False,
    compact: bool = False,
) -> DataFrame:
    """Stream raw messages into the observation table, deduplicating per poll, and return the table.

    With `compact`, the table is then rewritten without the rows retracted by late duplicates.
    """
    feed_config = build_feed_config(
        spark, data_dir, subscription, live_mirrors, any_template
    )
    job = FeedStream(resolve_output_folder(spark, output), feed_config)
    job.follow(stream_table(spark, data_dir, "raw_messages"), every)
    if compact:
        job.compact()
    return job.observations()


def stream_load_observations(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream the observation log into an empty table, starting from the stored offsets."""
    warehouse = open_warehouse_with_offsets(spark, data_dir, output)
    log = stream_table(spark, data_dir, "observation_log")
    start_loading(log, warehouse, build_trigger(every)).awaitTermination()
    return warehouse.observations()


def stream_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt and restart the flatten stage, and return each record's destination.

    This tests worst-case checkpoint recovery: a failure after a batch is written but before it is
    committed.
    """
    folder = create_scratch_folder(spark, "drill")
    stage = flatten_stage()
    sink = FolderSink(folder / "flat")
    checkpoint = folder / "checkpoint"
    features = read_table(spark, data_dir, "feature_log")
    log = logs.replay_in_segments(features, folder / "input", batches=2)

    def write_then_fail(records: DataFrame, batch_id: int) -> None:
        run_stage(stage, records, sink, batch_id)
        raise InterruptedError("stopped on purpose, as a recovery drill")

    try:
        start(log, write_then_fail, checkpoint, AVAILABLE_NOW).awaitTermination()
    except StreamingQueryException:
        if not sink.has(0):
            raise
    start_stage(stage, log, sink, checkpoint, AVAILABLE_NOW).awaitTermination()
    is_accepted = f"channel = '{ACCEPTED}'"
    return sink.read(FLAT_OBSERVATION).selectExpr(
        *POSITION_COLUMNS,
        f"if({is_accepted}, 'flat', 'dead_letter') AS destination",
        "record_key AS flat_key",
        f"if({is_accepted}, observed_property, NULL) AS observed_property",
        f"if({is_accepted}, observed_value, NULL) AS observed_value",
    )


def run_on_live_logs(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: str | None = None,
    live_mirrors: bool = False,
) -> DataFrame:
    """Run stages 2 to 6 concurrently, each consuming its own log, and return their record counts.

    Stages 2 to 5 share one error log.
    """
    folder = resolve_output_folder(spark, output)
    trigger = build_trigger(every)
    warehouse = Warehouse(folder / "warehouse")
    errors = ErrorLog(folder / ERROR_LOG)
    sinks = {}
    observation_log = stream_table(spark, data_dir, "observation_log")
    query_starters = [partial(start_loading, observation_log, warehouse, trigger)]
    for name, stage in build_stages_by_input(spark, data_dir, live_mirrors).items():
        sink = sinks[stage.name] = FolderSink(
            folder / stage.name, errors.part_of(stage.name)
        )
        log = stream_table(spark, data_dir, name)
        checkpoint = folder / "positions" / stage.name
        query_starters.append(
            partial(start_stage, stage, log, sink, checkpoint, trigger)
        )
    run_concurrently(query_starters)
    return _count_records(sinks, logs.read_dead_letters(errors.read()), warehouse)


def _count_records(
    sinks: Mapping[str, FolderSink], errors: DataFrame, warehouse: Warehouse
) -> DataFrame:
    accepted = {name: sink.accepted() for name, sink in sinks.items()}
    accepted["load"] = warehouse.observations()
    outcomes = [
        errors.selectExpr("stage", f"'{REJECTED}' AS channel", "reason"),
        warehouse.quarantine.read().selectExpr(
            "'load'", f"'{REJECTED}'", "'unreadable'"
        ),
        *(
            df.selectExpr(f"'{name}'", f"'{ACCEPTED}'", "NULL")
            for name, df in accepted.items()
        ),
    ]
    counts = (
        reduce(DataFrame.union, outcomes).groupBy("stage", "channel", "reason").count()
    )
    return counts.withColumnRenamed("count", "records")


def run_stage_alone(
    spark: SparkSession,
    data_dir: str,
    *,
    stage: str = "decode",
    input_log: str | None = None,
    output_log: str | None = None,
    error_log: str | None = None,
    batch_size: int | None = None,
    output: str | None = None,
    every: str | None = None,
    live_mirrors: bool = False,
    servers: str | None = None,
) -> DataFrame:
    """Run one of stages 2 to 5 standalone in fixed-size batches, and return the records written.

    The log arguments are paths. They default to the stage's table in the data folder and two
    folders in `output`, which also holds the stage's checkpoint. With Kafka `servers` they are
    topics, and the records written there are not returned. Without `every`, the default batch size
    for a stored log is a quarter of its records.
    """
    selected_stage = build_stage(spark, data_dir, stage, live_mirrors)
    folder = resolve_output_folder(spark, output)
    input_name, output_name = LOGS[STAGE_NAMES.index(stage) :][:2]
    errors = ErrorLog(
        Folder(spark, error_log) if error_log and not servers else folder / ERROR_LOG
    )
    sink_folder = (
        Folder(spark, output_log)
        if output_log and not servers
        else folder / output_name
    )
    sink = folder_sink = FolderSink(sink_folder, errors.part_of(stage))
    if servers:
        log = logs.stream_kafka_log(spark, servers, input_log or input_name)
        sink = KafkaSink(servers, output_log or output_name, error_log or ERROR_LOG)
    else:
        path = input_log or f"{data_dir}/{input_name}.parquet"
        log = logs.stream_stored_log(spark, path)
        if not batch_size and not every:
            record_count = spark.read.schema(to_ddl(LOG_RECORD)).parquet(path).count()
            batch_size = math.ceil(record_count / DEFAULT_POLLS)
    checkpoint = folder / "positions" / stage
    poll_size = batch_size or LIVE_BATCH_SIZE
    start_stage_in_polls(
        selected_stage, log, sink, checkpoint, poll_size, build_trigger(every)
    ).awaitTermination()
    return _read_written_records(
        folder_sink, errors.read().filter(F.col("stage") == stage)
    )


def _read_written_records(sink: FolderSink, errors: DataFrame) -> DataFrame:
    """Union a stage's output and error logs, with source offsets and the main feature fields."""
    feature_ddl = "id:string,reportId:string,conformsTo:array<string>,properties:struct<value:double>"
    accepted = sink.accepted(decode.REPORT_SCHEMA | {"batch": "bigint"})
    accepted = accepted.withColumn(
        "pair", F.from_json("record_json", f"data struct<{feature_ddl}>")
    )
    outputs = accepted.selectExpr(
        *(f"coalesce(source.{name}, {name}) AS {name}" for name in POSITION_COLUMNS),
        "coalesce(feature_no, 0) AS feature_no",
        "'output' AS destination",
        "record_key",
        "pair.data.id AS feature_id",
        "pair.data.reportId AS report_id",
        "pair.data.conformsTo AS conforms_to",
        "pair.data.properties.value AS observed_value",
        "batch AS batch_no",
    )
    dead_letters = errors.selectExpr(
        *POSITION_COLUMNS,
        "-1 AS feature_no",
        "'error' AS destination",
        "record_key",
        "batch AS batch_no",
    )
    return outputs.unionByName(dead_letters, allowMissingColumns=True)


def stream_through_logs(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: str | None = None,
    subscription: str = SURFACE_REPORTS_SUBSCRIPTION,
    live_mirrors: bool = False,
    servers: str | None = None,
) -> DataFrame:
    """Stream raw messages through all six stages, each consuming the previous stage's output log.

    This is more expensive than the single job, but lets other consumers read the intermediate
    logs. Deduplication is per batch. All stages write their dead letters to `error_log`. With Kafka
    `servers` the logs are topics.
    """
    folder = resolve_output_folder(spark, output)
    trigger = build_trigger(every)
    stages = [
        ingest_stage(subscription),
        *build_stages_by_input(spark, data_dir, live_mirrors).values(),
    ]
    log = stream_table(spark, data_dir, "raw_messages")
    query_starters = []
    for stage, name in zip(stages, LOGS):
        folder_sink = FolderSink(
            folder / name, ErrorLog(folder / ERROR_LOG).part_of(stage.name)
        )
        sink = KafkaSink(servers, name, ERROR_LOG) if servers else folder_sink
        checkpoint = folder / "positions" / stage.name
        query_starters.append(
            partial(start_stage, stage, log, sink, checkpoint, trigger)
        )
        log = logs.stream_kafka_log(spark, servers, name) if servers else sink.follow()
    warehouse = Warehouse(folder / "warehouse")
    query_starters.append(partial(start_loading, log, warehouse, trigger))
    if every:
        run_concurrently(query_starters)
    else:
        for start_query in query_starters:
            start_query().awaitTermination()
    return warehouse.observations().select(*FLAT_OBSERVATION)


def stream_dedup_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: str | None = None,
    end_of_input: bool = False,
) -> DataFrame:
    """Sessionize duplicates by data ID, keeping each session's first record and all mirror links.

    Trailing sessions stay open for the next run unless `end_of_input` is set.
    """
    job = DedupSessions(resolve_output_folder(spark, output))
    job.follow(stream_table(spark, data_dir, "notification_log"), every)
    # Without an output folder the job can't be resumed, so close any open sessions.
    if end_of_input or not output:
        job.finish()
    return job.sessions()


def stream_content_health(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count download and verification outcomes per hour."""
    job = ContentHealth(
        resolve_output_folder(spark, output), load_recorded_mirrors(spark, data_dir)
    )
    job.follow(stream_table(spark, data_dir, "pending_log"), every)
    return job.counts()


def stream_latest_conditions(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track the latest value for each station and property."""
    job = LatestConditions(resolve_output_folder(spark, output))
    job.follow(stream_table(spark, data_dir, "observation_log"), every)
    return job.conditions()


def stream_hourly_statistics(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Compute hourly statistics per topic and property, accounting for duplicates and late data."""
    job = HourlyStatistics(resolve_output_folder(spark, output))
    job.follow(stream_table(spark, data_dir, "observation_log"), every)
    return job.statistics()


def stream_topic_silences(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Detect gaps of more than five minutes in which a topic received no messages."""
    job = TopicSilences(resolve_output_folder(spark, output))
    messages = stream_table(spark, data_dir, "raw_messages")
    job.follow(messages.select("message_id", "topic", "received_at"), every)
    return job.alerts()


def stream_origin_cache_delay(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Measure how often and how quickly mirrors republished each origin notification."""
    job = CacheDelays(resolve_output_folder(spark, output))
    job.follow(stream_table(spark, data_dir, "raw_messages"), every)
    return job.delays()
