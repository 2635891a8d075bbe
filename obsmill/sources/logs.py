"""Keyed JSON logs stored in folders or Kafka topics.

Logs use the `schemas.LOG_RECORD` schema. Each stage outputs two logs, accepted records and dead
letters, distinguished by a `channel` column so that both are written in a single pass.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsmill.schemas import DEAD_LETTER, LOG_RECORD, POSITION_COLUMNS, Schema, to_ddl
from obsmill.session import configure
from obsmill.sources.folders import Folder
from obsmill.sources.stored import BatchTable
from obsmill.sources.tables import MAX_BYTES_PER_BATCH, stream_files

ACCEPTED = "accepted"
REJECTED = "rejected"


class LogSink(Protocol):
    """Sink for a stage's accepted and rejected records."""

    def has(self, batch: int) -> bool:
        """Return whether a previous attempt is known to have written this batch."""

    def write(self, records: DataFrame, batch: int) -> None:
        """Write log records that have a `channel` column."""


@dataclass(frozen=True)
class FolderSink:
    """Writes both channels to `<folder>/batch=N/channel=...`, atomically and exactly once.

    Extra columns from the stage are stored with the records so that reports don't have to parse
    the JSON again.

    If `errors` is set to the stage's partition of an `ErrorLog`, dead letters are moved there after
    the batch is committed. If the job stops between the two renames, the next `has` or `write` call
    for that batch completes the move.
    """

    folder: Folder
    errors: Folder | None = None

    def has(self, batch: int) -> bool:
        self._hand_over_errors(batch)
        return BatchTable(self.folder, LOG_RECORD).has(batch)

    def write(self, records: DataFrame, batch: int) -> None:
        BatchTable(self.folder, LOG_RECORD).write(
            records, batch, partition_by=["channel"]
        )
        self._hand_over_errors(batch)

    def read(self, extra: Schema | None = None) -> DataFrame:
        """Read both channels, including any `extra` columns."""
        return BatchTable(
            self.folder, {**LOG_RECORD, **(extra or {}), "channel": "string"}
        ).read()

    def accepted(self, extra: Schema | None = None) -> DataFrame:
        return self.read(extra).filter(F.col("channel") == ACCEPTED).drop("channel")

    def rejected(self) -> DataFrame:
        return self.read().filter(F.col("channel") == REJECTED).drop("channel")

    def follow(self) -> DataFrame:
        """Read the accepted records as a stream for the next stage."""
        reader = self.folder.spark.readStream.schema(to_ddl(LOG_RECORD))
        reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
        return reader.parquet(f"{self.folder.uri}/batch=*/channel={ACCEPTED}")

    def _hand_over_errors(self, batch: int) -> None:
        rejected_folder = self.folder / f"batch={batch}/channel={REJECTED}"
        if self.errors and rejected_folder.exists():
            rejected_folder.publish_as(self.errors.create() / f"batch={batch}")


@dataclass(frozen=True)
class ErrorLog:
    """Dead-letter log shared by any number of stages, stored as `<folder>/stage=S/batch=N`."""

    folder: Folder

    def part_of(self, stage: str) -> Folder:
        return self.folder / f"stage={stage}"

    def read(self) -> DataFrame:
        """Read the log, including the `stage` and `batch` partition columns."""
        schema = LOG_RECORD | {"stage": "string", "batch": "bigint"}
        return self.folder.spark.read.schema(to_ddl(schema)).parquet(
            self.folder.create().uri
        )


@dataclass(frozen=True)
class KafkaSink:
    """At-least-once sink for an output topic and an error topic. Replayed batches are resent."""

    servers: str
    topic: str
    error_topic: str

    def has(self, batch: int) -> bool:
        return False

    def messages(self, records: DataFrame) -> DataFrame:
        """Convert records to the schema expected by Spark's Kafka writer."""
        topic = F.when(F.col("channel") == ACCEPTED, self.topic).otherwise(
            self.error_topic
        )
        return records.select(
            topic.alias("topic"),
            F.col("record_key").alias("key"),
            F.col("record_json").alias("value"),
        )

    def write(self, records: DataFrame, batch: int) -> None:
        writer = self.messages(records).write.format("kafka")
        writer.option("kafka.bootstrap.servers", self.servers).save()


def stream_stored_log(spark: SparkSession, path: str) -> DataFrame:
    """Stream a Parquet file, a Parquet folder, or another stage's accepted records."""
    folder = Folder(configure(spark), path)
    if folder.children("batch="):
        return FolderSink(folder).follow()
    return stream_files(spark, folder.uri, LOG_RECORD)


def stream_kafka_log(
    spark: SparkSession, servers: str, topic: str, max_records: int = 5_000_000
) -> DataFrame:
    """Stream a topic from its earliest offset. Needs Spark's Kafka connector on the classpath."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": max_records,
        # Split high-volume topic partitions across multiple tasks.
        "minPartitions": spark.sparkContext.defaultParallelism,
    }
    return from_kafka_columns(
        configure(spark).readStream.format("kafka").options(**options).load()
    )


def from_kafka_columns(messages: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the log schema."""
    return messages.selectExpr(
        "CAST(`partition` AS bigint) AS partition_id",
        "`offset` AS koffset",
        "`timestamp` AS logged_at",
        "CAST(`key` AS string) AS record_key",
        "CAST(`value` AS string) AS record_json",
    )


def read_dead_letters(error_log: DataFrame) -> DataFrame:
    """Parse an error log into each rejected record's stage, position, reason, detail and data."""
    return _parse_dead_letters(error_log).select(
        "stage", *POSITION_COLUMNS, "reason", "detail", "data"
    )


def rejected_records(error_log: DataFrame, stage: str) -> DataFrame:
    """Return the records rejected by `stage` as an unkeyed log for reprocessing."""
    dead_letters = _parse_dead_letters(error_log).filter(F.col("stage") == stage)
    return dead_letters.withColumnRenamed("data", "record_json").select(*LOG_RECORD)


def _parse_dead_letters(error_log: DataFrame) -> DataFrame:
    schema = {**DEAD_LETTER, **{name: LOG_RECORD[name] for name in POSITION_COLUMNS}}
    parsed = error_log.withColumn("letter", F.from_json("record_json", to_ddl(schema)))
    return parsed.select("logged_at", "record_key", "letter.*")


def replay_in_segments(log: DataFrame, folder: Folder, batches: int) -> DataFrame:
    """Replay a stored log in about `batches` micro-batches, regardless of its input file count."""
    spark = log.sparkSession
    num_files = max(log.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism)
    files_per_batch = num_files // batches + 1
    log.repartition(files_per_batch * batches, *POSITION_COLUMNS).write.parquet(
        folder.uri
    )
    reader = spark.readStream.schema(log.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(folder.uri)
