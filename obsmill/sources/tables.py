"""Batch and streaming readers for the landed Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from obsmill import schemas
from obsmill.session import configure

MAX_BYTES_PER_BATCH = 16 << 30


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, a file or a folder, with its declared schema."""
    reader = configure(spark).read.schema(schemas.to_ddl(schemas.TABLES[name]))
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for CPU-heavy parsing, repartitioning across all cores if needed."""
    return repartition_if_needed(read_table(spark, data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_bytes: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Stream a table, reading whole files up to `max_bytes` per micro-batch."""
    return stream_files(
        spark, f"{data_dir}/{name}.parquet", schemas.TABLES[name], max_bytes
    )


def stream_files(
    spark: SparkSession,
    path: str,
    schema: schemas.Schema,
    max_bytes: int = MAX_BYTES_PER_BATCH,
) -> DataFrame:
    reader = configure(spark).readStream.schema(schemas.to_ddl(schema))
    parent, slash, name = path.rpartition("/")
    # The braces make the path a glob, which can match either a single file or a folder.
    return reader.option("maxBytesPerTrigger", max_bytes).parquet(
        f"{parent}{slash}{{{name}}}"
    )


def repartition_if_needed(df: DataFrame, key: str | None = None) -> DataFrame:
    """Repartition only if the current partition count would leave at least half the cores idle.

    `key` defaults to `koffset` for log records and `message_id` for messages.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 > cores:
        return df
    default_key = "koffset" if "koffset" in df.columns else "message_id"
    return df.repartition(cores, key or default_key)
