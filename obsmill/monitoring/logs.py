"""Log health metrics: partition skew and values that load as null."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsmill.functions.columns import alias_columns
from obsmill.schemas import FLAT_JSON, FLAT_OBSERVATION


def summarize_partition_balance(logs_by_name: Mapping[str, DataFrame]) -> DataFrame:
    """Return the record share, offset gaps and time range of each partition of each log.

    Each partition has one consumer, so an oversized partition bottlenecks its whole stage. A
    partition that ends early indicates a stalled producer. Record bodies are not read.
    """
    tagged_dfs = (
        log_df.withColumn("log_name", F.lit(name))
        for name, log_df in logs_by_name.items()
    )
    partition_stats_df = (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy("log_name", "partition_id")
        .agg(
            F.count("*").alias("records"),
            F.expr("count_if(record_key IS NULL) AS keyless"),
            F.expr("max(koffset) - min(koffset) + 1 - count(*) AS skipped_offsets"),
            F.min("logged_at").alias("first_logged_at"),
            F.max("logged_at").alias("last_logged_at"),
        )
    )
    share = F.col("records") / F.sum("records").over(Window.partitionBy("log_name"))
    return partition_stats_df.withColumn("share", share)


def count_null_causes(log_df: DataFrame) -> DataFrame:
    """Count the flat log values that load into the observation table as null, by topic and column.

    A value is `missing` if it is absent or null, and `unreadable` if it has the wrong type or time
    format. The loader rejects neither case, so this data loss is not reported anywhere else.
    """
    records_df, record = FLAT_JSON.parse(log_df)

    def build_null_counts(column_name: str, data_type: str) -> Column:
        value = record[column_name]
        is_missing = value.is_absent() | value.is_null()
        is_unreadable = value.typed(data_type).isNull() & ~is_missing
        counts = alias_columns(
            missing=F.count_if(is_missing), unreadable=F.count_if(is_unreadable)
        )
        return F.struct(F.lit(column_name).alias("column_name"), *counts)

    null_counts = F.array(
        *(
            build_null_counts(name, data_type)
            for name, data_type in FLAT_OBSERVATION.items()
        )
    )
    return (
        records_df.filter(record.is_object())
        .groupBy(record["meta_topic"].text().alias("meta_topic"))
        .agg(F.count("*").alias("records"), null_counts.alias("columns"))
        .select("meta_topic", F.inline("columns"), "records")
        .filter("missing + unreadable > 0")
    )
