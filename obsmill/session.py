"""Spark session configuration that the jobs depend on."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Required for correct results.
REQUIRED_SETTINGS = {
    # All dates, hours and timezone-naive timestamps in the feed are UTC.
    "spark.sql.session.timeZone": "UTC",
    # Keep the last value of a duplicate JSON key; by default Spark rejects the whole document.
    "spark.sql.variant.allowDuplicateKeys": "true",
}
# Performance tuning only; not applied to externally created sessions.
PREFERRED_SETTINGS = {
    # One batch of the feed exceeds the default codegen cache size of 100 classes, so a stream
    # would recompile all of them in every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing each column's call site doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Parquet stores no min/max statistics for the default timestamp type.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a session builder with the required and preferred settings."""
    return SparkSession.builder.appName(app_name).config(
        map=REQUIRED_SETTINGS | PREFERRED_SETTINGS
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings to a session, which may have been created externally."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any of `settings` that are not already set on the session."""
    unset_names = [name for name in settings if spark.conf.get(name, None) is None]
    for name in unset_names:
        spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name in unset_names:
            spark.conf.unset(name)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so executors don't need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
