"""Registry of built-in jobs for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from obsmill.plans import (
    analytics,
    feed,
    inspection,
    monitoring,
    stages,
    streams,
    warehouse,
)

JOB_MODULES = (feed, stages, inspection, warehouse, streams, monitoring, analytics)


def discover_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
