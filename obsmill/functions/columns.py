"""Helpers for composing column expressions."""

from __future__ import annotations

import json
import operator
import sys
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ZERO_TOLERANCE = 1e-9


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def not_null(*col_names: str) -> Column:
    """Check that all named columns are non-null; unlike `dropna`, this allows filter pushdown."""
    return F.expr(" AND ".join(f"{col_name} IS NOT NULL" for col_name in col_names))


def is_true(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def is_finite(col_name: str) -> Column:
    return F.abs(col_name) <= sys.float_info.max


def snap_to_zero(value: Column) -> Column:
    """Round near-zero values to zero to remove floating-point error left by summation."""
    return F.when(F.abs(value) <= ZERO_TOLERANCE, 0.0).otherwise(value)


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer floor division, rounding down for negative values too."""
    divisor_col = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor_col), divisor_col)


def typed_literal(value: object, data_type: str) -> Column:
    """Build a single literal from a list or dict, avoiding a JVM call per item."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column with its keyword, for use in `select`, `agg` and `struct`."""
    return [column.alias(name) for name, column in columns.items()]


def evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst pushes a filter below a projection by inlining the projection's expressions, which
    would re-parse a document for every predicate on it. It does not push a filter below the
    generator that produces the filtered column, so a single-row generator acts as a barrier.
    """
    return df.select("*", F.inline(F.array(F.struct(*alias_columns(**columns)))))
