"""Helpers to read and write tables as lists of dicts and compare DataFrames with expected rows."""

import math
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from obsmill.schemas import TABLES

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


class DataSet:
    """A data folder whose tables can be indexed by name."""

    def __init__(self, path):
        self.path = str(path)

    @cache
    def __getitem__(self, name):
        return pq.read_table(f"{self.path}/{name}.parquet").to_pylist()


def make_arrow_table(name, rows):
    schema = pa.schema(
        {column: ARROW_TYPES[data_type] for column, data_type in TABLES[name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(spark, name, rows):
    """Create a DataFrame with the named table's schema; missing keys become nulls."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_table(data_dir, name, rows):
    pq.write_table(make_arrow_table(name, rows), Path(data_dir) / f"{name}.parquet")


def append_file(data_dir, name, rows):
    """Append a Parquet file to a table used as a streaming source."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a temporary name, then rename, so a running stream never reads a partial file.
    pq.write_table(make_arrow_table(name, rows), table_dir / "_landing")
    (table_dir / "_landing").rename(
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    )


def collect_rows(df):
    return df.toArrow().to_pylist()


def assert_rows(result_df, expected):
    """Assert that a DataFrame matches the expected dicts, ignoring row order and extra keys."""
    columns = result_df.columns
    actual_rows = sorted(
        ([row[name] for name in columns] for row in collect_rows(result_df)),
        key=_row_sort_key,
    )
    expected_rows = sorted(
        ([row[name] for name in columns] for row in expected), key=_row_sort_key
    )
    for got, want in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, got, want)
        ), f"{columns}\n  got {got}\n want {want}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, want {len(expected_rows)}"


def _row_sort_key(row):
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.7g}" for value in row if isinstance(value, float)
    ]


def _values_match(got, want):
    if isinstance(got, float) and isinstance(want, float):
        both_nan = math.isnan(got) and math.isnan(want)
        return both_nan or math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-9)
    return got == want
