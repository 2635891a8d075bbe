"""Helpers for running NumPy code over Arrow batches of text in size-bounded slices."""

from __future__ import annotations

import ctypes
import pickle
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from obsmill.session import register_module_by_value

register_module_by_value(__name__)

# Intermediate arrays use roughly 20 times as much memory as the input text.
SLICE_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Once a table is materialized, its upstream shuffle files are no longer needed.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_bytes() -> Column:
    """Return `text` as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("binary"), F.lit(b""))


def row_key() -> list[Column]:
    """Return the key (`doc_id`, `text_hash`) that identifies a text despite null or duplicate ids."""
    return [doc_id(), F.xxhash64(text_bytes()).alias("text_hash")]


def join_annotations(docs: DataFrame, annotations_df: DataFrame) -> DataFrame:
    """Left-join the non-key columns of `annotations_df`, which has at most one row per `row_key`."""
    id_matches = docs["doc_id"].eqNullSafe(annotations_df["doc_id"])
    join_condition = id_matches & (
        F.xxhash64(text_bytes()) == annotations_df["text_hash"]
    )
    joined = docs.drop(*annotations_df.drop("doc_id", "text_hash").columns).join(
        annotations_df, join_condition, "left"
    )
    return joined.drop(annotations_df["doc_id"], annotations_df["text_hash"])


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to twice `SLICE_BYTES`, unless a limit is already configured.

    By default a batch holds 10,000 texts, and both the JVM and the worker retain its buffers.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, 2 * SLICE_BYTES)


def release_memory() -> None:
    """Release unused memory that the worker's allocators retain from earlier blocks and tasks."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size along with its code. Workers cache it across tasks."""
    return spark.sparkContext.broadcast(_PickledWithCode(value))


class _PickledWithCode:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def annotate(
    docs: DataFrame,
    schema_ddl: str,
    annotator: Callable[..., Sequence],
    *extra_cols: Column,
) -> DataFrame:
    """Add the columns declared in `schema_ddl`, replacing any with the same names.

    `annotator` receives a slice of the texts as bytes, followed by the same rows of `extra_cols`,
    and returns one sequence per output column. All other columns stay in the JVM.
    """
    use_small_batches(docs.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def annotate_batch(*columns):
        sizes = pc.binary_length(columns[0]).to_numpy()
        results = (
            annotator(*(column[rows] for column in columns))
            for rows in slice_by_size(sizes, SLICE_BYTES)
        )
        batches = [
            pa.record_batch(list(result), schema=arrow_schema) for result in results
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Mark the UDF nondeterministic so a filter on an output column doesn't evaluate it twice.
    annotate_udf = F.arrow_udf(annotate_batch, schema).asNondeterministic()
    temp_col = f"found_{uuid.uuid4().hex}"
    output_cols = {name: F.col(temp_col)[name] for name in schema.names}
    return (
        docs.withColumn(temp_col, annotate_udf(text_bytes(), *extra_cols))
        .withColumns(output_cols)
        .drop(temp_col)
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into slices whose total size, excluding the last row, is at most `limit`."""
    bounds = run_bounds(sizes_to_bounds(sizes)[:-1] // limit)
    return [
        slice(start, end) for start, end in pairwise(bounds.tolist()) if start < end
    ]


def sizes_to_bounds(sizes: Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive range, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the final end offset."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def bounds_to_range_ids(bounds: np.ndarray) -> np.ndarray:
    """Return, for each element, the index of the range that contains it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes` into one array."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def list_bounds(lists: pa.ListArray) -> np.ndarray:
    return sizes_to_bounds(pc.list_value_length(lists).to_numpy())


def merge_lists(lists: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """Concatenate each range of `lists` into one list."""
    return to_list_array(list_bounds(lists)[bounds], lists.flatten())


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch so that no run of equal keys spans batches. Yield each batch with its run bounds."""

    def concat_with_bounds(
        parts: list[pa.RecordBatch],
    ) -> tuple[pa.RecordBatch, np.ndarray]:
        combined = pa.concat_batches(parts)
        return combined, run_bounds(combined[key].to_numpy())

    buffered = []
    for batch in filter(len, batches):
        last_run_start = run_bounds(batch[key].to_numpy())[-2]
        if last_run_start:
            yield concat_with_bounds([*buffered, batch[:last_run_start]])
            buffered = []
        buffered.append(batch[last_run_start:])
    if buffered:
        yield concat_with_bounds(buffered)
