"""Deduplicate lines across documents using a sharded minimal perfect hash index.

Lines are shuffled only as 128-bit hashes. Each line found in two or more documents takes about
20 bytes in the index: a fingerprint, a document count and the id of the document that retains it.
A line missing from the index appears in only one document.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmill.llm.batches import (
    SLICE_BYTES,
    annotate,
    to_list_array,
    sizes_to_bounds,
    doc_id,
    list_bounds,
    bounds_to_range_ids,
    row_key,
    broadcast_with_code,
    slice_by_size,
    text_bytes,
    use_small_batches,
    join_annotations,
)
from obsmill.llm.perfect_hash import PerfectHash
from obsmill.session import register_module_by_value
from obsmill.sources.folders import materialize

register_module_by_value(__name__)

MIN_LENGTH = 40
MIN_DOCUMENTS = 5
MIN_SHARDS = 16
LINES_PER_SHARD = 250_000
PROBES_PER_TASK = 1_000_000
# About 64 MB of arrays.
MAX_BROADCAST_LINES = 3_000_000

_LINE_HASH_SCHEMA = "doc_id long, text_hash long, line_no int, high long, low long"
_SHARD_SCHEMA = (
    "shard long, level_sizes array<long>, words binary, "
    "fingerprints binary, counts binary, keepers binary"
)
_OUTPUT_SCHEMA = "n_lines long, n_dropped long, kept_text binary"


def drop_repeated_lines(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
    max_broadcast_lines: int = MAX_BROADCAST_LINES,
) -> DataFrame:
    """Deduplicate lines, adding or replacing the `n_lines`, `n_dropped` and `kept_text` columns.

    Lines are split on line feeds and compared after ASCII whitespace trimming and ASCII
    lowercasing. A line of at least `min_length` characters found in at least `min_documents`
    documents (minimum 2) is dropped from all but the document with the largest id.

    A null or empty text counts as one empty line and is left unchanged. Rows with the same id
    count as one document. Rows with a null id are not counted, but still have lines removed.

    An index of up to `max_broadcast_lines` lines is broadcast to avoid shuffling the documents.
    A larger index stays partitioned, and line hashes are shuffled to the matching shards.
    """
    if min_documents < 2:
        raise ValueError("a repeated line is in at least two documents")
    use_small_batches(docs.sparkSession)
    texts_df = docs.select(*row_key(), text_bytes().alias("text"))
    hashes_df = texts_df.mapInArrow(partial(_hash_lines, min_length), _LINE_HASH_SCHEMA)
    duplicates_df = (
        hashes_df.groupBy("high", "low")
        .agg(F.count_distinct("doc_id").alias("count"), F.max("doc_id").alias("keeper"))
        .filter("count > 1")
    )
    duplicates_df = materialize(duplicates_df, "repeated_lines")
    num_duplicates = duplicates_df.count()
    num_shards = max(MIN_SHARDS, math.ceil(num_duplicates / LINES_PER_SHARD))
    shard_id = F.pmod("high", F.lit(num_shards))
    index = (
        duplicates_df.withColumn("shard", shard_id)
        .groupBy("shard")
        .applyInArrow(_build_shard, _SHARD_SCHEMA)
    )
    if num_duplicates <= max_broadcast_lines:
        selector = _make_broadcast_probe(index, num_shards, min_documents)
        selector_arg = doc_id()
    else:
        dropped_df = _probe_partitioned_index(
            index, hashes_df.withColumn("shard", shard_id), min_documents
        )
        # `n_dropped` temporarily holds the line numbers to drop and is later replaced by a count.
        line_numbers = F.collect_set("line_no").alias("n_dropped")
        docs = join_annotations(
            docs, dropped_df.groupBy("doc_id", "text_hash").agg(line_numbers)
        )
        selector = _select_listed_lines
        selector_arg = F.col("n_dropped")
    deduped_df = annotate(
        docs, _OUTPUT_SCHEMA, partial(_remove_lines, min_length, selector), selector_arg
    )
    return deduped_df.withColumn(
        "kept_text", F.coalesce(F.col("kept_text").cast("string"), "text")
    )


class _Lines:
    """Texts split into lines, with indices (`long`) and `hashes` of lines that meet `min_length`."""

    def __init__(self, texts: pa.Array, min_length: int):
        doc_lines = pc.split_pattern(texts.cast(pa.large_binary()), "\n")
        self.values = doc_lines.flatten()
        self.bounds = list_bounds(doc_lines)
        normalized = pc.ascii_lower(
            pc.ascii_trim_whitespace(self.values.view(pa.large_string()))
        )
        self.long = np.flatnonzero(pc.utf8_length(normalized).to_numpy() >= min_length)
        self.text_of_long = bounds_to_range_ids(self.bounds)[self.long]
        line_bytes = normalized.view(pa.large_binary()).to_numpy(zero_copy_only=False)[
            self.long
        ]
        digests = b"".join(map(xxhash.xxh3_128_digest, line_bytes))
        self.hashes = np.frombuffer(digests, "<i8").reshape(-1, 2)


class _Shard:
    """Lookup arrays for one shard, deserialized from an index row."""

    def __init__(self, row: dict):
        self._hash = PerfectHash(row["level_sizes"], np.frombuffer(row["words"], "<u8"))
        self._fingerprints = np.frombuffer(row["fingerprints"], "<i8")
        self._counts = np.frombuffer(row["counts"], "<u4")
        self._keepers = np.frombuffer(row["keepers"], "<i8")

    def drops(
        self, hashes: np.ndarray, doc_ids: pa.Array, min_documents: int
    ) -> np.ndarray:
        """Return a boolean mask of the (line hash, document id) pairs to drop."""
        slots = self._hash.slots(hashes.view(np.uint64))
        is_indexed = (slots >= 0) & (self._fingerprints[slots] == hashes[:, 1])
        is_retained = pc.equal(doc_ids, self._keepers[slots]).fill_null(False)
        is_frequent = self._counts[slots] >= min_documents
        return is_indexed & is_frequent & ~is_retained.to_numpy(zero_copy_only=False)


# Callback that returns the indices of the lines to drop.
_DropSelector = Callable[[_Lines, pa.Array], np.ndarray]


def _hash_lines(
    min_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        ):
            lines = _Lines(batch["text"][row_slice], min_length)
            doc_indices = lines.text_of_long
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                    "text_hash": batch["text_hash"][row_slice].take(doc_indices),
                    "line_no": (lines.long - lines.bounds[doc_indices]).astype(
                        np.int32
                    ),
                    "high": lines.hashes[:, 0],
                    "low": lines.hashes[:, 1],
                }
            )


def _extract_hashes(rows: pa.Table) -> np.ndarray:
    return np.column_stack([rows["high"].to_numpy(), rows["low"].to_numpy()])


def _build_shard(lines: pa.Table) -> pa.Table:
    keys = _extract_hashes(lines).view(np.uint64)
    perfect_hash = PerfectHash.build(keys)
    lines_by_slot = lines.take(np.argsort(perfect_hash.slots(keys)))
    counts = np.minimum(lines_by_slot["count"].to_numpy(), np.iinfo(np.uint32).max)
    row = {
        "shard": lines["shard"][0].as_py(),
        "level_sizes": perfect_hash.level_sizes,
        "words": perfect_hash.words.tobytes(),
        "fingerprints": lines_by_slot["low"].to_numpy().astype("<i8").tobytes(),
        "counts": counts.astype("<u4").tobytes(),
        "keepers": lines_by_slot["keeper"].to_numpy().astype("<i8").tobytes(),
    }
    return pa.Table.from_pylist([row])


def _make_broadcast_probe(
    index: DataFrame, shards: int, min_documents: int
) -> _DropSelector:
    shards_by_id = {row["shard"]: _Shard(row) for row in index.toArrow().to_pylist()}
    broadcast_shards = broadcast_with_code(index.sparkSession, shards_by_id)

    def select_lines_to_drop(lines: _Lines, doc_ids: pa.Array) -> np.ndarray:
        shard_ids = lines.hashes[:, 0] % shards
        drop_mask = np.zeros(len(lines.long), bool)
        for shard_id, shard in broadcast_shards.value.items():
            probe_indices = np.flatnonzero(shard_ids == shard_id)
            probe_doc_ids = doc_ids.take(lines.text_of_long[probe_indices])
            drop_mask[probe_indices] = shard.drops(
                lines.hashes[probe_indices], probe_doc_ids, min_documents
            )
        return lines.long[drop_mask]

    return select_lines_to_drop


def _probe_partitioned_index(
    index: DataFrame, probes: DataFrame, min_documents: int
) -> DataFrame:
    """Return the lines to drop, salting probes and replicating hot shards to mitigate skew."""

    def probe_shard(probe_table: pa.Table, shard_table: pa.Table) -> pa.Table:
        lines = probe_table.select(["doc_id", "text_hash", "line_no"])
        if not len(probe_table) or not len(shard_table):
            return lines[:0]
        shard = _Shard(shard_table.to_pylist()[0])
        return lines.filter(
            shard.drops(
                _extract_hashes(probe_table), probe_table["doc_id"], min_documents
            )
        )

    probes = materialize(
        probes.withColumn("turn", F.monotonically_increasing_id()), "probes"
    )
    replica_counts_df = probes.groupBy("shard").agg(
        F.ceil(F.count("*") / PROBES_PER_TASK).alias("copies")
    )
    replica_counts_df = materialize(replica_counts_df, "shard_load")
    salted_df = probes.join(replica_counts_df, "shard").withColumn(
        "copy", F.pmod(F.xxhash64("turn"), "copies")
    )
    replica_id = F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy")
    replicas_df = index.join(replica_counts_df.select("shard", replica_id), "shard")
    cogrouped = salted_df.groupBy("shard", "copy").cogroup(
        replicas_df.groupBy("shard", "copy")
    )
    return cogrouped.applyInArrow(
        probe_shard, "doc_id long, text_hash long, line_no int"
    )


def _select_listed_lines(lines: _Lines, numbers: pa.ListArray) -> np.ndarray:
    counts = pc.list_value_length(numbers).fill_null(0).to_numpy()
    return np.repeat(lines.bounds[:-1], counts) + numbers.flatten().to_numpy()


def _remove_lines(
    min_length: int, decide: _DropSelector, texts: pa.Array, argument: pa.Array
):
    lines = _Lines(texts, min_length)
    keep_mask = np.ones(len(lines.values), bool)
    keep_mask[decide(lines, argument)] = False
    kept_bounds = sizes_to_bounds(keep_mask)[lines.bounds]
    drop_counts = np.diff(lines.bounds - kept_bounds)
    line_feed = pa.scalar(b"\n", pa.large_binary())
    kept_texts = pc.binary_join(
        to_list_array(kept_bounds, lines.values.filter(keep_mask)), line_feed
    )
    return (
        np.diff(lines.bounds),
        drop_counts,
        pc.if_else(drop_counts > 0, kept_texts, None),
    )
