"""Near-duplicate detection with SimHash (Charikar, 2002; Manku, Jain and Das Sarma, 2007).

Fingerprints are deduplicated before comparison, then split into blocks. Two fingerprints within
Hamming distance `radius` differ in at most `radius` blocks, so they share a bucket for at least one
combination of blocks. Each bucket is compared using bit slicing and emits a spanning forest rather
than all matching pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmill.llm.batches import annotate, doc_id, rebatch_by_key
from obsmill.llm.bit_slices import BITS, find_near_pairs
from obsmill.operators.components import connected_components, union_roots
from obsmill.session import register_module_by_value
from obsmill.sources.folders import materialize

register_module_by_value(__name__)

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
SHINGLES_PER_STEP = 1 << 16
# Target maximum bucket size from random collisions, and the tile size for splitting skewed buckets.
TILE_SIZE = 2048


def with_fingerprint(docs: DataFrame, shingle_size: int = SHINGLE_WORDS) -> DataFrame:
    """Add a `fingerprint` column with the SimHash of each text as a signed long.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A bit is set if it is set in
    more than half of the shingles' XXH64 hashes, counting duplicates. A text shorter than
    `shingle_size` words is treated as one shingle. Null or blank texts have fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array):
        return [
            [_compute_fingerprint(text, shingle_size) for text in texts.to_pylist()]
        ]

    return annotate(docs, "fingerprint long", compute_fingerprints)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each document.

    `component_id` is the smallest id in the connected component, where edges link fingerprints
    within Hamming distance `radius`. Texts with no words are linked like any other, and duplicate
    rows are preserved. Null ids are excluded from the minimum, so `component_id` is null only if
    every id in the component is null. Other columns are ignored.
    """
    fingerprints = with_fingerprint(docs.select(doc_id(), "text"), shingle_size).drop(
        "text"
    )
    return group_fingerprints(materialize(fingerprints, "fingerprints"), radius)


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, radius: int = MAX_DISTANCE
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Identical rows are deduplicated. Rows that share an id are dropped as near-duplicates only if
    that id is not the smallest in any group. Rows with a null id are kept.
    """
    groups = find_near_duplicate_groups(docs, shingle_size, radius)
    is_canonical = F.bool_or(F.col("doc_id") == F.col("component_id"))
    duplicates = (
        groups.groupBy("doc_id").agg(is_canonical.alias("leads")).filter("NOT leads")
    )
    retained_docs = docs.join(
        materialize(duplicates.select("doc_id"), "copies"), "doc_id", "left_anti"
    )
    return retained_docs.dropDuplicates(["doc_id", "text"])


def group_fingerprints(
    fingerprints: DataFrame, radius: int = MAX_DISTANCE, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Add `component_id` to a materialized DataFrame of `doc_id` and `fingerprint`.

    Both sides of every join are materialized so that Spark can split skewed keys across tasks.
    """
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id")
    )
    distinct = materialize(distinct, "distinct_fingerprints")
    cells = _assign_cells(
        distinct, _build_bucket_masks(distinct.count(), radius, tile_size), tile_size
    )
    edges = cells.mapInArrow(partial(_find_spanning_edges, radius), "a long, b long")
    labels = connected_components(edges).toDF("fingerprint", "component")
    linked = materialize(labels.join(distinct, "fingerprint"), "linked_fingerprints")
    min_ids = linked.groupBy("component").agg(F.min("first_id").alias("least_id"))
    canonical_ids = linked.join(materialize(min_ids, "leaders"), "component").select(
        "fingerprint", "least_id"
    )
    components = distinct.join(canonical_ids, "fingerprint", "left").select(
        "fingerprint", F.coalesce("least_id", "first_id").alias("component_id")
    )
    grouped = fingerprints.join(materialize(components, "components"), "fingerprint")
    return grouped.select("doc_id", "fingerprint", "component_id")


def _compute_fingerprint(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_size, len(words)))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(SEED))
    votes = np.zeros(BITS, np.int64)
    while hash_batch := b"".join(islice(hashes, SHINGLES_PER_STEP)):
        bits = np.unpackbits(np.frombuffer(hash_batch, np.uint8)).reshape(-1, BITS)
        votes += 2 * bits.sum(axis=0, dtype=np.int32) - len(bits)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), "big", signed=True)


def _build_bucket_masks(
    num_fingerprints: int, radius: int, tile_size: int
) -> list[int]:
    """Return one bitmask per combination of blocks. Larger inputs get more and wider masks."""
    target_bits = math.log2(max(num_fingerprints / tile_size, 1))
    blocks_per_mask = next(
        (n for n in (1, 2) if BITS * n / (n + radius) >= target_bits), 3
    )
    blocks = np.array_split(
        np.uint64(1) << np.arange(BITS, dtype=np.uint64), blocks_per_mask + radius
    )
    masks = [
        np.concatenate(selected).sum()
        for selected in combinations(blocks, blocks_per_mask)
    ]
    return np.array(masks).view(np.int64).tolist()


def _assign_cells(distinct: DataFrame, masks: list[int], tile_size: int) -> DataFrame:
    """Partition and sort fingerprints by `cell`: a whole bucket, or a tile pair of a skewed one."""
    fingerprint = F.col("fingerprint")
    bucket_keys = [
        F.xxhash64(F.lit(mask), fingerprint.bitwiseAND(mask)) for mask in masks
    ]
    bucketed = distinct.select(
        fingerprint, F.explode(F.array(*bucket_keys)).alias("bucket")
    )
    num_tiles = F.ceil(F.count("*") / tile_size).alias("tiles")
    skewed_buckets = materialize(
        bucketed.groupBy("bucket").agg(num_tiles).filter("tiles > 1"), "crowded"
    )
    return (
        bucketed.join(skewed_buckets, "bucket", "left")
        .fillna(1, "tiles")
        .withColumn("own", F.pmod(F.xxhash64(fingerprint), "tiles"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumn(
            "cell", F.expr("xxhash64(bucket, least(own, other), greatest(own, other))")
        )
        .select("cell", fingerprint)
        .repartition("cell")
        .sortWithinPartitions("cell")
    )


def _find_spanning_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of each cell's near-duplicates, with at most one edge per row."""
    for batch, bounds in rebatch_by_key(batches, "cell"):
        fingerprints = batch["fingerprint"].to_numpy()
        roots = np.arange(len(fingerprints))
        for a, b in find_near_pairs(fingerprints.view(np.uint64), bounds, radius):
            roots = union_roots(roots, a, b)
        has_edge = fingerprints != fingerprints[roots]
        yield pa.record_batch(
            {"a": fingerprints[has_edge], "b": fingerprints[roots][has_edge]}
        )
