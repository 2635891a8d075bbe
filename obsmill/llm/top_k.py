"""Exact top-k search by inner product with block-max pruning (Mallia, Suel and Tonellotto, 2024).

The index sorts the vectors by id and splits them into small blocks. Each block stores a forward
index and the maximum and minimum weight of every term, which give an upper bound on a query's score.
A query visits blocks in descending bound order and stops once a bound is below its kth score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsmill.llm.batches import to_list_array, list_bounds
from obsmill.session import register_module_by_value
from obsmill.sources.folders import materialize

register_module_by_value(__name__)

SCALE = 256
BLOCK_SIZE = 32
# Each task holds one segment, one query group, and an upper bound per (query, block) pair.
VECTORS_PER_SEGMENT = 16_384
QUERIES_PER_GROUP = 4096
QUERIES_PER_STEP = 256

_BLOCK_SCHEMA = (
    "segment long, vec_ids array<long>, forward array<array<long>>, "
    "maxima array<long>, minima array<long>"
)
_INT64_INFO = np.iinfo(np.int64)


def quantize(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """Return `vec_id` and integer `weights`, computed element-wise as `floor(embedding * scale)`.

    Rows with a null id or vector, or with a null or non-finite component, are dropped.
    """
    components = F.col("embedding").cast("array<double>")
    all_finite = F.forall(components, lambda x: F.abs(x) < math.inf)
    weights = F.transform(components, lambda x: F.floor(x * scale))
    valid_vectors = vectors.filter(F.col("vec_id").isNotNull() & all_finite)
    return valid_vectors.select(F.col("vec_id").cast("long"), weights.alias("weights"))


class BlockMaxIndex:
    """A block-max index over deduplicated (`vec_id`, `weights`) rows."""

    def __init__(
        self, vectors: DataFrame, vectors_per_segment: int = VECTORS_PER_SEGMENT
    ):
        vectors = materialize(vectors.select("vec_id", "weights").distinct(), "vectors")
        num_partitions = max(math.ceil(vectors.count() / vectors_per_segment), 1)
        sort_keys = F.col("vec_id"), F.xxhash64("weights")
        sorted_vectors = vectors.repartitionByRange(
            num_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        self.blocks = materialize(
            sorted_vectors.mapInArrow(_build_blocks, _BLOCK_SCHEMA), "vector_blocks"
        )
        self.segments = (self.blocks.agg(F.max("segment")).first()[0] or 0) + 1

    def search(
        self, queries: DataFrame, k: int, queries_per_group: int = QUERIES_PER_GROUP
    ) -> DataFrame:
        """Return the top `k` matches by inner product for each (`vec_id`, `weights`) query.

        The output has `query_id`, 1-based `rank`, `vec_id` and `score`. A query never matches its
        own id, and gets all candidates if there are fewer than `k`. Ties go to the smaller id.
        Shorter vectors are zero-padded, and scores are clamped to the int64 range. Queries that
        share an id are ranked together.
        """
        queries = materialize(queries.select("vec_id", "weights").distinct(), "queries")
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        num_groups = math.ceil(
            max(queries.count() / queries_per_group, parallelism / self.segments)
        )
        query_groups = (
            queries.groupBy(
                F.pmod(F.xxhash64("vec_id", "weights"), F.lit(num_groups)).alias(
                    "group"
                )
            )
            .agg(F.collect_list(F.struct("vec_id", "weights")).alias("queries"))
            .withColumn(
                "segment", F.explode(F.expr(f"sequence(0L, {self.segments - 1})"))
            )
        )
        blocks = self.blocks.withColumn(
            "group", F.explode(F.expr(f"sequence(0L, {num_groups - 1})"))
        )

        def search_segment(query_group: pa.Table, segment: pa.Table) -> pa.Table:
            return _search_segment(query_group, segment, k)

        cogrouped = query_groups.groupBy("segment", "group").cogroup(
            blocks.groupBy("segment", "group")
        )
        candidates = cogrouped.applyInArrow(
            search_segment, "query_id long, vec_id long, score long"
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = candidates.withColumn("rank", F.row_number().over(rank_window))
        return ranked.filter(F.col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )


class Segment:
    """One segment's blocks as dense arrays, zero-padded to `terms` dimensions and full blocks."""

    def __init__(self, blocks: pa.Table, terms: int):
        columns = {name: blocks[name].combine_chunks() for name in blocks.column_names}
        block_sizes = np.diff(list_bounds(columns["vec_ids"]))
        self.filled = np.arange(BLOCK_SIZE) < block_sizes[:, None]
        self.ids = _to_dense_matrix(columns["vec_ids"], BLOCK_SIZE)
        self.maxima, self.minima = (
            _to_dense_matrix(columns[name], terms) for name in ("maxima", "minima")
        )
        self.forward = np.zeros((len(blocks), BLOCK_SIZE, terms), np.int64)
        self.forward[self.filled] = _to_dense_matrix(
            columns["forward"].flatten(), terms
        )
        self.blocks_scored = 0

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pa.Table:
        """Return each query's top `k` matches in this segment.

        The search is vectorised across queries, each visiting the blocks in its own order.
        """
        if (
            _max_abs_weight(queries) * _max_abs_weight(self.forward) * queries.shape[1]
            > _INT64_INFO.max
        ):
            queries = queries.astype(object)
        upper_bounds = (
            np.maximum(queries, 0) @ self.maxima.T
            + np.minimum(queries, 0) @ self.minima.T
        )
        upper_bounds = _as_longs(upper_bounds)
        scores = np.full((len(queries), k), _INT64_INFO.min)
        ids = np.zeros_like(scores)
        valid = np.zeros(scores.shape, bool)
        active = np.arange(len(queries))
        for next_block in np.argsort(~upper_bounds, axis=1).T:
            # A block that can only tie the kth score may still contain a smaller id.
            active = active[
                upper_bounds[active, next_block[active]] >= scores[active, -1]
            ]
            if not len(active):
                break
            self.blocks_scored += len(active)
            block_ids = next_block[active]
            block_scores = _as_longs(
                np.einsum("qvt,qt->qv", self.forward[block_ids], queries[active])
            )
            can_improve = block_scores.max(axis=1) >= scores[active, -1]
            rows, block_ids = active[can_improve], block_ids[can_improve]
            eligible = self.filled[block_ids] & (
                self.ids[block_ids] != query_ids[rows, None]
            )
            # Mask padding and self-matches so that nothing is pruned until k neighbours are found.
            block_scores = np.where(
                eligible, block_scores[can_improve], _INT64_INFO.min
            )
            pairs = (
                (scores, block_scores),
                (ids, self.ids[block_ids]),
                (valid, eligible),
            )
            all_scores, all_ids, all_valid = (
                np.hstack([old[rows], new]) for old, new in pairs
            )
            top_indices = np.lexsort((all_ids, ~all_scores, ~all_valid))[:, :k]
            for top_k, candidates in (
                (scores, all_scores),
                (ids, all_ids),
                (valid, all_valid),
            ):
                top_k[rows] = np.take_along_axis(candidates, top_indices, axis=1)
        result_query_ids = np.repeat(query_ids, valid.sum(axis=1))
        return pa.table(
            {"query_id": result_query_ids, "vec_id": ids[valid], "score": scores[valid]}
        )


def build_index_blocks(vec_ids: pa.Array, weights: pa.ListArray) -> dict[str, pa.Array]:
    """Build one index row per block from vectors that are already sorted by id."""
    dense = _to_dense_matrix(weights, _max_list_length(weights))
    block_bounds = np.append(np.arange(0, len(dense), BLOCK_SIZE), len(dense))
    term_bounds = np.arange(len(block_bounds)) * dense.shape[1]
    return {
        "vec_ids": to_list_array(block_bounds, vec_ids),
        "forward": to_list_array(block_bounds, weights),
        "maxima": to_list_array(
            term_bounds, np.maximum.reduceat(dense, block_bounds[:-1]).ravel()
        ),
        "minima": to_list_array(
            term_bounds, np.minimum.reduceat(dense, block_bounds[:-1]).ravel()
        ),
    }


def _build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segment_id = TaskContext.get().partitionId()
    for batch in batches:
        blocks = build_index_blocks(batch["vec_id"], batch["weights"])
        yield pa.record_batch(
            {"segment": [segment_id] * len(blocks["vec_ids"])} | blocks
        )


def _search_segment(query_group: pa.Table, blocks: pa.Table, k: int) -> pa.Table:
    if not len(query_group) or not len(blocks):
        return pa.table(
            dict.fromkeys(["query_id", "vec_id", "score"], pa.array([], pa.int64()))
        )
    query_ids, weights = query_group["queries"].combine_chunks().flatten().flatten()
    num_terms = max(_max_list_length(weights), _max_list_length(blocks["maxima"]))
    segment = Segment(blocks, num_terms)
    queries = _to_dense_matrix(weights, num_terms)
    chunks = np.array_split(
        np.arange(len(queries)), math.ceil(len(queries) / QUERIES_PER_STEP)
    )
    return pa.concat_tables(
        segment.best(query_ids.to_numpy()[rows], queries[rows], k) for rows in chunks
    )


def _max_list_length(lists: pa.Array | pa.ChunkedArray) -> int:
    return max(pc.max(pc.list_value_length(lists)).as_py(), 1)


def _to_dense_matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    dense = np.zeros((len(lists), width), np.int64)
    dense[np.arange(width) < np.diff(list_bounds(lists))[:, None]] = (
        lists.flatten().to_numpy()
    )
    return dense


def _max_abs_weight(weights: np.ndarray) -> int:
    return max(int(weights.max()), -int(weights.min()))


def _as_longs(values: np.ndarray) -> np.ndarray:
    if values.dtype == object:
        return np.clip(values, _INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
    return values
