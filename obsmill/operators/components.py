"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmill.session import register_module_by_value
from obsmill.sources.folders import materialize

register_module_by_value(__name__)

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each non-isolated `node` of the edges `(a, b)` with a member of its `component`.

    Each iteration merges every node into the lowest-hash node in its neighbourhood. This removes a
    constant fraction of the nodes regardless of the graph's shape, so long chains take O(log n)
    iterations. Once the remaining edges fit in a single task, that task labels them in memory.
    """
    edges_df = _normalize_edges(edges_df)
    leader_mappings = []
    while edges_df.count() > edges_per_task:
        leaders_df = materialize(
            _select_leaders(edges_df, seed=len(leader_mappings)), "leaders"
        )
        for endpoint in ("a", "b"):
            edges_df = edges_df.join(leaders_df.toDF(endpoint, "leader"), endpoint)
            edges_df = edges_df.drop(endpoint).withColumnRenamed("leader", endpoint)
        edges_df = _normalize_edges(edges_df)
        leader_mappings.append(leaders_df)
    schema = edges_df.toDF("node", "component").schema
    labels_df = edges_df.coalesce(1).mapInArrow(_label_remaining_components, schema)
    for leaders_df in reversed(leader_mappings):
        joined_df = leaders_df.join(
            labels_df.toDF("leader", "component"), "leader", "left"
        )
        labels_df = joined_df.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
        labels_df = materialize(labels_df, "components")
    return labels_df


def with_component(df: DataFrame, node_column: str, edges_df: DataFrame) -> DataFrame:
    """Add the `component` of each row's node; an isolated node is its own component."""
    labels_df = connected_components(edges_df).toDF(node_column, "component")
    return df.join(labels_df, node_column, "left").withColumn(
        "component", F.coalesce("component", node_column)
    )


def union_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Run union-find with path compression over the edges, linking larger roots to smaller ones."""
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    canonical_df = edges_df.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(canonical_df.distinct(), "edges")


def _select_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    def build_priority_sql(endpoint: str) -> str:
        return f"named_struct('lot', xxhash64({seed}, {endpoint}), 'node', {endpoint})"

    candidate_sql = (
        f"least({build_priority_sql('a')}, {build_priority_sql('b')}) AS best"
    )
    candidates_df = edges_df.selectExpr("explode(array(a, b)) AS node", candidate_sql)
    return candidates_df.groupBy("node").agg(F.min("best")["node"].alias("leader"))


def _label_remaining_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.concat_arrays(
        [batch[endpoint] for endpoint in ("a", "b") for batch in batches]
    )
    nodes = endpoints.dictionary_encode()
    a, b = nodes.indices.to_numpy().reshape(2, -1)
    roots = union_roots(np.arange(len(nodes.dictionary)), a, b)
    yield pa.record_batch(
        [nodes.dictionary, nodes.dictionary.take(roots)], ["node", "component"]
    )
