import random

import numpy as np
import pyarrow as pa
import pytest

from obsmill.llm.top_k import BlockMaxIndex, Segment, build_index_blocks, quantize
from tests.llm import plain
from tests.support.tables import assert_rows, collect_rows


def make_vector_df(spark, vectors):
    return spark.createDataFrame(vectors, "vec_id long, weights array<long>")


@pytest.mark.parametrize("per_segment, per_group", [(16_384, 4096), (70, 4)])
def test_search_matches_brute_force_with_many_ties(spark, per_segment, per_group):
    rng = random.Random(0)
    vectors = [(vec_id, rng.choices([-2, -1, 0, 1], k=3)) for vec_id in range(-20, 480)]
    index = BlockMaxIndex(make_vector_df(spark, vectors + vectors[:50]), per_segment)
    actual_df = index.search(make_vector_df(spark, vectors[::25] * 2), 7, per_group)
    assert_rows(
        actual_df, list(plain.find_nearest_neighbours(vectors, vectors[::25], 7))
    )


@pytest.mark.parametrize("large", [2**11 + 1, 2**28 + 1, 2**62])
def test_search_handles_small_index_short_vectors_and_large_weights(spark, large):
    vectors = [
        (1, [large, 1]),
        (2, [-large]),
        (3, []),
        (4, [1, 1, 9]),
        (5, [large - 2, -3]),
    ]
    actual_df = BlockMaxIndex(make_vector_df(spark, vectors)).search(
        make_vector_df(spark, vectors), 9
    )
    assert_rows(actual_df, list(plain.find_nearest_neighbours(vectors, vectors, 9)))


def test_single_vector_has_no_neighbours(spark):
    vector_df = make_vector_df(spark, [(0, [1, 2])])
    assert collect_rows(BlockMaxIndex(vector_df).search(vector_df, 5)) == []


def test_prunes_blocks_with_upper_bound_below_kth_score():
    centroids = np.repeat(np.eye(20, dtype=np.int64) * 100, 64, axis=0)
    weights = centroids + np.random.default_rng(0).integers(-3, 4, centroids.shape)
    ids = np.arange(len(weights))
    segment = Segment(
        pa.table(build_index_blocks(pa.array(ids), pa.array(weights.tolist()))),
        terms=20,
    )
    actual = segment.best(ids[::64], weights[::64], 5).to_pylist()
    vectors = list(enumerate(weights.tolist()))
    expected = plain.find_nearest_neighbours(vectors, vectors[::64], 5)
    assert [row["vec_id"] for row in actual] == [row["vec_id"] for row in expected]
    assert segment.blocks_scored == 2 * 20


@pytest.mark.parametrize("tail", range(1, 6))
@pytest.mark.parametrize("others", [[3, 9], [-3, 9]])
def test_self_match_and_block_padding_do_not_prune_neighbours(tail, others):
    vectors = list(enumerate([others] * 96 + [[10, 0]] * tail))
    ids, weights = map(np.array, zip(*vectors))
    segment = Segment(
        pa.table(build_index_blocks(pa.array(ids), pa.array(weights.tolist()))), terms=2
    )
    actual = segment.best(ids[-1:], weights[-1:], 5).to_pylist()
    expected = plain.find_nearest_neighbours(vectors, vectors[-1:], 5)
    assert [(row["vec_id"], row["score"]) for row in actual] == [
        (row["vec_id"], row["score"]) for row in expected
    ]


def test_quantize_floors_weights_and_drops_invalid_rows(spark):
    rows = [
        (1, [-0.001, 0.5]),
        (None, [1.0]),
        (2, None),
        (3, [None]),
        (4, [float("nan")]),
    ]
    quantized_df = quantize(
        spark.createDataFrame(rows, "vec_id int, embedding array<float>")
    )
    assert collect_rows(quantized_df) == [{"vec_id": 1, "weights": [-1, 128]}]
