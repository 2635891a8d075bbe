import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from obsmill.llm.bit_slices import find_near_pairs
from obsmill.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm import plain
from tests.llm.corpus import documents, prose
from tests.support.tables import collect_rows


def make_clustered_fingerprints(count, seed=0):
    """Generate fingerprints, most within a small Hamming distance of an earlier one."""
    rng, values = random.Random(seed), [0, 2**64 - 1]
    while len(values) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        values.append(
            rng.choice(values) ^ flip_mask
            if rng.random() < 0.9
            else rng.getrandbits(64)
        )
    return values


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 33])
def test_bit_sliced_pairs_match_popcount_reference(radius):
    fingerprints = make_clustered_fingerprints(400)
    bounds = [0, 1, 3, 64, 65, 200, 400]
    pair_batches = find_near_pairs(
        np.array(fingerprints, np.uint64), np.array(bounds), radius
    )
    actual = sorted(
        pair for a, b in pair_batches for pair in zip(a.tolist(), b.tolist())
    )
    assert actual == [
        (a, b)
        for start, end in pairwise(bounds)
        for a, b in combinations(range(start, end), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


@pytest.mark.parametrize("radius, tile_size", [(3, 2048), (3, 8), (12, 16)])
def test_tiling_and_longer_masks_preserve_connected_components(
    spark, radius, tile_size
):
    fingerprints = dict(
        enumerate(
            np.array(make_clustered_fingerprints(600), np.uint64)
            .view(np.int64)
            .tolist()
        )
    )
    df = spark.createDataFrame(fingerprints.items(), "doc_id long, fingerprint long")
    groups = collect_rows(group_fingerprints(df, radius, tile_size))
    actual = {row["doc_id"]: row["component_id"] for row in groups}
    assert actual == plain.find_connected_components(fingerprints, radius)


def test_grouping_preserves_rows_with_null_or_duplicate_ids(spark):
    duplicate_text = prose("copied", 50)
    unique_text = prose("alone", 50)
    rows = [
        (None, duplicate_text),
        (5, duplicate_text),
        (5, duplicate_text),
        (None, unique_text),
        (8, None),
        (7, " \n"),
    ]
    groups = collect_rows(find_near_duplicate_groups(documents(spark, rows)))
    actual = sorted(((row["doc_id"], row["component_id"]) for row in groups), key=str)
    assert actual == [(5, 5), (5, 5), (7, 7), (8, 7), (None, 5), (None, None)]


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    text = prose("copied", 2000)
    rows = [
        (3, text),
        (1, text + " end"),
        (1, text + " end"),
        (2, "other"),
        (None, "no id"),
    ]
    docs = documents(spark, rows + [(100 + i, text) for i in range(300)])
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted((row["doc_id"] for row in collect_rows(deduped_df)), key=str) == [
        1,
        2,
        None,
    ]
