"""Toxicity classifier tests. The insults and their obfuscated forms are synthetic test data."""

import math
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from obsmill.llm.sentences import Alphabet, split_sentences
from obsmill.llm.string_kernel import DECAY, KernelMachine, kernel_matrix
from obsmill.llm.toxicity import fit_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, rude
from tests.support.tables import collect_rows

WORDS = ["a", "nitwit", "nitwxit", "banana", "été", "blockhead"]
TRAINING_ROWS = [(i, rude(i, 40) if i % 4 == 0 else prose(i, 40)) for i in range(400)]


def make_label_df(spark, pairs):
    return spark.createDataFrame(pairs, "doc_id long, toxic int")


def predict_labels(spark, model, texts):
    scored_df = model.transform(documents(spark, enumerate(texts)))
    return [row["predicted"] for row in collect_rows(scored_df.orderBy("doc_id"))]


def encode_words(words):
    encoded = pa.array([word.encode() for word in words])
    return Alphabet(encoded).windows(encoded)[0]


def reference_kernel(left, right):
    def extract_features(word):
        padded, weights = f" {word} ", Counter()
        for a, b, c in combinations(range(len(padded)), 3):
            weights[padded[a], padded[b], padded[c]] += DECAY ** (c - a - 2)
        return weights, math.hypot(*weights.values())

    (left_weights, left_norm), (right_weights, right_norm) = extract_features(
        left
    ), extract_features(right)
    return (
        sum(weight * right_weights[key] for key, weight in left_weights.items())
        / left_norm
        / right_norm
    )


@pytest.fixture(scope="module")
def model(spark):
    labels_df = make_label_df(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in TRAINING_ROWS]
    )
    return fit_toxicity(documents(spark, TRAINING_ROWS), labels_df)


def test_kernel_matrix_and_margins_match_reference():
    strings = encode_words(WORDS)
    expected = np.array(
        [[reference_kernel(left, right) for right in WORDS] for left in WORDS]
    )
    np.testing.assert_allclose(kernel_matrix(strings, strings), expected, atol=1e-5)
    coefficients = np.linspace(-1, 2, len(WORDS))
    margins = KernelMachine(strings, coefficients, 0.5).margins(strings)
    np.testing.assert_allclose(margins, expected @ coefficients + 0.5, atol=1e-5)


def test_splits_sentences_and_normalizes_obfuscated_words():
    texts = pa.array([b"You N.i-t wit! a b\nd i m w a d, ok", b"", b"...", b"x y"])
    words, sentence_bounds, text_bounds = split_sentences(texts)
    sentences = [
        b" ".join(words[start:end].to_pylist())
        for start, end in pairwise(sentence_bounds)
    ]
    assert sentences == [b"you nit wit", b"a b", b"dimwad ok", b"x y"]
    assert text_bounds.tolist() == [0, 7, 7, 7, 9]


def test_classifies_unseen_documents(spark, model):
    texts = [(rude if i % 2 else prose)(f"unseen {i}", 10 + 9 * i) for i in range(100)]
    assert predict_labels(spark, model, texts) == [i % 2 for i in range(100)]


def test_detects_insults_with_inserted_separators_and_characters(spark, model):
    obfuscated = [
        "b.l.o.c.k.h.e.a.d, n i t w i t",
        "bloockhead, lummmox",
        "blockxhead, dim7wad",
    ]
    texts = [
        f"{prose(i, 10)} {words} {prose(-i, 10)}" for i, words in enumerate(obfuscated)
    ]
    assert predict_labels(spark, model, texts) == [1, 1, 1]


def test_detects_toxicity_at_end_of_long_text(spark, model):
    long_text = prose("long", 400_000)
    assert predict_labels(
        spark, model, [long_text, f"{long_text} {rude('end', 200)}"]
    ) == [0, 1]


def test_scores_edge_case_texts_null_ids_and_duplicate_rows(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (4, "one")]
    scores = [
        row["score"] for row in collect_rows(model.transform(documents(spark, rows)))
    ]
    assert len(scores) == len(rows) and all(0 <= score < 0.5 for score in scores)


def test_trains_on_single_sentences_with_sample_limits(spark):
    sentences = [(i, rude(i, 4) if i % 2 else prose(i, 6)) for i in range(600)]
    labels_df = make_label_df(
        spark, [(i, i % 2) for i, _ in sentences] * 2 + [(None, 1), (0, None)]
    )
    sampled_model = fit_toxicity(
        documents(spark, sentences), labels_df, sample_rows=100, sample_bytes=3000
    )
    assert predict_labels(spark, sampled_model, [prose("new", 6), rude("new", 4)]) == [
        0,
        1,
    ]


@pytest.mark.parametrize(
    "pairs", [[], [(0, 0), (1, 0)], [(0, 1)], [(0, None)], [(999, 1)]]
)
def test_missing_or_single_class_labels_produce_constant_model(spark, pairs):
    constant_model = fit_toxicity(
        documents(spark, TRAINING_ROWS[:5]), make_label_df(spark, pairs)
    )
    scores = [
        row["score"]
        for row in collect_rows(
            constant_model.transform(documents(spark, TRAINING_ROWS[:5]))
        )
    ]
    assert len(set(scores)) == 1 and 0 <= scores[0] < 0.5
