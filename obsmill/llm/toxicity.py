"""Toxicity scores from a string-kernel support vector machine, trained on labelled sentences.

A sentence takes the maximum margin of its words, which makes this a multiple-instance SVM (Andrews,
Tsochantaridis and Hofmann, 2002). Words are compared by shared subsequences, so a known insult is
still recognised with letters inserted, doubled or spaced out. A document's score is a logistic
function of its maximum margin and its number of offensive words.
"""

from __future__ import annotations

from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsmill.llm.batches import (
    SLICE_BYTES,
    annotate,
    to_list_array,
    sizes_to_bounds,
    doc_id,
    list_bounds,
    broadcast_with_code,
    slice_by_size,
    text_bytes,
)
from obsmill.llm.sentences import Alphabet, split_sentences
from obsmill.llm.string_kernel import KernelMachine, fit_svm
from obsmill.llm.toxic_cues import flag_strings_with_cues
from obsmill.llm.words import WordCache, flatten_texts
from obsmill.session import register_module_by_value

register_module_by_value(__name__)

SAMPLE_ROWS = 4000
SAMPLE_BYTES = 12 << 20
NUM_LANDMARKS = 512
TRAINING_PASSES = 3
NEW_EXAMPLES_PER_PASS = 1000
MAX_TOXIC_EXAMPLES = 4000
SVM_COST = 5.0
# Strength of the L2 regularisation of the calibration weights towards their prior.
CALIBRATION_REG_PARAM = 0.3
THRESHOLD = 0.5

# SVM class labels, which also set the margin scale: -1 is clean and 1 is toxic.
_CLEAN, _TOXIC = -1.0, 1.0


class ToxicityModel:
    """A fitted toxicity classifier whose only input is the document text."""

    def __init__(self, alphabet: Alphabet, svm: KernelMachine, calibration: np.ndarray):
        self._alphabet = alphabet
        self._machine = svm
        self._calibration = calibration

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add or replace the `score` (0 to 1) and `predicted` columns.

        Texts are not truncated, and a null or empty text scores as clean. Rows are scored
        independently without a shuffle, so ids may be null or duplicated.
        """
        broadcast_model = broadcast_with_code(docs.sparkSession, self)
        scored = annotate(
            docs, "score double", lambda texts: [broadcast_model.value.scores(texts)]
        )
        return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))

    def scores(self, texts: pa.Array) -> np.ndarray:
        words, _, text_bounds = split_sentences(texts)
        features = _calibration_features(
            self._cached_margins(words).to_numpy(), text_bounds
        )
        # Round because the last digits of a margin depend on the other words in its batch.
        return _sigmoid(features @ self._calibration).round(9)

    @cached_property
    def _cached_margins(self) -> WordCache:
        return WordCache(self._margins)

    def _margins(self, words: pa.Array) -> pa.Array:
        windows, bounds = self._alphabet.windows(words)
        return pa.array(
            np.maximum.reduceat(self._machine.margins(windows), bounds[:-1])
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ToxicityModel:
    """Train on the documents, or single sentences, that appear in `labels` (`doc_id`, `toxic`).

    Per class, at most `sample_rows` distinct untruncated texts and `sample_bytes` bytes are
    collected to the driver. Null labels and ids are ignored, and an id with conflicting labels is
    toxic. If either class has no examples, the model always predicts clean. Other columns are
    ignored.
    """
    sample = (
        _sample_labelled_texts(docs, labels, sample_rows, sample_bytes)
        .toArrow()
        .sort_by("lot")
    )
    toxic = sample["toxic"].to_numpy()
    sentences = _LabelledSentences(sample["text"].combine_chunks(), toxic)
    svm = sentences.fit()
    margins = svm.margins(sentences.strings)[sentences.tokens]
    calibration = _calibrate(
        _calibration_features(margins, sentences.text_bounds), toxic
    )
    return ToxicityModel(sentences.alphabet, svm, calibration)


def _sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    texts = docs.select(doc_id(), text_bytes().alias("text"))
    doc_labels = (
        labels.groupBy(doc_id())
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .join(texts.select("doc_id"), "doc_id", "semi")
    )
    toxic_sample, clean_sample = (
        doc_labels.filter(condition).orderBy(F.xxhash64("doc_id")).limit(max_rows)
        for condition in ("toxic", "NOT toxic")
    )
    cumulative_bytes = F.sum(F.length("text")).over(
        Window.partitionBy("toxic").orderBy("lot")
    )
    return (
        texts.join(F.broadcast(toxic_sample.union(clean_sample)), "doc_id")
        .filter(F.length("text") <= max_bytes)
        .select("text", "toxic", F.xxhash64("text", "toxic").alias("lot"))
        .distinct()
        .withColumn("so_far", cumulative_bytes)
        .filter(F.col("so_far") <= max_bytes)
    )


class _LabelledSentences:
    """The tokenized training sample, with weak sentence labels.

    `tokens` holds an index into `strings` for each word, or window of a long word. All sentences of
    a clean text are clean. Those of a toxic text are toxic if they contain a cue, else unlabelled.
    """

    def __init__(self, texts: pa.Array, toxic: np.ndarray):
        self._read(texts)
        pa.default_memory_pool().release_unused()
        doc_strings = [
            np.unique(self.tokens[start:end])
            for start, end in pairwise(self.text_bounds)
        ]
        self._suspect = flag_strings_with_cues(self.strings, doc_strings, toxic)
        text_ids = (
            np.searchsorted(self.text_bounds, self.sentence_bounds[:-1], "right") - 1
        )
        self._clean = ~toxic[text_ids]
        self._toxic = toxic[text_ids] & self._suspect[self._worst(self._suspect)]

    def fit(self) -> KernelMachine:
        """Alternate between selecting each sentence's highest-margin string and fitting the SVM.

        Clean examples accumulate across passes through hard negative mining.
        """
        empty_ids = np.empty(0, np.int64)
        svm = KernelMachine(self.strings.take(empty_ids), np.empty(0), _CLEAN)
        if not self._toxic.any():
            return svm
        # Before the first fit, strings with a cue rank first and ties are broken randomly.
        margins = self._suspect + np.random.default_rng(0).random(len(self._suspect))
        clean_ids = empty_ids
        for _ in range(TRAINING_PASSES):
            top_ids = self._worst(margins)
            toxic_ids, counts = np.unique(top_ids[self._toxic], return_counts=True)
            most_frequent = np.argsort(-counts, kind="stable")[:MAX_TOXIC_EXAMPLES]
            toxic_ids = toxic_ids[most_frequent]
            counts = counts[most_frequent]
            hard_negatives = _sort_by_margin(
                np.setdiff1d(top_ids[self._clean], clean_ids), margins
            )
            clean_ids = _sort_by_margin(
                np.append(clean_ids, hard_negatives[:NEW_EXAMPLES_PER_PASS]), margins
            )
            landmarks = np.append(toxic_ids[: NUM_LANDMARKS // 2], clean_ids)[
                :NUM_LANDMARKS
            ]
            svm = fit_svm(
                self.strings.take(np.append(toxic_ids, clean_ids)),
                np.repeat([_TOXIC, _CLEAN], [len(toxic_ids), len(clean_ids)]),
                SVM_COST * np.append(np.sqrt(counts), np.ones(len(clean_ids))),
                self.strings.take(landmarks),
            )
            margins = svm.margins(self.strings)
        return svm

    def _read(self, texts: pa.Array) -> None:
        slices = slice_by_size(np.diff(flatten_texts(texts)[1]), SLICE_BYTES) or [
            slice(0)
        ]
        chunks = [split_sentences(texts[rows]) for rows in slices]
        encoded = pa.concat_arrays(
            [chunk.words for chunk in chunks]
        ).dictionary_encode()
        self.alphabet = Alphabet(encoded.dictionary)
        self.strings, window_bounds = self.alphabet.windows(encoded.dictionary)
        tokens_by_word = to_list_array(
            window_bounds, np.arange(window_bounds[-1], dtype=np.int32)
        )
        tokens, sentence_sizes, text_sizes = [], [], []
        for chunk, offset in zip(
            chunks, sizes_to_bounds([len(chunk.words) for chunk in chunks])
        ):
            chunk_tokens = tokens_by_word.take(
                encoded.indices.slice(offset, len(chunk.words))
            )
            tokens.append(chunk_tokens.flatten().to_numpy())
            sentence_sizes.append(
                np.diff(list_bounds(chunk_tokens)[chunk.sentence_bounds])
            )
            text_sizes.append(np.diff(list_bounds(chunk_tokens)[chunk.text_bounds]))
        self.tokens = np.concatenate(tokens)
        self.sentence_bounds = sizes_to_bounds(np.concatenate(sentence_sizes))
        self.text_bounds = sizes_to_bounds(np.concatenate(text_sizes))

    def _worst(self, margins: np.ndarray) -> np.ndarray:
        """Return the id of the highest-margin string in each sentence."""
        sort_order = np.argsort(margins, kind="stable")
        ranks = np.argsort(sort_order).astype(np.int32)
        return sort_order[
            np.maximum.reduceat(ranks[self.tokens], self.sentence_bounds[:-1])
        ]


def _sort_by_margin(string_ids: np.ndarray, margins: np.ndarray) -> np.ndarray:
    return string_ids[np.argsort(-margins[string_ids], kind="stable")]


def _calibration_features(margins: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Build per-text features: maximum margin, log count and rate of offensive words, intercept."""
    positions = np.flatnonzero(margins > _CLEAN)
    text_ids = np.searchsorted(bounds, positions, "right") - 1
    clipped_margins = np.minimum(margins[positions], _TOXIC)
    max_margins = np.full(len(bounds) - 1, _CLEAN)
    np.maximum.at(max_margins, text_ids, clipped_margins)
    toxic_counts = np.bincount(
        text_ids, np.clip(clipped_margins + 0.5, 0, 1), len(max_margins)
    )
    toxic_rates = 100 * toxic_counts / (np.diff(bounds) + 100)
    return np.column_stack(
        [
            max_margins,
            np.log1p(toxic_counts),
            np.log1p(toxic_rates),
            np.ones(len(max_margins)),
        ]
    )


def _calibrate(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Fit a logistic regression, regularised towards a prior that uses only the maximum margin."""
    prior = np.array([2.0, 0.0, 0.0, 0.0])
    if toxic.all():
        return prior
    # Using an upper bound on the Hessian guarantees that every step reduces the loss.
    preconditioner = np.linalg.inv(
        features.T @ features / 4 + CALIBRATION_REG_PARAM * np.eye(len(prior))
    )
    weights = prior
    for _ in range(500):
        errors = _sigmoid(features @ weights) - toxic
        weights = weights - preconditioner @ (
            features.T @ errors + CALIBRATION_REG_PARAM * (weights - prior)
        )
    return weights


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
