"""Gap-weighted subsequence kernel (Lodhi et al., 2002) and an SVM on its Nyström features.

The kernel measures string similarity by shared subsequences of three symbols. Each symbol skipped
inside a subsequence multiplies its weight by `DECAY`, so an inserted letter weakens a match but
doesn't break it. The kernel is normalised so that self-similarity is 1.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np

from obsmill.llm.batches import sizes_to_bounds, concat_ranges, slice_by_size
from obsmill.session import register_module_by_value

register_module_by_value(__name__)

SYMBOL_BITS = 7
DECAY = 0.6
CELLS_PER_STEP = 1 << 17
MAX_NEWTON_STEPS = 50

_NUM_SUBSEQUENCES = 1 << (3 * SYMBOL_BITS)


class StringBatch(NamedTuple):
    """Short strings of at least three symbols; string i is symbols[bounds[i]:bounds[i + 1]]."""

    symbols: np.ndarray
    bounds: np.ndarray

    @classmethod
    def cut_from(
        cls, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> StringBatch:
        parts = (
            symbols[concat_ranges(starts[rows], lengths[rows])]
            for rows in slice_by_size(lengths, CELLS_PER_STEP)
        )
        return cls(np.concatenate([symbols[:0], *parts]), sizes_to_bounds(lengths))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def take(self, indices: np.ndarray) -> StringBatch:
        return self.cut_from(self.symbols, self.bounds[indices], self.lengths[indices])


class KernelMachine:
    """The decision function `bias + sum(coefficient * kernel(string, landmark))`.

    The sum is precomputed as one weight per subsequence, so scoring cost doesn't depend on the
    number of landmarks.
    """

    def __init__(self, landmarks: StringBatch, coefficients: np.ndarray, bias: float):
        landmark_idx, codes, weights = _sparse_features(landmarks)
        self._codes, code_idx = np.unique(codes, return_inverse=True)
        self._weights = np.bincount(
            code_idx, weights * coefficients[landmark_idx]
        ).astype(np.float32)
        self._bias = bias

    def margins(self, strings: StringBatch) -> np.ndarray:
        weight_table = np.zeros(_NUM_SUBSEQUENCES, np.float32)
        weight_table[self._codes] = self._weights
        margins = np.full(len(strings.lengths), self._bias)
        for rows, codes, weights, norms in _enumerate_subsequences(strings):
            margins[rows] += (
                weight_table.take(codes).astype(np.float64) @ weights / norms
            )
        return margins


def kernel_matrix(strings: StringBatch, landmarks: StringBatch) -> np.ndarray:
    """Compute the kernel matrix, with one row per string and one column per landmark."""
    landmark_idx, codes, weights = _sparse_features(landmarks)
    unique_codes, code_idx = np.unique(codes, return_inverse=True)
    # Row 0 is reserved for subsequences that don't occur in any landmark.
    code_to_row = np.zeros(_NUM_SUBSEQUENCES, np.int32)
    code_to_row[unique_codes] = np.arange(1, len(unique_codes) + 1)
    weight_table = np.zeros((len(unique_codes) + 1, len(landmarks.lengths)), np.float32)
    np.add.at(weight_table, (code_idx + 1, landmark_idx), weights)
    matrix = np.zeros((len(strings.lengths), len(landmarks.lengths)))
    for rows, string_codes, string_weights, norms in _enumerate_subsequences(strings):
        for row, table_rows, norm in zip(rows, code_to_row[string_codes], norms):
            matrix[row] = (
                string_weights[table_rows > 0].astype(np.float32)
                @ weight_table[table_rows[table_rows > 0]]
            )
            matrix[row] /= norm
    return matrix


def fit_svm(
    examples: StringBatch, labels: np.ndarray, costs: np.ndarray, landmarks: StringBatch
) -> KernelMachine:
    """Fit an SVM to +1/-1 labels in the span of the landmarks (Williams and Seeger, 2001)."""
    eigenvalues, eigenvectors = np.linalg.eigh(kernel_matrix(landmarks, landmarks))
    above_tolerance = eigenvalues > 1e-4
    whitening = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    features = kernel_matrix(examples, landmarks) @ whitening
    weights = _minimise_squared_hinge(
        np.column_stack([features, np.ones(len(labels))]), labels, costs
    )
    return KernelMachine(landmarks, whitening @ weights[:-1], float(weights[-1]))


def _minimise_squared_hinge(
    features: np.ndarray, labels: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Minimise `|w|² + sum(cost * max(0, 1 - label * w·x)²)` by damped Newton steps."""

    def slack(weights: np.ndarray) -> np.ndarray:
        return np.maximum(1 - labels * (features @ weights), 0)

    def loss(weights: np.ndarray) -> float:
        return weights @ weights + costs @ slack(weights) ** 2

    weights = np.zeros(features.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        is_support = slack(weights) > 0
        sqrt_costs = np.sqrt(costs[is_support])
        scaled = features[is_support] * sqrt_costs[:, None]
        hessian = scaled.T @ scaled + np.eye(len(weights))
        target = np.linalg.solve(hessian, scaled.T @ (labels[is_support] * sqrt_costs))
        previous_loss = loss(weights)
        weights = min(
            (weights + (target - weights) / 2**halvings for halvings in range(8)),
            key=loss,
        )
        if previous_loss - loss(weights) < 1e-4 * previous_loss:
            break
    return weights


def _enumerate_subsequences(strings: StringBatch) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield row indices, subsequence codes, weights and norms per batch of equal-length strings."""
    lengths = strings.lengths
    for length in np.flatnonzero(np.bincount(lengths)):
        first, second, third = np.array(list(combinations(range(length), 3))).T
        weights = DECAY ** (third - first - 2.0)
        same_length = np.flatnonzero(lengths == length)
        batch_size = max(CELLS_PER_STEP // max(len(weights), length * length), 1)
        for start in range(0, len(same_length), batch_size):
            rows = same_length[start : start + batch_size]
            symbol_matrix = strings.symbols[
                np.arange(length)[:, None] + strings.bounds[rows]
            ]
            symbols32 = symbol_matrix.astype(np.int32)
            codes = (
                (symbols32 << 2 * SYMBOL_BITS)[first]
                | (symbols32 << SYMBOL_BITS)[second]
                | symbols32[third]
            )
            yield rows, codes.T, weights, np.sqrt(_self_kernel(symbol_matrix))


def _self_kernel(symbol_matrix: np.ndarray) -> np.ndarray:
    """Compute the unnormalised kernel of each column with itself using dynamic programming."""
    length, num_strings = symbol_matrix.shape
    gaps = np.subtract.outer(np.arange(length), np.arange(length)) - 1
    decay_matrix = np.where(gaps >= 0, DECAY ** np.abs(gaps), 0)
    is_match = symbol_matrix[:, None] == symbol_matrix[None, :]
    match_weights = is_match.astype(np.float64)
    for _ in range(2):
        decayed = decay_matrix @ (decay_matrix @ match_weights).reshape(length, -1)
        match_weights = decayed.reshape(length, length, num_strings) * is_match
    return match_weights.sum(axis=(0, 1))


def _sparse_features(strings: StringBatch) -> tuple[np.ndarray, ...]:
    """Return features in COO format: string indices, subsequence codes and normalised weights."""
    parts = [(np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0))]
    for rows, codes, weights, norms in _enumerate_subsequences(strings):
        normalised = weights / norms[:, None]
        parts.append((np.repeat(rows, len(weights)), codes.ravel(), normalised.ravel()))
    return tuple(map(np.concatenate, zip(*parts)))
