"""Sentence and word segmentation, and encoding of words as symbol windows for the string kernel."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from obsmill.llm.batches import sizes_to_bounds, bounds_to_range_ids
from obsmill.llm.string_kernel import SYMBOL_BITS, StringBatch
from obsmill.llm.words import byte_lookup_table, unflatten_texts, flatten_texts
from obsmill.session import register_module_by_value

register_module_by_value(__name__)

# Window size in symbols. Longer words are split into sliding windows with 50% overlap.
WINDOW = 24
SHARED_SYMBOLS = 32

_BOUNDARY_SYMBOL = 0
_DEDICATED_SYMBOLS = (1 << SYMBOL_BITS) - SHARED_SYMBOLS - 1
_SPACE_BYTES = byte_lookup_table(string.whitespace.encode())
_LETTER_BYTES = byte_lookup_table(
    [*(string.ascii_letters + string.digits).encode(), *range(0x80, 0x100)]
)
_SENTENCE_END_BYTES = byte_lookup_table(b".!?\n")


class Sentences(NamedTuple):
    """A flat array of words, with the word offsets of each sentence and each text."""

    words: pa.Array
    sentence_bounds: np.ndarray
    text_bounds: np.ndarray


def split_sentences(texts: pa.Array) -> Sentences:
    """Split texts into sentences of whitespace-delimited words.

    ASCII punctuation is stripped and runs of three or more single letters are merged, so both
    "f.o.o" and "f o o" become "foo". A period, question mark, exclamation mark or newline between
    two words ends a sentence.
    """
    data, text_bounds = flatten_texts(texts)
    is_letter = _LETTER_BYTES[data]
    non_letter_idx = np.flatnonzero(~is_letter)
    letters = data[is_letter]
    # Each boundary is flagged on the first letter after the delimiter.
    next_letter_idx = non_letter_idx - np.arange(len(non_letter_idx))
    text_starts = text_bounds - np.searchsorted(non_letter_idx, text_bounds)
    is_word_start, is_sentence_start = np.zeros((2, len(letters) + 1), bool)
    is_word_start[next_letter_idx[_SPACE_BYTES[data[non_letter_idx]]]] = True
    is_sentence_start[next_letter_idx[_SENTENCE_END_BYTES[data[non_letter_idx]]]] = True
    is_word_start[text_starts] = is_sentence_start[text_starts] = True
    is_inner_start = is_word_start & ~is_sentence_start
    spelled_out = np.flatnonzero(
        is_word_start[:-3]
        & is_inner_start[1:-2]
        & is_inner_start[2:-1]
        & is_word_start[3:]
    )
    is_word_start[spelled_out + 1] = is_word_start[spelled_out + 2] = False
    word_bounds = np.flatnonzero(is_word_start)
    words = unflatten_texts(
        np.frombuffer(letters.tobytes().lower(), np.uint8), word_bounds
    )
    sentence_bounds = np.flatnonzero(is_sentence_start[word_bounds])
    return Sentences(words, sentence_bounds, np.searchsorted(word_bounds, text_starts))


class Alphabet:
    """Maps the most frequent characters to dedicated symbols and hashes the rest to shared ones."""

    def __init__(self, words: pa.Array):
        counts = np.bincount(_code_points(words))
        most_frequent = np.argsort(-counts, kind="stable")[:_DEDICATED_SYMBOLS]
        self._common = most_frequent[counts[most_frequent] > 0]

    def windows(self, words: pa.Array) -> tuple[StringBatch, np.ndarray]:
        """Return the symbol windows of all words and the offsets of each word's windows.

        Words are lowercased and padded with a boundary symbol on each side.
        """
        code_points = _code_points(words)
        code_point_range = np.arange(max(code_points.max(), self._common.max()) + 1)
        symbol_table = (
            1 + _DEDICATED_SYMBOLS + code_point_range % SHARED_SYMBOLS
        ).astype(np.uint8)
        symbol_table[self._common] = np.arange(1, len(self._common) + 1)
        symbol_table[ord(" ")] = _BOUNDARY_SYMBOL
        space_idx = np.flatnonzero(code_points == ord(" "))
        lengths = np.diff(space_idx) + 1
        stride = WINDOW // 2
        bounds = sizes_to_bounds(
            1 + (np.maximum(lengths - WINDOW, 0) + stride - 1) // stride
        )
        word_idx = bounds_to_range_ids(bounds)
        offsets = (np.arange(len(word_idx)) - bounds[word_idx]) * stride
        sizes = np.minimum(lengths[word_idx] - offsets, WINDOW)
        return (
            StringBatch.cut_from(
                symbol_table[code_points], space_idx[word_idx] + offsets, sizes
            ),
            bounds,
        )


def _code_points(words: pa.Array) -> np.ndarray:
    """Return the code points of the lowercased words, separated and surrounded by spaces."""
    joined = b" ".join([b"", *words.to_numpy(zero_copy_only=False), b""])
    return np.frombuffer(
        joined.decode(errors="replace").lower().encode("utf-32-le"), "<u4"
    )
