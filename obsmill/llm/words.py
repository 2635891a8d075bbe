"""Vectorised word tokenization and a cache of per-word results."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from obsmill.llm.batches import sizes_to_bounds
from obsmill.session import register_module_by_value

register_module_by_value(__name__)

CACHED_WORDS = 1 << 20
MAX_CACHE_BYTES = 64 << 20


def byte_lookup_table(members: Iterable[int]) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, that is true for `members`."""
    return np.isin(np.arange(256), list(members))


_WORD_BYTES = byte_lookup_table(
    [*(string.ascii_letters + string.digits).encode(), *range(0x80, 0x100)]
)


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, in order."""

    values: pa.Array
    # The words of text i are values[bounds[i]:bounds[i + 1]].
    bounds: np.ndarray
    # Byte offsets of each word, relative to the start of its text.
    starts: np.ndarray
    ends: np.ndarray


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def unflatten_texts(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of `flatten_texts`."""
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into runs of ASCII letters, digits and non-ASCII characters, lowercasing A to Z."""
    data, text_bounds = flatten_texts(texts)
    is_word_byte = _WORD_BYTES[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[text_bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    lowercased = np.frombuffer(data[is_word_byte].tobytes().lower(), np.uint8)
    bounds = np.searchsorted(starts, text_bounds)
    text_starts = np.repeat(text_bounds[:-1], np.diff(bounds))
    values = unflatten_texts(lowercased, sizes_to_bounds(ends - starts))
    return TokenizedTexts(values, bounds, starts - text_starts, ends - text_starts)


class WordCache:
    """Memoizes `compute`, applying it only to words that are not cached.

    When full, the cache evicts its newest half, because frequent words tend to be seen early.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array]):
        self._compute = compute
        self._words = pa.array([], pa.large_binary())
        self._values = compute(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.cast(pa.large_binary()).dictionary_encode()
        # Hashing the batch and probing with the cache keeps the hash table small.
        hits = pc.index_in(self._words, encoded.dictionary)
        slots = np.full(len(encoded.dictionary), -1)
        slots[hits.drop_null().to_numpy()] = pc.indices_nonzero(
            hits.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._words) + np.arange(len(misses))
        new_words = encoded.dictionary.take(misses)
        all_values = pa.concat_arrays([self._values, self._compute(new_words)])
        all_words = pa.concat_arrays([self._words, new_words])
        self._words, self._values = all_words, all_values
        while len(self._words) > CACHED_WORDS or self._bytes() > MAX_CACHE_BYTES:
            half = len(self._words) // 2
            self._words, self._values = all_words[:half], all_values[:half]
        return all_values.take(slots).take(encoded.indices)

    def _bytes(self) -> int:
        return self._words.nbytes + self._values.nbytes
