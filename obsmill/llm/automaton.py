"""A word-level generalised suffix automaton over multiple texts (Blumer et al., 1987)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from obsmill.llm.words import TokenizedTexts, split_words
from obsmill.session import register_module_by_value

register_module_by_value(__name__)

ROOT = 0

# An indexed n-gram as (state, length). This is unique because a state has one n-gram per length.
Phrase = tuple[int, int]


class Match(NamedTuple):
    """The longest indexed n-gram ending at word offset `end` (exclusive) of a text."""

    end: int
    state: int
    length: int


class SuffixAutomaton:
    """Recognises every word n-gram in `texts`, using fewer than two states per word."""

    def __init__(self, texts: pa.Array):
        words = split_words(texts)
        encoded = words.values.dictionary_encode()
        tokens = encoded.indices.to_numpy().astype(np.int64)
        self.sequences = [
            tokens[start:end].tolist() for start, end in pairwise(words.bounds)
        ]
        self._vocabulary = encoded.dictionary
        self._pairs = pa.array(np.unique(self._pair_codes(tokens)))
        self._next: list[dict[int, int]] = [{}]
        self._link = [-1]
        self._length = [0]
        for sequence in self.sequences:
            state = ROOT
            for token in sequence:
                state = self._extend(state, token)

    def stream(self, tokens: Iterable[int], start: int = 0) -> Iterator[Match]:
        """Yield matching statistics for in-vocabulary tokens that begin at word offset `start`."""
        transitions, suffix_links = self._next, self._link
        state = length = 0
        for end, token in enumerate(tokens, start + 1):
            while token not in transitions[state]:
                state = suffix_links[state]
                length = self._length[state]
            state = transitions[state][token]
            length = length + 1
            yield Match(end, state, length)

    def scan(
        self, words: TokenizedTexts, min_length: int
    ) -> Iterator[tuple[int, list[Match]]]:
        """Yield (text index, matches) for each text with matches of at least `min_length` words.

        A match cannot contain a bigram that is absent from the indexed texts. A vectorised pass
        splits the input at such bigrams, and only segments that are long enough are streamed.
        """
        tokens = pc.index_in(words.values, self._vocabulary).fill_null(-1).to_numpy()
        continues_segment = np.zeros(len(tokens) + 1, bool)
        is_known_bigram = pc.is_in(
            self._pair_codes(tokens.astype(np.int64)), self._pairs
        )
        continues_segment[1:-1] = is_known_bigram.to_numpy(zero_copy_only=False)
        continues_segment[words.bounds] = False
        bounds = np.flatnonzero(~continues_segment)
        candidates = np.flatnonzero(
            (np.diff(bounds) >= min_length) & (tokens[bounds[:-1]] >= 0)
        )
        starts = bounds[candidates]
        ends = bounds[candidates + 1]
        text_indices = np.searchsorted(words.bounds, starts, "right") - 1
        segments = zip(text_indices.tolist(), starts.tolist(), ends.tolist())
        for text_index, text_segments in groupby(segments, itemgetter(0)):
            text_offset = int(words.bounds[text_index])
            streams = (
                self.stream(tokens[start:end].tolist(), start - text_offset)
                for _, start, end in text_segments
            )
            if matches := [
                match
                for stream in streams
                for match in stream
                if match.length >= min_length
            ]:
                yield text_index, matches

    def suffix(self, state: int, length: int) -> Phrase:
        """Return the phrase formed by the last `length` words of a state's n-grams."""
        while self._length[self._link[state]] >= length:
            state = self._link[state]
        return state, length

    def suffix_states(self, state: int, min_length: int) -> Iterator[int]:
        """Yield `state` and its suffix-link ancestors, down to suffixes of `min_length` words."""
        while self._length[state] >= min_length:
            yield state
            state = self._link[state]

    def windows(self, sequence: list[int], length: int) -> Iterator[Phrase]:
        """Yield every sliding window of `length` words over one of the indexed sequences."""
        state = ROOT
        for prefix_length, token in enumerate(sequence, 1):
            state, _ = self.suffix(self._next[state][token], min(prefix_length, length))
            if prefix_length >= length:
                yield state, length

    def endings(self, phrases: Iterable[Phrase]) -> list[tuple[Phrase, ...]]:
        """Return, for each state, the `phrases` that are suffixes of its longest n-gram."""
        phrases_by_state = defaultdict(tuple)
        for phrase in phrases:
            phrases_by_state[phrase[0]] += (phrase,)
        suffixes = [()] * len(self._link)
        for state in sorted(range(1, len(suffixes)), key=self._length.__getitem__):
            suffixes[state] = (
                phrases_by_state.get(state, ()) + suffixes[self._link[state]]
            )
        return suffixes

    def _pair_codes(self, tokens: np.ndarray) -> np.ndarray:
        return (tokens[:-1] + 1) * (len(self._vocabulary) + 1) + tokens[1:] + 1

    def _extend(self, last_state: int, token: int) -> int:
        if token in self._next[last_state]:
            return self._successor(last_state, token)
        new_state = self._add_state(self._length[last_state] + 1, ROOT, {})
        state = last_state
        while state >= 0 and token not in self._next[state]:
            self._next[state][token] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._successor(state, token)
        return new_state

    def _successor(self, state: int, token: int) -> int:
        """Return the state reached on `token`, cloning it first if it also has longer n-grams."""
        target = self._next[state][token]
        length = self._length[state] + 1
        if self._length[target] == length:
            return target
        clone = self._add_state(length, self._link[target], dict(self._next[target]))
        self._link[target] = clone
        while state >= 0 and self._next[state][token] == target:
            self._next[state][token] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, length: int, suffix_link: int, transitions: dict[int, int]
    ) -> int:
        self._length.append(length)
        self._link.append(suffix_link)
        self._next.append(transitions)
        return len(self._link) - 1
