"""Detect licences by chaining suffix automaton matches and scoring template coverage."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmill.llm.automaton import Match, SuffixAutomaton
from obsmill.llm.batches import annotate, broadcast_with_code
from obsmill.llm.license_texts import PHRASES, TEMPLATES
from obsmill.llm.words import split_words
from obsmill.session import register_module_by_value

register_module_by_value(__name__)

MIN_MATCH_WORDS = 3
MAX_GAP_WORDS = 20
MIN_COVERAGE = 0.9

_OUTPUT_SCHEMA = (
    "n_words long, phrases array<struct<start: long, label: string>>, "
    "notices array<struct<start: long, end: long, label: string, coverage: double>>"
)


def scan_licenses(
    docs: DataFrame,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Annotate each document with the licences it mentions or quotes.

    `phrases` and `templates` are (label, text) pairs. Positions are zero-based word offsets. Adds
    the following columns, replacing any existing columns with the same names:

    - `n_words`, `phrases`: the word count and every exact phrase match;
    - `notices`: spans that match a template, with the fraction of template words covered. Matches
      may be separated by up to `MAX_GAP_WORDS` other words, such as a copyright holder's name.
      When notices overlap, only the highest-ranked one is kept;
    - `labels`: sorted, distinct labels of matched phrases and of notices that meet `min_coverage`;
    - `score`: 1 if a phrase matches, otherwise the highest coverage, or 0 if nothing matches.

    Null and empty texts have no words or labels. Rows are scanned independently without a
    shuffle, so ids may be null or duplicated.
    """
    scanner = broadcast_with_code(
        docs.sparkSession, _LicenseScanner(phrases, templates, min_coverage)
    )
    scanned_df = annotate(
        docs, _OUTPUT_SCHEMA, lambda texts: scanner.value.describe(texts)
    )
    accepted_notices = F.filter(
        "notices", lambda notice: notice["coverage"] >= min_coverage
    )
    phrase_score = (F.size("phrases") > 0).cast("double")
    return scanned_df.withColumns(
        {
            "labels": F.sort_array(
                F.array_union("phrases.label", accepted_notices["label"])
            ),
            "score": F.greatest(phrase_score, F.array_max("notices.coverage")),
        }
    )


class _MatchChain(NamedTuple):
    """A sequence of matches that occur in the same order in a document and a template."""

    covered: int
    start: int
    end: int
    template_end: int


class _LicenseScanner:
    def __init__(
        self,
        phrases: Sequence[tuple[str, str]],
        templates: Sequence[tuple[str, str]],
        min_coverage: float,
    ):
        texts = pa.array([text for _, text in (*templates, *phrases)], pa.string())
        self._automaton = automaton = SuffixAutomaton(texts)
        self._min_coverage = min_coverage
        self._template_labels = [label for label, _ in templates]
        self._phrase_labels = defaultdict(list)
        for (label, _), sequence in zip(phrases, automaton.sequences[len(templates) :]):
            for phrase in automaton.windows(sequence, len(sequence)):
                self._phrase_labels[phrase].append(label)
        self._endings = automaton.endings(self._phrase_labels)
        self._shortest = min(
            [MIN_MATCH_WORDS, *(length for _, length in self._phrase_labels)]
        )
        # Map each state to the (template index, end offset) pairs where its sequences occur.
        self._places = defaultdict(list)
        for template_idx, sequence in enumerate(automaton.sequences[: len(templates)]):
            for match in automaton.stream(sequence):
                for state in automaton.suffix_states(match.state, MIN_MATCH_WORDS):
                    self._places[state].append((template_idx, match.end))

    def describe(self, texts: pa.Array):
        words = split_words(texts)
        phrases = [[]] * len(texts)
        notices = [[]] * len(texts)
        for doc_idx, matches in self._automaton.scan(words, self._shortest):
            phrases[doc_idx] = sorted(self._phrases(matches))
            notices[doc_idx] = sorted(self._notices(matches))
        return np.diff(words.bounds), phrases, notices

    def _phrases(self, matches: list[Match]) -> Iterator[tuple[int, str]]:
        for match in matches:
            for state, length in self._endings[match.state]:
                if length <= match.length:
                    for label in self._phrase_labels[state, length]:
                        yield match.end - length, label

    def _notices(self, matches: list[Match]) -> Iterator[tuple[int, int, str, float]]:
        chains = defaultdict(list)
        for match in _filter_maximal_matches(matches):
            for template_idx, template_end in self._places.get(match.state, ()):
                chains[template_idx].append(
                    _find_best_chain(chains[template_idx], match, template_end)
                )
        candidates = []
        for template_idx, template_chains in chains.items():
            template_length = len(self._automaton.sequences[template_idx])
            label = self._template_labels[template_idx]
            for chain in template_chains:
                coverage = chain.covered / template_length
                sort_key = coverage >= self._min_coverage, chain.covered, coverage
                candidates.append((sort_key, (chain.start, chain.end, label, coverage)))
        selected_mask = np.zeros(matches[-1].end, bool)
        for _, (start, end, label, coverage) in sorted(candidates, reverse=True):
            if not selected_mask[start:end].any():
                selected_mask[start:end] = True
                yield start, end, label, coverage


def _filter_maximal_matches(matches: list[Match]) -> Iterator[Match]:
    """Yield matches of at least `MIN_MATCH_WORDS` words that the next word does not extend."""
    for match, next_match in pairwise([*matches, None]):
        is_extended = (
            next_match
            and next_match.end - next_match.length == match.end - match.length
        )
        if match.length >= MIN_MATCH_WORDS and not is_extended:
            yield match


def _find_best_chain(
    previous_chains: list[_MatchChain], match: Match, template_end: int
) -> _MatchChain:
    """Return the chain ending with `match` that covers the most template words."""
    start = match.end - match.length
    best = _MatchChain(match.length, start, match.end, template_end)
    for chain in reversed(previous_chains):
        if start - chain.end > MAX_GAP_WORDS:
            break
        added_words = min(
            match.length, match.end - chain.end, template_end - chain.template_end
        )
        if added_words > 0:
            best = max(
                best,
                _MatchChain(
                    chain.covered + added_words, chain.start, match.end, template_end
                ),
            )
    return best
