"""Weak labelling of the strings that are likely to explain a document's toxic label.

Labels are per document, and most sentences of a toxic document are harmless. Sentence labels are
derived from a few character n-grams (cues), chosen to cover the most toxic documents and the fewest
clean ones. Cues only bootstrap training and are not used for scoring.
"""

from __future__ import annotations

from itertools import compress

import numpy as np

from obsmill.llm.batches import bounds_to_range_ids, concat_ranges
from obsmill.llm.string_kernel import SYMBOL_BITS, StringBatch

CUE_LENGTHS = (4, 5, 6, 8)
MAX_CUES = 500
# Minimum log-likelihood ratio against chance; high because a million or so n-grams are tested.
MIN_SIGNIFICANCE_SCORE = 13.0
# Minimum coverage gain of a cue, in documents, and its penalty per occurrence expected by chance.
MIN_GAIN = 0.2
CHANCE_PENALTY = 2.0


def flag_strings_with_cues(
    strings: StringBatch, doc_strings: list[np.ndarray], is_toxic: np.ndarray
) -> np.ndarray:
    """Return a mask of the strings that contain a greedily selected cue.

    `doc_strings` lists the distinct string ids of each document. Every flagged string in a toxic
    document halves that document's weight. A frequent insult is therefore selected even when it
    co-occurs with others, while the rare words of a heavily duplicated document are not.
    """
    has_cue = np.zeros(len(strings.lengths), bool)
    toxic_strings, clean_strings = (
        np.concatenate([np.empty(0, np.int32), *compress(doc_strings, mask)])
        for mask in (is_toxic, ~is_toxic)
    )
    if not len(toxic_strings) or not len(clean_strings):
        return has_cue
    base_rate = len(toxic_strings) / (len(toxic_strings) + len(clean_strings))
    toxic_counts = np.bincount(toxic_strings, minlength=len(has_cue))
    clean_counts = np.bincount(clean_strings, minlength=len(has_cue))
    cue_ids, string_ids, clean_hits = _find_candidate_cues(
        strings, toxic_counts, clean_counts, base_rate
    )
    penalty = CHANCE_PENALTY * clean_hits * base_rate / (1 - base_rate)
    toxic_doc_ids = np.repeat(
        np.flatnonzero(is_toxic), list(map(len, compress(doc_strings, is_toxic)))
    )
    postings = toxic_doc_ids[np.argsort(toxic_strings, kind="stable")]
    posting_starts = np.cumsum(toxic_counts) - toxic_counts
    doc_ids = postings[
        concat_ranges(posting_starts[string_ids], toxic_counts[string_ids])
    ]
    cue_ids, string_ids = (
        np.repeat(ids, toxic_counts[string_ids]) for ids in (cue_ids, string_ids)
    )
    doc_weights = is_toxic.astype(float)
    for _ in range(MAX_CUES):
        pair_keys, pair_counts = np.unique(
            cue_ids * len(is_toxic) + doc_ids, return_counts=True
        )
        pair_cues, pair_docs = np.divmod(pair_keys, len(is_toxic))
        coverage = doc_weights[pair_docs] * (1 - 0.5**pair_counts)
        gain = np.bincount(pair_cues, coverage, len(penalty)) - penalty
        gain *= _is_overrepresented(
            np.bincount(cue_ids, minlength=len(penalty)), clean_hits, base_rate
        )
        if gain.max(initial=0) < MIN_GAIN:
            break
        best_cue = gain.argmax()
        has_cue[string_ids[cue_ids == best_cue]] = True
        doc_weights[pair_docs[pair_cues == best_cue]] *= (
            0.5 ** pair_counts[pair_cues == best_cue]
        )
        # Gains never increase, so cues already below the threshold can be pruned.
        remaining = ~has_cue[string_ids] & (gain[cue_ids] >= MIN_GAIN)
        cue_ids, string_ids, doc_ids = (
            cue_ids[remaining],
            string_ids[remaining],
            doc_ids[remaining],
        )
    return has_cue


def _is_overrepresented(
    toxic_hits: np.ndarray, clean_hits: np.ndarray, base_rate: float
) -> np.ndarray:
    """Test whether each cue is significantly overrepresented in toxic documents.

    `base_rate` is the fraction of all string occurrences that are in toxic documents.
    """
    total = np.maximum(toxic_hits + clean_hits, 1)
    log_likelihood_ratio = sum(
        count * np.log(np.maximum(count, 1) / (total * expected_rate))
        for count, expected_rate in (
            (toxic_hits, base_rate),
            (clean_hits, 1 - base_rate),
        )
    )
    return (toxic_hits > total * base_rate) & (
        log_likelihood_ratio >= MIN_SIGNIFICANCE_SCORE
    )


def _find_candidate_cues(
    strings: StringBatch,
    toxic_counts: np.ndarray,
    clean_counts: np.ndarray,
    base_rate: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (cue id, string id) matches of significant cues, and each cue's clean hit count."""
    cue_parts = []
    string_parts = []
    clean_hit_parts = []
    for length in CUE_LENGTHS:
        ngram_ids, string_ids = _encode_ngrams(strings, length)
        clean_hits = np.bincount(ngram_ids, clean_counts[string_ids])
        significant = _is_overrepresented(
            np.bincount(ngram_ids, toxic_counts[string_ids]), clean_hits, base_rate
        )
        cue_ids = sum(map(len, clean_hit_parts)) + np.cumsum(significant) - 1
        cue_parts.append(cue_ids[ngram_ids[significant[ngram_ids]]])
        string_parts.append(string_ids[significant[ngram_ids]])
        clean_hit_parts.append(clean_hits[significant])
    return (
        np.concatenate(cue_parts),
        np.concatenate(string_parts),
        np.concatenate(clean_hit_parts),
    )


def _encode_ngrams(strings: StringBatch, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode every n-gram of `length` symbols, returning n-gram ids and string ids."""
    symbol_to_string = bounds_to_range_ids(strings.bounds).astype(np.int32)
    within_string = symbol_to_string[: 1 - length] == symbol_to_string[length - 1 :]
    codes = np.zeros(within_string.sum(), np.int64)
    for offset in range(length):
        codes <<= SYMBOL_BITS
        codes |= strings.symbols[offset : offset + len(within_string)][within_string]
    string_ids = symbol_to_string[: len(within_string)][within_string][
        np.argsort(codes)
    ]
    codes.sort()
    return np.cumsum(codes != np.roll(codes, 1), dtype=np.int32), string_ids
