"""Detect and remove benchmark contamination in training documents using a suffix automaton."""

from __future__ import annotations

import math
from collections import defaultdict
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmill.llm.automaton import SuffixAutomaton
from obsmill.llm.batches import (
    annotate,
    row_key,
    broadcast_with_code,
    text_bytes,
    join_annotations,
)
from obsmill.llm.spans import SPANS_TYPE, merge_spans, remove_spans
from obsmill.llm.words import split_words
from obsmill.session import register_module_by_value
from obsmill.sources.folders import materialize

register_module_by_value(__name__)

WINDOW_WORDS = 13
MAX_COVERAGE = Fraction(1, 20)
# An automaton uses roughly 100x the size of its input text in worker memory.
BYTES_PER_AUTOMATON = 2 << 20

_OUTPUT_SCHEMA = (
    f"n_words long, n_hit long, longest_match long, hit_spans {SPANS_TYPE}, item_ids array<string>, "
    "clean_text binary"
)
_HIT_COLUMN_TYPES = {
    "longest_match": "long",
    "hit_spans": SPANS_TYPE,
    "item_ids": "array<string>",
}


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_coverage: Fraction = MAX_COVERAGE,
    bytes_per_automaton: int = BYTES_PER_AUTOMATON,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with benchmark items (`item_id`, `text`).

    An n-gram is `window` consecutive words of an item, or the entire item if it is shorter. A
    document word is a hit if it falls within a matching n-gram. Adds the following columns,
    replacing any existing columns with the same names:

    - `n_words`, `n_hit`, `hit_spans`: word count, hit count and zero-based word spans of the hits;
    - `longest_match`: the longest run of words around any hit that matches a single item;
    - `item_ids`: the ids of items with a matching n-gram, as sorted strings;
    - `clean_text`: the text with the hit spans removed;
    - `contaminated`: true if there are hits and they cover at least `max_coverage` of the words.

    Null and empty texts have no words in either input. Items with a null id produce hits but are
    omitted from `item_ids`, and duplicate items count once. Each document is evaluated on its own
    text, so document ids may be null or duplicated.

    The benchmark size is computed eagerly, and its items are hash-partitioned into automata of
    about `bytes_per_automaton` of text each. Each automaton takes one pass over the documents. A
    single pass does not shuffle them; otherwise, earlier hits are joined in for the final pass.
    """
    items = benchmark.select(
        F.col("item_id").cast("string"), text_bytes().alias("text")
    ).distinct()
    total_bytes = items.agg(F.sum(F.length("text"))).first()[0] or 1
    num_passes = math.ceil(total_bytes / bytes_per_automaton)

    def run_pass(df: DataFrame, pass_idx: int) -> DataFrame:
        pass_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_passes)) == pass_idx
        )
        matcher = broadcast_with_code(
            docs.sparkSession, _Matcher(pass_items.toArrow(), window)
        )
        return annotate(
            df,
            _OUTPUT_SCHEMA,
            lambda *arrays: matcher.value(*arrays),
            *map(F.col, _HIT_COLUMN_TYPES),
        )

    docs = docs.withColumns(
        {name: F.lit(None).cast(dtype) for name, dtype in _HIT_COLUMN_TYPES.items()}
    )
    hit_dfs = (
        run_pass(docs, pass_idx).filter("n_hit > 0")
        for pass_idx in range(1, num_passes)
    )
    if materialized_dfs := [
        materialize(df.select(*row_key(), *_HIT_COLUMN_TYPES), "hits") for df in hit_dfs
    ]:
        grouped_hits = (
            reduce(DataFrame.union, materialized_dfs)
            .distinct()
            .groupBy("doc_id", "text_hash")
        )
        array_aggs = (
            F.flatten(F.collect_list(name)).alias(name)
            for name in ("hit_spans", "item_ids")
        )
        docs = join_annotations(
            docs,
            grouped_hits.agg(
                F.max("longest_match").alias("longest_match"), *array_aggs
            ),
        )
    n_hit, n_words = F.col("n_hit"), F.col("n_words")
    meets_threshold = (
        n_hit * max_coverage.denominator >= n_words * max_coverage.numerator
    )
    return run_pass(docs, 0).withColumns(
        {
            "clean_text": F.coalesce(F.col("clean_text").cast("string"), "text"),
            "contaminated": (n_hit > 0) & meets_threshold,
        }
    )


class _Matcher:
    """Suffix automaton over benchmark items, with a lookup from each n-gram to its item ids."""

    def __init__(self, items: pa.Table, window: int):
        self._automaton = SuffixAutomaton(items["text"].combine_chunks())
        self._items = defaultdict(list)
        for item_id, sequence in zip(
            items["item_id"].to_pylist(), self._automaton.sequences
        ):
            for ngram in self._automaton.windows(sequence, min(window, len(sequence))):
                self._items[ngram].append(item_id)
        self._endings = self._automaton.endings(self._items)
        self._shortest = min((length for _, length in self._items), default=window)

    def __call__(
        self,
        texts: pa.Array,
        longest_match: pa.Array,
        spans: pa.Array,
        item_ids: pa.Array,
    ):
        """Scan `texts` and merge the new hits with those from earlier passes."""
        words = split_words(texts)
        longest_match, item_ids = longest_match.fill_null(0).to_pylist(), [
            ids or [] for ids in item_ids.to_pylist()
        ]
        spans = [
            [(span["start"], span["end"]) for span in doc_spans or ()]
            for doc_spans in spans.to_pylist()
        ]
        for doc_idx, matches in self._automaton.scan(words, self._shortest):
            matched_ngrams = set()
            for end, state, match_length in matches:
                for ngram_state, length in self._endings[state]:
                    if length <= match_length:
                        matched_ngrams.add((ngram_state, length))
                        spans[doc_idx].append((end - length, end))
                        longest_match[doc_idx] = max(
                            longest_match[doc_idx], match_length
                        )
            spans[doc_idx] = merge_spans(spans[doc_idx])
            matched_ids = set(item_ids[doc_idx]).union(
                *(self._items[ngram] for ngram in matched_ngrams)
            )
            item_ids[doc_idx] = sorted(matched_ids - {None})
        hit_counts = [0] * len(texts)
        clean_texts = [None] * len(texts)
        for doc_idx, doc_spans in enumerate(spans):
            if doc_spans:
                word_offset = words.bounds[doc_idx]
                byte_spans = [
                    (words.starts[word_offset + a], words.ends[word_offset + b - 1])
                    for a, b in doc_spans
                ]
                hit_counts[doc_idx] = sum(end - start for start, end in doc_spans)
                clean_texts[doc_idx] = remove_spans(texts[doc_idx].as_py(), byte_spans)
        return (
            np.diff(words.bounds),
            hit_counts,
            longest_match,
            spans,
            item_ids,
            clean_texts,
        )
