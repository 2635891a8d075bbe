"""Tests for the suffix automaton and the contamination and licence scans that use it."""

from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from obsmill.llm.automaton import SuffixAutomaton
from obsmill.llm.decontamination import find_contamination
from obsmill.llm.license_texts import TEMPLATES
from obsmill.llm.licenses import scan_licenses
from obsmill.llm.words import split_words
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support.tables import collect_rows

TEXTS = st.lists(
    st.lists(st.sampled_from("abcd"), max_size=14).map(" ".join), max_size=5
)


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def test_split_words_matches_reference_regex():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    result = split_words(pa.array(["skipped", *texts])[1:])
    values = [word.decode() for word in result.values.to_pylist()]
    for i, text in enumerate(texts):
        assert values[result.bounds[i] : result.bounds[i + 1]] == plain.words(text)


@settings(max_examples=400, deadline=None, database=None)
@given(TEXTS, TEXTS, st.integers(1, 4))
def test_matching_statistics_equal_brute_force(patterns, texts, min_length):
    automaton = SuffixAutomaton(pa.array(patterns, pa.string()))
    results = automaton.scan(split_words(pa.array(texts, pa.string())), min_length)
    actual = {
        (i, match.end): match.length for i, matches in results for match in matches
    }
    expected = {
        (i, end): length
        for i, words in enumerate(map(str.split, texts))
        for end in range(len(words) + 1)
        for length in range(min_length, end + 1)
        if any(" ".join(words[end - length : end]) in pattern for pattern in patterns)
    }
    assert actual == expected


@pytest.mark.parametrize("bytes_per_automaton", [1 << 20, 20])
def test_contamination_matches_brute_force_in_single_and_multiple_passes(
    spark, bytes_per_automaton
):
    items = [
        (1, "a b a b c"),
        (2, "b c"),
        (10, "c c c c"),
        (None, "d"),
        (2, "b c"),
        (3, None),
    ]
    items += [(4, "b a b a a c a")]
    letters = "abcd abab cccb abca aaca bcbc ddab acac".replace(" ", "")
    rows = [(start, " ".join(letters[start : start + 12])) for start in range(20)]
    rows += [(None, "A-B-A"), (0, rows[0][1]), (50, None), (51, "")]
    result_df = find_contamination(
        documents(spark, rows),
        make_benchmark_df(spark, items),
        3,
        Fraction(3, 4),
        bytes_per_automaton,
    )
    results = collect_rows(result_df)
    assert len(results) == len(rows)
    for row in results:
        hits, item_ids = plain.contamination(row["text"], items, window=3)
        assert {
            pos for span in row["hit_spans"] for pos in range(*span.values())
        } == hits
        assert (row["n_hit"], row["item_ids"]) == (len(hits), item_ids)
        assert row["contaminated"] == (
            bool(hits) and 4 * len(hits) >= 3 * row["n_words"]
        )


def test_removes_hit_spans_and_flags_by_coverage_threshold(spark):
    item = " ".join(f"q{i}" for i in range(20))
    prefix = " ".join(item.split()[:12])
    rows = [
        (1, f"Été: {item.upper()}! {'x ' * 379}"),
        (2, f"{item} {'x ' * 381}"),
        (3, prefix),
    ]
    result_df = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, [(7, item)])
    )
    at_threshold, below_threshold, too_short = collect_rows(result_df.orderBy("doc_id"))
    assert at_threshold["clean_text"] == f"Été: ! {'x ' * 379}"
    assert (at_threshold["contaminated"], at_threshold["longest_match"]) == (True, 20)
    assert (below_threshold["contaminated"], below_threshold["n_hit"]) == (False, 20)
    assert (too_short["n_hit"], too_short["clean_text"]) == (0, prefix)


def test_empty_benchmark_produces_no_hits(spark):
    result_df = find_contamination(
        documents(spark, enumerate(EDGE_CASE_TEXTS)), make_benchmark_df(spark, [])
    )
    assert all(
        row["clean_text"] == row["text"] and not row["n_hit"]
        for row in collect_rows(result_df)
    )


def test_each_license_template_matches_only_its_own_label(spark):
    rows = enumerate(
        f"{prose(text, 30)} {text} {prose(label, 30)}" for label, text in TEMPLATES
    )
    results = collect_rows(scan_licenses(documents(spark, rows)).orderBy("doc_id"))
    assert [row["labels"] for row in results] == [[label] for label, _ in TEMPLATES]
    assert {row["score"] for row in results} == {1.0}


def test_matches_chain_across_small_gaps_only(spark):
    mit_words = dict(TEMPLATES)["mit"].split()
    head = " ".join(mit_words[:40])
    tail = " ".join(mit_words[41:])
    rows = [
        (1, f"# {head}\n# Example Holdings Ltd\n# {tail}"),
        (2, f"{head} {prose(0, 100)} {tail}"),
        (3, f"{tail} {head}"),
    ]
    small_gap, large_gap, reordered = collect_rows(
        scan_licenses(documents(spark, rows)).orderBy("doc_id")
    )
    (notice,) = small_gap["notices"]
    assert (notice["start"], notice["end"], small_gap["labels"]) == (
        0,
        small_gap["n_words"],
        ["mit"],
    )
    assert 0.95 < small_gap["score"] < 1
    for row in large_gap, reordered:
        assert (
            row["labels"] == []
            and len(row["notices"]) == 2
            and 0.4 < row["score"] < 0.6
        )


def test_rows_are_scanned_independently(spark):
    rows = [
        (None, "cc by nc cc by nc"),
        (1, "under the"),
        (1, "mit license"),
        (2, None),
        (2, None),
    ]
    results = collect_rows(scan_licenses(documents(spark, rows).coalesce(1)))
    assert [len(row["phrases"]) for row in results] == [2, 0, 0, 0, 0]
    assert [row["score"] for row in results] == [1, 0, 0, 0, 0]
