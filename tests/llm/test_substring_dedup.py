import random
import re
from itertools import pairwise

from obsmill.llm.substring_dedup import (
    CUT_RADIUS,
    chunk_bounds,
    drop_repeated_passages,
    gear_hashes,
)
from tests.llm import plain
from tests.llm.corpus import documents, prose
from tests.support.tables import collect_rows


def split_into_chunks(text):
    return [text[start:end] for start, end in pairwise(chunk_bounds(text))]


def get_deduplicated_texts(spark, rows):
    deduplicated_rows = collect_rows(drop_repeated_passages(documents(spark, rows)))
    return sorted(((row["doc_id"], row["text"]) for row in deduplicated_rows), key=str)


def assert_equals_brute_force(spark, rows):
    expected = plain.find_repeated_word_positions(rows, 50)
    texts = dict(rows)
    assert expected
    for row in collect_rows(drop_repeated_passages(documents(spark, rows))):
        text, word_pattern = texts[row["doc_id"]].encode(), re.compile(rb"\S+")
        spans = ((span["start"], span["end"]) for span in row["removed_spans"])
        actual = {
            match.span()
            for span in spans
            for match in word_pattern.finditer(text, *span)
        }
        assert actual == expected[row["doc_id"]]


def test_gear_hashes_match_sequential_rolling_hash():
    text = prose(0, 50).encode()
    rolling_hash = 0
    expected = []
    for byte in text:
        rolling_hash = (
            (rolling_hash << 1) + int(gear_hashes(bytes([byte]))[0])
        ) % 2**16
        expected.append(rolling_hash)
    assert gear_hashes(text).tolist() == expected


def test_chunks_cover_texts_of_every_length():
    text = prose(1, 40).encode()
    for size in range(len(text)):
        chunks = split_into_chunks(text[:size])
        assert b"".join(chunks) == text[:size]
        assert all(len(chunk) > CUT_RADIUS for chunk in chunks[1:-1])


def test_insertion_changes_only_nearby_chunks():
    text = prose(2, 2000).encode()
    before = split_into_chunks(text)
    after = split_into_chunks(text[:3000] + b"inserted" + text[3000:])
    assert len(before) > 200 and len(set(before) - set(after)) <= 3


def test_fifty_word_threshold_applies_at_any_offset(spark):
    rows, expected = [], []
    for i in range(300):
        passage = prose(f"passage {i}", 49 + i % 2)
        prefix = f"{prose(i, i)} 1"
        suffix = f"2 {prose(-i - 1, 30)}"
        first_row = (i, f"{prose(f'first {i}', 9)} 3 {passage} 4")
        rows += [first_row, (1000 + i, f"{prefix} {passage} {suffix}")]
        expected += [
            first_row,
            (1000 + i, f"{prefix} {'' if i % 2 else passage} {suffix}"),
        ]
    assert get_deduplicated_texts(spark, rows) == sorted(expected, key=str)


def test_keeps_only_first_occurrence_across_documents(spark):
    passage = "Ünï " + prose("shared", 80)
    rows = [(doc_id, passage) for doc_id in range(500)] + [
        (600, f"{passage}\n{passage}")
    ]
    expected = [(0, passage), *((doc_id, "") for doc_id in range(1, 500)), (600, "\n")]
    assert get_deduplicated_texts(spark, rows) == sorted(expected, key=str)


def test_removes_all_duplicates_of_frequent_passage(spark):
    passage = prose("frequent", 60)
    later_ids = [*range(1, 3072), 7, 7]
    rows = [(0, passage), *((doc_id, f"{doc_id} {passage}") for doc_id in later_ids)]
    expected = [(0, passage), *((doc_id, f"{doc_id} ") for doc_id in later_ids)]
    assert get_deduplicated_texts(spark, rows) == sorted(expected, key=str)


def test_detects_duplicate_passage_despite_earlier_partial_matches(spark):
    rows, expected = [], []
    for i in range(40):
        words = prose(f"quoted {i}", 60).split()
        passage = " ".join(words)
        earlier_texts = [" ".join(words[:45]), " ".join(words[15:]), f"1 {passage} 2"]
        unchanged_rows = list(enumerate(earlier_texts, 10 * i))
        rows += [*unchanged_rows, (10 * i + 3, f"{prose(i, 9)} 3 {passage} 4")]
        expected += [*unchanged_rows, (10 * i + 3, f"{prose(i, 9)} 3  4")]
    assert get_deduplicated_texts(spark, rows) == sorted(expected, key=str)


def test_detects_duplicate_passage_containing_earlier_boilerplate(spark):
    texts = []
    for i in range(40):
        boilerplate = prose(f"boilerplate {i}", 48)
        texts += [f"1 {boilerplate} 2", f"3 {boilerplate} 4"]
        texts += [
            f"{prose(f'{i} {n}', 9)} {n} a b {boilerplate} c d {n}" for n in (5, 6, 7)
        ]
    assert_equals_brute_force(spark, list(enumerate(texts)))


def test_large_near_duplicate_group_matches_brute_force(spark):
    rng, texts = random.Random(0), []
    for _ in range(400):
        words = prose("near", 200).split()
        for position in rng.sample(range(200), 6):
            words[position] = rng.choice("xy")
        texts.append(" ".join(words))
    assert_equals_brute_force(spark, list(enumerate(texts)))


def test_passages_without_complete_chunk_match_brute_force(spark):
    rng = random.Random(0)
    texts = ["ha " * 200, "1 " + "ha " * 50, "to and fro " * 40]
    for i in range(40):
        letters = " ".join(rng.choices("abcdefgh", k=49 + i % 3))
        texts += [f"{prose(f'{i} {n}', 20)} {n} {letters} {n}" for n in (1, 2)]
    assert_equals_brute_force(spark, list(enumerate(texts)))


def test_detects_duplicate_passage_of_long_words_despite_partial_match(spark):
    rng, texts = random.Random(0), []
    for i in range(30):
        words = ["".join(rng.choices("абвгдежзиклмн", k=4 + i)) for _ in range(55)]
        passage = " ".join(words)
        texts += [" ".join(words[:45]), f"1 {passage} 2", f"3 {passage} 4"]
    assert_equals_brute_force(spark, list(enumerate(texts)))


def test_removes_duplicate_passage_within_document(spark):
    passage = prose("twice", 70)
    assert get_deduplicated_texts(spark, [(1, f"{passage} 1 {passage}")]) == [
        (1, f"{passage} 1 ")
    ]


def test_duplicate_rows_and_rows_with_null_ids_are_unchanged(spark):
    text = prose("row", 90)
    other_text = prose("other", 90)
    rows = [(1, text), (1, text), (1, other_text), (None, text), (2, None), (3, "")]
    assert get_deduplicated_texts(spark, rows) == sorted(rows, key=str)
