"""End-to-end tests that compare each job with a SQL or brute-force reference implementation."""

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import duckdb
import pytest

from obsmill.llm import queries
from obsmill.llm.__main__ import JOBS
from obsmill.llm.license_texts import PHRASES
from obsmill.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tests.llm import plain
from tests.llm.corpus import write_edge_case_tables
from tests.support.tables import assert_rows, collect_rows

SQL_FILES = sorted(Path(queries.__file__).with_name("sql").glob("*.sql"))


def get_texts_by_id(corpus):
    return {row["doc_id"]: row["text"] for row in corpus["documents"]}


@pytest.mark.parametrize("statement", SQL_FILES, ids=lambda file: file.stem)
def test_job_matches_reference_sql(spark, corpus, statement):
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "embeddings"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{corpus.path}/{table}.parquet'"
        )
    cursor = connection.execute(statement.read_text())
    column_names = [column[0] for column in cursor.description]
    expected = [dict(zip(column_names, row)) for row in cursor.fetchall()]
    assert expected
    assert_rows(getattr(queries, statement.stem)(spark, corpus.path), expected)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_rows(spark, tmp_path, job):
    write_edge_case_tables(tmp_path, empty=True)
    assert collect_rows(job(spark, str(tmp_path))) == []


def test_round_trip_matches_tokenizers_library(spark, corpus):
    def build_expected_row(doc_id, text):
        ids = plain.tokenize(WORD_TOKENIZER, text)
        decoded = plain.library(WORD_TOKENIZER).decode(ids, skip_special_tokens=False)
        return {
            "doc_id": doc_id,
            "n_tokens": len(ids),
            "ids_sha256": plain.sha256(" ".join(map(str, ids))),
            "decoded_sha256": plain.sha256(decoded),
        }

    expected = [build_expected_row(*row) for row in get_texts_by_id(corpus).items()]
    assert_rows(queries.bpe_round_trip(spark, corpus.path), expected)


def test_simhash_groups_match_all_pairs_comparison(spark, corpus):
    fingerprints = {
        doc_id: plain.compute_simhash(text)
        for doc_id, text in get_texts_by_id(corpus).items()
    }
    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprints[doc_id]:016x}",
            "component_id": root_id,
        }
        for doc_id, root_id in plain.find_connected_components(fingerprints).items()
    ]
    assert_rows(queries.simhash_groups(spark, corpus.path), expected)


def test_finds_all_license_phrase_occurrences(spark, corpus):
    texts = get_texts_by_id(corpus)
    rows = collect_rows(queries.license_labels(spark, corpus.path))
    assert len(rows) == len(texts) and any(row["n_base"] for row in rows)
    for row in rows:
        words = plain.words(texts[row["doc_id"]])
        matches = [
            (start, label)
            for label, phrase in PHRASES
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        ]
        starts = [start for start, _ in matches]
        labels = {label for _, label in matches}
        assert (row["n_words"], row["n_base"]) == (len(words), len(matches))
        assert row["first_word"] == min(starts, default=None)
        assert row["last_word"] == max(starts, default=None)
        assert row["base_labels"] == ",".join(sorted(labels))
        assert labels <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1


def test_token_files_contain_all_documents_in_id_order(spark, corpus):
    expected, start = [], 0
    for doc_id, text in sorted(get_texts_by_id(corpus).items()):
        ids = [*plain.tokenize(BYTE_TOKENIZER, text), 2]
        crc = zlib.crc32(b"".join(token.to_bytes(4, "little") for token in ids))
        expected.append(
            {"doc_id": doc_id, "start": start, "n_tokens": len(ids), "ids_crc32": crc}
        )
        start += len(ids)
    assert_rows(queries.packed_token_files(spark, corpus.path), expected)


def test_toxicity_is_predicted_on_held_out_documents(spark, corpus):
    rows = collect_rows(queries.toxicity_scores(spark, corpus.path))
    labels = {row["doc_id"]: row["toxic"] for row in corpus["labels"]}
    assert sorted(row["doc_id"] for row in rows) == sorted(get_texts_by_id(corpus))
    for row in rows:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
    confusion_matrix = Counter(
        (labels.get(row["doc_id"]), row["predicted"]) for row in rows if row["held_out"]
    )
    assert (
        confusion_matrix[1, 1]
        >= 0.8 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 0
    )
    assert (
        confusion_matrix[0, 0]
        >= 0.95 * (confusion_matrix[0, 0] + confusion_matrix[0, 1])
        > 0
    )


def test_removes_only_repeated_passages(spark, corpus):
    texts = get_texts_by_id(corpus)
    cross_doc_repeats = plain.find_repeated_word_positions(
        texts.items(), 50, other_documents_only=True
    )
    # A passage's first or last word may match only part of a word in its source.
    strict_repeats, loose_repeats = (
        plain.find_repeated_word_positions(texts.items(), size) for size in (50, 48)
    )
    rows = collect_rows(queries.repeated_passages(spark, corpus.path))
    assert len(rows) == len(texts)
    for row in rows:
        spans = [(span["start"], span["end"]) for span in row["removed_spans"]]
        original = (texts[row["doc_id"]] or "").encode()
        removed_offsets = {
            offset for start, end in spans for offset in range(start, end)
        }
        remaining = bytes(
            byte
            for offset, byte in enumerate(original)
            if offset not in removed_offsets
        )
        assert (row["text"] or "").encode() == remaining and row[
            "n_removed_bytes"
        ] == len(removed_offsets)
        assert (
            bool(strict_repeats[row["doc_id"]])
            <= bool(spans)
            <= bool(loose_repeats[row["doc_id"]])
        )
        n_removed_words = sum(len(original[start:end].split()) for start, end in spans)
        assert n_removed_words <= sum(
            start in removed_offsets for start, _ in loose_repeats[row["doc_id"]]
        ) + 2 * len(spans)
        assert all(
            start in removed_offsets for start, _ in cross_doc_repeats[row["doc_id"]]
        )


def test_token_totals_match_direct_counts(
    spark, corpus, byte_tokenizer, word_tokenizer
):
    totals = defaultdict(Counter)
    for name, tokenizer in (BYTE_TOKENIZER, byte_tokenizer), (
        WORD_TOKENIZER,
        word_tokenizer,
    ):
        for row in corpus["documents"]:
            totals[row["source"], row["lang"], tokenizer.version].update(
                n_docs=1,
                n_bytes=len((row["text"] or "").encode()),
                n_tokens=len(plain.tokenize(name, row["text"])),
            )
    expected = [
        dict(zip(("source", "lang", "tokenizer"), key), **totals[key]) for key in totals
    ]
    assert_rows(queries.token_totals(spark, corpus.path), expected)
