from collections import Counter

import pytest

from obsmill.llm import queries
from obsmill.llm.queries import BYTE_TOKENIZER
from obsmill.llm.token_counts import TokenRollup
from obsmill.sources.folders import Folder
from tests.llm import plain
from tests.llm.corpus import documents
from tests.support.tables import collect_rows

INITIAL_ROWS = [
    (1, "one two three", "en", "web"),
    (2, "eins zwei", "de", "web"),
    (2, "eins zwei", "de", "web"),
    (3, None, None, "books"),
    (4, "moved later", "en", "books"),
    (None, "no id", "en", None),
]
REVISED_ROWS = [
    (1, "one two three four five", "en", "web"),
    (4, "moved later", "en", "web"),
]


@pytest.fixture
def rollup(spark, folder, byte_tokenizer):
    token_rollup = TokenRollup(folder, [byte_tokenizer])
    token_rollup.apply(0, documents(spark, INITIAL_ROWS))
    return token_rollup


def assert_totals(rollup, rows):
    doc_counts, token_counts = Counter(), Counter()
    for _, text, lang, source in set(rows):
        doc_counts[source, lang] += 1
        token_counts[source, lang] += len(plain.tokenize(BYTE_TOKENIZER, text))
    totals = collect_rows(rollup.totals())
    actual = {
        (row["source"], row["lang"]): (row["n_docs"], row["n_tokens"]) for row in totals
    }
    assert actual == {
        group: (doc_counts[group], token_counts[group]) for group in doc_counts
    }


def collect_delta_signs(rollup, batch_id):
    return sorted(
        ((row["doc_id"], row["sign"]) for row in collect_rows(rollup.deltas(batch_id))),
        key=str,
    )


def test_inserts_deletes_and_revisions_update_the_totals(spark, rollup):
    assert_totals(rollup, INITIAL_ROWS)
    deletes_df = spark.createDataFrame(
        [(2,), (2,), (4,), (99,), (None,)], "doc_id long"
    )
    rollup.apply(1, documents(spark, [*REVISED_ROWS, INITIAL_ROWS[3]]), deletes_df)
    assert_totals(rollup, [*REVISED_ROWS, INITIAL_ROWS[3]])
    assert collect_delta_signs(rollup, 1) == [
        (1, -1),
        (1, 1),
        (2, -1),
        (4, -1),
        (4, 1),
        (None, -1),
    ]
    rollup.apply(2, documents(spark, INITIAL_ROWS))
    assert_totals(rollup, INITIAL_ROWS)


def test_batch_commits_are_idempotent_and_ordered(spark, rollup):
    rollup.apply(0, documents(spark, REVISED_ROWS))
    assert_totals(rollup, INITIAL_ROWS)
    rollup.synchronize(5, documents(spark, INITIAL_ROWS))
    assert collect_delta_signs(rollup, 5) == []
    with pytest.raises(ValueError, match="already committed"):
        rollup.apply(3, documents(spark, REVISED_ROWS))


def test_failure_before_commit_leaves_totals_unchanged(spark, rollup, monkeypatch):
    def fail_publish(self, target):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish_as", fail_publish)
        rollup.synchronize(1, documents(spark, REVISED_ROWS))
    assert_totals(rollup, INITIAL_ROWS)
    rollup.synchronize(1, documents(spark, REVISED_ROWS))
    assert_totals(rollup, REVISED_ROWS)


def test_job_totals_are_correct_after_updates_deletes_and_replay(
    spark, odd, monkeypatch
):
    applied_batches = []
    original_apply = TokenRollup.apply

    def apply_and_record(self, batch_id, *changes):
        original_apply(self, batch_id, *changes)
        applied_batches.append(
            (batch_id, {sign for _, sign in collect_delta_signs(self, batch_id)})
        )

    monkeypatch.setattr(TokenRollup, "apply", apply_and_record)
    totals = collect_rows(queries.token_totals(spark, odd.path))
    assert applied_batches == [(0, {1}), (1, {-1, 1}), (2, {1}), (1, {-1, 1})]
    tokenizers = BYTE_TOKENIZER, queries.WORD_TOKENIZER
    counts = [
        len(plain.tokenize(name, row["text"]))
        for name in tokenizers
        for row in odd["documents"]
    ]
    assert sum(row["n_docs"] for row in totals) == len(counts)
    assert sum(row["n_tokens"] for row in totals) == sum(counts)


def test_old_and_new_tokenizer_versions_are_counted_separately(
    spark, folder, rollup, word_tokenizer
):
    new_rollup = TokenRollup(folder, [word_tokenizer])
    new_rollup.synchronize(1, documents(spark, INITIAL_ROWS[1:]))
    version_totals = collect_rows(
        new_rollup.totals().groupBy("tokenizer").sum("n_docs")
    )
    assert [row["sum(n_docs)"] for row in version_totals] == [4, 4]
