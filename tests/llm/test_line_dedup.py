import numpy as np
import pytest

from obsmill.llm import line_dedup
from obsmill.llm.line_dedup import drop_repeated_lines
from obsmill.llm.perfect_hash import PerfectHash
from tests.llm import plain
from tests.llm.corpus import BOILERPLATE, EDGE_CASE_TEXTS, documents, prose
from tests.support.tables import assert_rows


@pytest.mark.parametrize("count", [0, 1, 2, 63, 20_000])
def test_hash_is_minimal_and_perfect(count):
    keys = np.random.default_rng(count).integers(0, 2**64, (count, 2), np.uint64)
    keys[: count // 2, 0] = 7
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys).tolist()) == list(range(count))
    assert 64 * len(perfect_hash.words) <= 3.6 * count + 512


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 2), np.uint64))


@pytest.mark.parametrize("max_broadcast_lines", [line_dedup.MAX_BROADCAST_LINES, 0])
def test_deduplicates_lines_with_and_without_broadcast(
    spark, monkeypatch, max_broadcast_lines
):
    monkeypatch.setattr(line_dedup, "PROBES_PER_TASK", 10)
    min_length_line, short_line = "é" * 40, "é" * 39
    infrequent_line = "This line stands in four documents and no more."
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        *(
            (i, f"{min_length_line}\n{prose(i, 20)}\n{short_line}\n\n{min_length_line}")
            for i in range(5)
        ),
        *(
            (i, f"{infrequent_line}\n{infrequent_line}\n{'É' * 40}")
            for i in (10, 11, 12, 13, 13, None)
        ),
        *((i, f"\t{BOILERPLATE.upper()} \r") for i in range(20, 70)),
        (70, f"{BOILERPLATE}\n{BOILERPLATE}\n"),
        (20, f"same id, other text\n{BOILERPLATE}"),
        (None, BOILERPLATE),
    ]
    expected = [
        {
            "doc_id": doc_id,
            "n_lines": (text or "").count("\n") + 1,
            "n_dropped": (text or "").count("\n") + 1 - len(kept_lines),
            "kept_text": text and "\n".join(kept_lines),
            "text_hash": "extra",
        }
        for (doc_id, text), kept_lines in zip(rows, plain.deduplicate_lines(rows))
    ]
    deduped_df = drop_repeated_lines(
        documents(spark, rows), max_broadcast_lines=max_broadcast_lines
    )
    assert sum(row["n_dropped"] for row in expected) == 60
    assert_rows(deduped_df.select(*expected[0]), expected)


def test_small_index_avoids_shuffling_documents(spark, capsys):
    drop_repeated_lines(
        documents(spark, [(i, BOILERPLATE) for i in range(9)])
    ).explain()
    assert "Exchange" not in capsys.readouterr().out
