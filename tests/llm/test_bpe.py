import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from obsmill.llm import bpe, words
from obsmill.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, decode_and_digest
from obsmill.llm.tokenizer import Tokenizer
from obsmill.session import defaults
from tests.llm import plain
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support.tables import assert_rows, collect_rows

TEXT_FRAGMENTS = [
    *"aZé1'.,!<_ \n\t\r\x0b\x1c\x85\xa0\u0301\u2003\u3000日",
    "'s",
    "<|endoftext|>",
]
SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join), max_size=4
    )
)
def test_per_word_encoding_matches_full_text_encoding(
    byte_tokenizer, word_tokenizer, texts
):
    for name, tokenizer in (BYTE_TOKENIZER, byte_tokenizer), (
        WORD_TOKENIZER,
        word_tokenizer,
    ):
        encoded = tokenizer.encode(pa.array(texts, pa.string())).to_pylist()
        assert encoded == [plain.tokenize(name, text) for text in texts]


def test_byte_level_round_trip_restores_every_row(spark, byte_tokenizer):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (4, "one"),
        (4, "same id, other text"),
    ]
    encoded_df = bpe.encode(documents(spark, rows), byte_tokenizer)
    expected = [
        {
            "doc_id": doc_id,
            "ids": plain.tokenize(BYTE_TOKENIZER, text),
            "text": text or "",
        }
        for doc_id, text in rows
    ]
    assert_rows(bpe.decode(encoded_df, byte_tokenizer), expected)


def test_documents_can_span_multiple_arrow_batches_and_blocks(
    spark, byte_tokenizer, monkeypatch
):
    monkeypatch.setattr(bpe, "WORDS_PER_BLOCK", 100)
    rows = [(i, prose(i, i)) for i in range(30)]
    with defaults(spark, SMALL_BATCH_CONF):
        encoded_df = bpe.encode(documents(spark, rows).coalesce(2), byte_tokenizer)
        decoded = collect_rows(bpe.decode(encoded_df, byte_tokenizer))
    assert sorted((row["doc_id"], row["text"]) for row in decoded) == rows


def test_each_distinct_word_is_encoded_once(spark, tmp_path):
    log_path = tmp_path / "encoded"

    class RecordingTokenizer(Tokenizer):
        def encode_words(self, words):
            with open(log_path, "a") as file:
                file.write(f"{len(words)}\n")
            return super().encode_words(words)

    tokenizer = RecordingTokenizer(WORD_TOKENIZER)
    log_path.write_text("")
    docs = documents(spark, [(i, " red green red blue") for i in range(40)])
    assert bpe.encode(docs.repartition(5), tokenizer).count() == 40
    assert sum(map(int, log_path.read_text().split())) == 3


def test_words_are_materialized_as_arrays_not_exploded_rows(
    spark, word_tokenizer, monkeypatch
):
    materialized = []

    def spy_on(func):
        return (
            lambda *args, **kwargs: materialized.append(func(*args, **kwargs))
            or materialized[-1]
        )

    for name in "materialize", "materialize_bucketed":
        monkeypatch.setattr(bpe, name, spy_on(getattr(bpe, name)))
    text = "_ " + " ".join(f"word{i}_" for i in range(5000))
    encoded_df = bpe.encode(documents(spark, [(1, text)]), word_tokenizer)
    assert_rows(
        encoded_df, [{"doc_id": 1, "ids": plain.tokenize(WORD_TOKENIZER, text)}]
    )
    assert max(df.count() for df in materialized) < 500


def test_supports_sparse_vocabulary_with_ids_above_16_bits(spark, tmp_path):
    model = {
        "type": "BPE",
        "vocab": {"a": 0, "b": 65_535, "ab": 70_000},
        "merges": [["a", "b"]],
    }
    config = {"model": model, "pre_tokenizer": {"type": "Whitespace"}}
    (tmp_path / "wide.json").write_text(json.dumps(config | {"decoder": None}))
    tokenizer = Tokenizer(str(tmp_path / "wide.json"))
    encoded_df = bpe.encode(documents(spark, [(1, "ab b a")]), tokenizer)
    decoded_df = bpe.decode(
        encoded_df.selectExpr("doc_id", "ids || array(7, -1) AS ids"), tokenizer
    )
    assert_rows(
        decoded_df, [{"doc_id": 1, "ids": [70_000, 65_535, 0], "text": "ab b a"}]
    )


def test_decoding_skips_null_and_unknown_ids(spark, byte_tokenizer):
    hello_ids = plain.tokenize(BYTE_TOKENIZER, "hello")
    multibyte_ids = plain.tokenize(BYTE_TOKENIZER, "日")
    rows = [
        (1, None),
        (2, []),
        (3, [None, *hello_ids, 999_999]),
        (4, multibyte_ids[:1]),
    ]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "doc_id int, ids array<int>"), byte_tokenizer
    )
    assert [row["text"] for row in collect_rows(decoded_df.orderBy("doc_id"))] == [
        "",
        "",
        "hello",
        "�",
    ]


def test_decode_and_digest_uses_one_arrow_operator_and_no_explode(
    spark, word_tokenizer, capsys
):
    ids = plain.tokenize(WORD_TOKENIZER, prose(1, 200))
    rows = [(1, [*ids, None, 999_999]), (2, None)]
    encoded_df = spark.createDataFrame(rows, "doc_id int, ids array<int>")
    result_df = decode_and_digest(encoded_df, word_tokenizer)
    result_df.explain()
    plan = capsys.readouterr().out
    assert "Generate" not in plan and plan.count("Arrow") == 1
    expected = [
        {
            "doc_id": doc_id,
            "ids": valid_ids,
            "n_tokens": len(valid_ids),
            "ids_sha256": plain.sha256(" ".join(map(str, valid_ids))),
            "decoded_sha256": plain.sha256(
                plain.library(WORD_TOKENIZER).decode(valid_ids, False)
            ),
        }
        for doc_id, valid_ids in ((1, ids), (2, []))
    ]
    assert_rows(result_df, expected)


def test_rejects_tokenizer_that_merges_across_words(tmp_path):
    model = {"type": "BPE", "vocab": {"a": 0, " ": 1, "a ": 2}, "merges": [["a", " "]]}
    (tmp_path / "joining.json").write_text(json.dumps({"model": model}))
    with pytest.raises(ValueError, match="merges across words"):
        Tokenizer(str(tmp_path / "joining.json"))


def test_word_cache_evicts_newer_half_when_full(monkeypatch):
    monkeypatch.setattr(words, "CACHED_WORDS", 3)
    cache_misses = []

    def record_misses(uncached_words):
        cache_misses.extend(uncached_words.to_pylist())
        return uncached_words

    cache = words.WordCache(record_misses)
    for batch in ([b"a", b"b", b"a"], [b"b", b"c", b"d"], [b"a", b"d"]):
        assert cache(pa.array(batch)).to_pylist() == batch
    assert cache_misses == [b"a", b"b", b"c", b"d", b"d"]
