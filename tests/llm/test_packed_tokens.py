from pathlib import Path

import numpy as np
import pytest
from pyspark import TaskContext

from obsmill.llm.packed_tokens import PackedCorpus, pack_bits, unpack_bits
from obsmill.llm.queries import BYTE_TOKENIZER
from obsmill.llm.tokenizer import Tokenizer
from obsmill.sources.folders import Folder
from tests.llm import plain
from tests.llm.corpus import documents, prose
from tests.support.tables import collect_rows

ROWS = [(i, prose(i, 40)) for i in range(40)]


def build_token_stream(rows, eos_id):
    return [
        token
        for _, text in rows
        for token in (*plain.tokenize(BYTE_TOKENIZER, text), eos_id)
    ]


@pytest.mark.parametrize("bits", [1, 3, 8, 15, 16, 17, 31, 32])
def test_ids_pack_to_exact_bit_width_and_unpack_from_any_offset(bits):
    ids = np.append(
        np.random.default_rng(bits).integers(0, 2**bits, 100), [0, 2**bits - 1]
    )
    packed = pack_bits(ids, bits)
    assert len(packed) == -(-len(ids) * bits // 8)
    for start in (0, 1, 37, 101, 102):
        assert (
            unpack_bits(packed, bits, len(ids) - start, start * bits) == ids[start:]
        ).all()


def test_reads_arbitrary_token_ranges(spark, tmp_path, byte_tokenizer):
    folder = Folder(spark, str(tmp_path / "with space"))
    eos_id = 70_000
    corpus = PackedCorpus(folder).write(
        documents(spark, ROWS[::-1]), byte_tokenizer, eos_id
    )
    stream = build_token_stream(ROWS, eos_id)
    assert {row["bits"] for row in collect_rows(corpus.blocks())} == {17}
    for start, count in (
        (0, len(stream)),
        (5, 1),
        (333, 1500),
        (len(stream) - 3, 10),
        (7, 0),
    ):
        assert corpus.tokens(start, count).tolist() == stream[start : start + count]
    files = list(Path(folder.uri, "tokens").iterdir())
    assert sum(file.stat().st_size for file in files) <= 17 * len(stream) / 8 + len(
        files
    )
    with pytest.raises(FileExistsError):
        corpus.write(documents(spark, ROWS), byte_tokenizer, eos_id)


def test_write_sorts_null_ids_first_and_preserves_duplicates(
    spark, folder, byte_tokenizer
):
    rows = [(None, "no id"), (-1, None), (3, "twice"), (3, "twice"), (4, "")]
    corpus = PackedCorpus(folder).write(documents(spark, rows[::-1]), byte_tokenizer, 2)
    stored_rows = collect_rows(corpus.documents().orderBy("start"))
    assert [row["doc_id"] for row in stored_rows] == [doc_id for doc_id, _ in rows]
    assert [token for row in stored_rows for token in row["ids"]] == build_token_stream(
        rows, 2
    )


def test_task_failure_during_write_does_not_corrupt_corpus(spark, folder):
    class FlakyTokenizer(Tokenizer):
        def encode(self, texts):
            task = TaskContext.get()
            if task and task.attemptNumber() == 0 and texts[0].as_py() == b"last":
                raise OSError("lost on purpose")
            return super().encode(texts)

    # The first text fills a slice, so its block is written before the task fails.
    rows = [(1, "word " * 900_000), (2, "last")]
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 1)
    try:
        corpus = PackedCorpus(folder).write(
            documents(spark, rows), FlakyTokenizer(BYTE_TOKENIZER), 2
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    assert len(list(Path(folder.uri, "tokens").iterdir())) == 2
    stored_rows = collect_rows(
        corpus.documents().select("start", "n_tokens").orderBy("start")
    )
    assert [tuple(row.values()) for row in stored_rows] == [(0, 900_002), (900_002, 2)]


def test_truncated_file_raises_eof_error(spark, folder, byte_tokenizer):
    corpus = PackedCorpus(folder).write(documents(spark, ROWS[:1]), byte_tokenizer, 2)
    (file,) = Path(folder.uri, "tokens").iterdir()
    file.write_bytes(file.read_bytes()[:-4])
    with pytest.raises(EOFError):
        corpus.tokens(0, 1000)
