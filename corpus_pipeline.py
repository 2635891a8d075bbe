"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` holds the tables `documents`, `labels` and
`benchmark`. All but the last return `DOCUMENT_COLUMNS` and ignore any other columns. Nulls in any
column pass through, null text is treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from obsmill.cli import main
from obsmill.llm import bpe, queries
from obsmill.llm.decontamination import find_contamination
from obsmill.llm.line_dedup import drop_repeated_lines
from obsmill.llm.simhash import drop_near_duplicates
from obsmill.llm.tokenizer import Tokenizer
from obsmill.sources.folders import materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop toxic rows, including duplicates."""
    scored = queries.train_toxicity_model(spark, sf_dir).transform(docs)
    return scored.filter("predicted = 0").select(*DOCUMENT_COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines. Every row is kept, even if all its lines are removed."""
    return _replace_text(drop_repeated_lines(docs), "kept_text")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate identical rows and keep the smallest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and strip any remaining benchmark overlap from the rest."""
    flagged = find_contamination(
        docs, queries.read_corpus_table(spark, sf_dir, "benchmark")
    )
    return _replace_text(flagged.filter("NOT contaminated"), "clean_text")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids, with digests of the ids and of the decoded text."""
    tokenizer = Tokenizer(queries.WORD_TOKENIZER)
    # Materialize the ids before decoding so that a task needs one Python worker instead of two.
    encoded = materialize(bpe.encode(docs, tokenizer), "token_ids")
    return queries.decode_and_digest(encoded, tokenizer)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_text),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result to the shared folder as Parquet."""
    docs = queries.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def _replace_text(docs: DataFrame, new_text_col: str) -> DataFrame:
    is_changed = F.col(new_text_col) != F.col("text")
    n_chars = F.when(is_changed, F.length(new_text_col)).otherwise(F.col("n_chars"))
    updated = docs.withColumns({"text": F.col(new_text_col), "n_chars": n_chars})
    return updated.select(*DOCUMENT_COLUMNS)


if __name__ == "__main__":
    main(jobs={"run": run})
