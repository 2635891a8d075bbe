"""Jobs that run the corpus operators on the tables in a data directory with production settings.

When an operator outputs text or token ids, the job reports their digests so that runs can be
compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsmill.llm import bpe
from obsmill.llm.decontamination import find_contamination
from obsmill.llm.licenses import scan_licenses
from obsmill.llm.line_dedup import drop_repeated_lines
from obsmill.llm.packed_tokens import PackedCorpus
from obsmill.llm.simhash import find_near_duplicate_groups
from obsmill.llm.substring_dedup import drop_repeated_passages
from obsmill.llm.token_counts import TokenRollup
from obsmill.llm.tokenizer import Tokenizer
from obsmill.llm.top_k import BlockMaxIndex, quantize
from obsmill.llm.toxicity import ToxicityModel, fit_toxicity
from obsmill.sources.folders import Folder, create_scratch_folder
from obsmill.sources.tables import repartition_if_needed

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
FOLDS = 5
QUERY_EVERY = 50
NEIGHBOURS = 5
CHANGE_EVERY = 10
DRAFT_CHARS = 100


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and token id and text digests."""
    tokenizer = Tokenizer(WORD_TOKENIZER)
    encoded_df = bpe.encode(read_documents(spark, data_dir), tokenizer)
    return decode_and_digest(encoded_df, tokenizer).drop("ids")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's contaminated words and matching benchmark items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document by phrase or template matching."""
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"),
        F.array_max("phrases.start").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("phrases.label")), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of dropped boilerplate lines and a digest of the cleaned text."""
    text_digest = F.sha2(F.coalesce("kept_text", F.lit("")), 256).alias("kept_sha256")
    deduped_df = drop_repeated_lines(read_documents(spark, data_dir))
    return deduped_df.select("doc_id", "n_lines", "n_dropped", text_digest)


def packed_token_files(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the corpus as bit-packed token files, then read back and summarize each document."""
    corpus = PackedCorpus(_folder(spark, output, "packed_tokens"))
    corpus.write(
        read_documents(spark, data_dir), Tokenizer(BYTE_TOKENIZER), END_OF_DOCUMENT
    )
    stored_df = corpus.documents(as_bytes=True)
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    scored_df = train_toxicity_model(spark, data_dir).transform(
        read_documents(spark, data_dir)
    )
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long passages, keeping only their first occurrence in the corpus."""
    return drop_repeated_passages(read_documents(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours by inner product for every 50th embedding, excluding itself."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"))
    queries = vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    return BlockMaxIndex(vectors).search(queries, NEIGHBOURS)


def token_totals(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Aggregate document, byte and token counts by source, language and tokenizer.

    Without `output`, the table is loaded as a simulated change feed of inserts, updates and
    deletes. With `output`, only changes since the last run are committed.
    """
    tokenizers = [Tokenizer(BYTE_TOKENIZER), Tokenizer(WORD_TOKENIZER)]
    rollup = TokenRollup(_folder(spark, output, "token_rollup"), tokenizers)
    docs = read_documents(spark, data_dir)
    if output:
        rollup.synchronize(rollup.next_batch(), docs)
    else:
        for batch_id, upserts, deletes in _build_change_feed(docs):
            rollup.apply(batch_id, upserts, deletes)
    return rollup.totals()


def decode_and_digest(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each document's token `ids` with SHA-256 digests of the ids and the decoded text."""
    digest = bpe.ids_digest(encoded_df, tokenizer).alias("ids_sha256")
    return bpe.decode(encoded_df, tokenizer, digest).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        F.sha2("text", 256).alias("decoded_sha256"),
        "ids",
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity classifier on the labelled documents, excluding the 20% holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    return fit_toxicity(read_corpus_table(spark, data_dir, "documents"), labels)


def _build_change_feed(
    docs: DataFrame,
) -> list[tuple[int, DataFrame, DataFrame | None]]:
    """Build (batch id, upserts, deletes) tuples that reproduce `docs` when applied in order.

    Some documents are inserted truncated and then updated; others are deleted and reinserted. The
    batch containing the deletes is then replayed, which must be a no-op.
    """
    bucket = F.pmod(F.xxhash64("doc_id"), F.lit(CHANGE_EVERY))
    initial_text = F.when(bucket == 0, F.substring("text", 1, DRAFT_CHARS)).otherwise(
        F.col("text")
    )
    updated_df = docs.filter(bucket == 0)
    deleted_df = docs.filter(bucket == 1)
    change_batch = 1, updated_df, deleted_df
    return [
        (0, docs.withColumn("text", initial_text), None),
        change_batch,
        (2, deleted_df, None),
        change_batch,
    ]


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0


def _folder(spark: SparkSession, output: str | None, purpose: str) -> Folder:
    return Folder(spark, output) if output else create_scratch_folder(spark, purpose)
