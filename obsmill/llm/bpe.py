"""BPE encoding via a lookup table of distinct words, and decoding via a table of token pieces.

Joining every word occurrence with the table would shuffle several times the corpus size and skew
the join on frequent words. Instead, documents are grouped into dictionary-encoded blocks, each
storing its distinct words and a dictionary index for every position. Only those words are shuffled
to the table, once per block, and only their token ids are shuffled back. The positions are never
shuffled.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsmill.llm.batches import (
    SHUFFLE_CLEANUP_CONF,
    to_list_array,
    sizes_to_bounds,
    doc_id,
    list_bounds,
    merge_lists,
    release_memory,
    run_bounds,
    broadcast_with_code,
    slice_by_size,
    text_bytes,
    use_small_batches,
)
from obsmill.llm.tokenizer import Tokenizer, split_words
from obsmill.llm.words import WordCache, unflatten_texts, flatten_texts
from obsmill.session import defaults, register_module_by_value, get_shuffle_partitions
from obsmill.sources.folders import materialize, materialize_bucketed

register_module_by_value(__name__)

SHARDS_PER_PARTITION = 4
MIN_SHARDS = 256
WORDS_PER_BLOCK = 6_000_000
WORDS_PER_SLICE = 1 << 18

# A space after a visible character starts a new word, so this separator never occurs in a word.
_WORD_SEPARATOR = b"_ "
_BLOCK_SCHEMA = (
    "block long, doc_ids array<long>, word_counts array<int>, positions binary, "
    "word_shards binary, shards array<struct<shard: int, words: binary>>"
)
# Each block is a multi-megabyte row, so Parquet must check its buffer size after every row.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def encode(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return one row per document with its `doc_id` and the token `ids` of its full text.

    Each distinct word in the corpus is tokenized once, unless its shard exceeds the `WordCache`
    capacity. Null or empty text produces no tokens. Rows with a null `doc_id` and duplicate rows
    are preserved; other columns are ignored.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    num_shards = max(SHARDS_PER_PARTITION * get_shuffle_partitions(spark), MIN_SHARDS)
    id_type = np.min_scalar_type(tokenizer.largest_id + 1).newbyteorder("<")
    texts = docs.select(doc_id(), text_bytes().alias("text"))
    blocks = texts.mapInArrow(partial(_build_block_rows, num_shards), _BLOCK_SCHEMA)
    with defaults(spark, SHUFFLE_CLEANUP_CONF):
        blocks = materialize_bucketed(
            blocks, "word_blocks", "block", **_LARGE_ROW_WRITE_OPTIONS
        )
        word_tokens = materialize(
            _encode_block_words(blocks, tokenizer, id_type), "word_ids"
        )
    packed_by_shard = F.sort_array(F.collect_list(F.struct("shard", "packed")))[
        "packed"
    ]
    word_tokens = word_tokens.groupBy("block").agg(packed_by_shard.alias("word_ids"))
    joined = blocks.drop("shards").join(word_tokens.hint("merge"), "block", "left")
    return joined.mapInArrow(
        partial(_assemble_document_tokens, id_type), "doc_id long, ids array<int>"
    )


def decode(encoded: DataFrame, tokenizer: Tokenizer, *extra_cols: Column) -> DataFrame:
    """Return `doc_id`, the `ids` that were decoded, their `text` and `extra_cols` for each row.

    Special tokens are included in the text. Null and unknown ids are skipped, and an empty list
    decodes to an empty string. The broadcast table is bounded by the vocabulary size, and no
    shuffle is needed. `extra_cols` are evaluated against the input; any Arrow UDFs among them share
    the decoder's Python worker.
    """
    use_small_batches(encoded.sparkSession)
    piece_table = broadcast_with_code(
        encoded.sparkSession, _PieceTable(*tokenizer.pieces())
    )

    def decode_batch(ids):
        known_ids = piece_table.value.known(ids)
        # Only send the ids back to the JVM if some were skipped.
        all_known = len(known_ids.flatten()) == len(ids.flatten())
        fields = (
            pa.nulls(len(ids), known_ids.type) if all_known else known_ids
        ), piece_table.value.join(known_ids)
        return pa.StructArray.from_arrays(fields, ["known", "text"])

    # Mark the UDF nondeterministic so a filter on the text doesn't evaluate it twice.
    decode_udf = F.arrow_udf(
        decode_batch, "known array<int>, text binary"
    ).asNondeterministic()
    decoded = encoded.select(
        doc_id(), _ids().alias("ids"), decode_udf(_ids()).alias("text"), *extra_cols
    )
    text = F.make_valid_utf8(F.col("text")["text"].cast("string"))
    return decoded.withColumns(
        {"ids": F.coalesce(F.col("text")["known"], "ids"), "text": text}
    )


def ids_digest(encoded: DataFrame, tokenizer: Tokenizer) -> Column:
    """Return the hex SHA-256 of the `ids` that `decode` keeps, as space-separated decimals."""
    ids = tokenizer.pieces()[0]["id"]
    table = pa.table({"id": ids, "piece": ids.cast(pa.string())})
    decimal_table = broadcast_with_code(encoded.sparkSession, _PieceTable(table, b" "))

    def digest_batch(ids):
        id_strings = decimal_table.value.join(decimal_table.value.known(ids))
        return pa.array(
            [
                hashlib.sha256(id_string.as_buffer()).hexdigest()
                for id_string in id_strings
            ]
        )

    return F.arrow_udf(digest_batch, "string")(_ids())


def _ids() -> Column:
    return F.coalesce(F.col("ids").cast("array<int>"), F.array())


class _PieceTable:
    """Token pieces indexed by id, so a whole batch can be looked up at once."""

    def __init__(self, table: pa.Table, separator: bytes):
        all_ids = pa.array(np.arange(pc.max(table["id"]).as_py() + 1, dtype=np.int32))
        pieces = table["piece"].combine_chunks().cast(pa.binary())
        prefixed_pieces = pc.binary_replace_slice(pieces, 0, 0, separator)
        self._by_id = prefixed_pieces.take(pc.index_in(all_ids, table["id"]))
        self._lead = len(separator)

    def known(self, ids: pa.ListArray) -> pa.ListArray:
        """Drop null and out-of-vocabulary ids from each list."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        table_size = len(self._by_id)
        is_known = (flat_ids >= 0) & (flat_ids < table_size)
        if self._by_id.null_count:
            is_known &= self._by_id.is_valid().to_numpy(zero_copy_only=False)[
                flat_ids % table_size
            ]
        return (
            ids
            if is_known.all()
            else to_list_array(
                sizes_to_bounds(is_known)[list_bounds(ids)], flat_ids[is_known]
            )
        )

    def join(self, known_ids: pa.ListArray) -> pa.Array:
        """Look up the pieces for each list of ids and join them with the separator."""
        data, bounds = flatten_texts(self._by_id.take(known_ids.flatten()))
        texts = unflatten_texts(data, bounds[list_bounds(known_ids)]).cast(pa.binary())
        return pc.binary_replace_slice(texts, 0, self._lead, b"")


def _encode_block_words(
    blocks: DataFrame, tokenizer: Tokenizer, id_type: np.dtype
) -> DataFrame:
    """Return one row per block and shard with the `packed` token ids of its words, in order."""
    spark = blocks.sparkSession
    lookup_fn = partial(_look_up_words, broadcast_with_code(spark, tokenizer), id_type)
    return (
        blocks.select("block", F.inline("shards"))
        .repartition(get_shuffle_partitions(spark), "shard")
        .sortWithinPartitions("shard")
        .mapInArrow(lookup_fn, "block long, shard int, packed binary")
    )


def _look_up_words(
    tokenizer: Broadcast, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Look up token ids for the words of all blocks, caching distinct words one shard at a time."""
    current_shard = cache = None
    for batch in filter(len, batches):
        shards = batch["shard"].to_numpy()
        for start, end in pairwise(run_bounds(shards).tolist()):
            if shards[start] != current_shard:
                current_shard = shards[start]
                cache = WordCache(tokenizer.value.encode_words)
            rows = batch[start:end]
            words = pc.split_pattern(rows["words"], _WORD_SEPARATOR)
            packed = _pack_words(cache(words.flatten()), list_bounds(words), id_type)
            yield rows.drop_columns("words").append_column("packed", packed)


def _build_block_rows(
    shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per block of documents.

    `positions` encodes each word occurrence as its frequency rank, which compresses best. Distinct
    words are sorted by shard and then by rank, and `word_shards` maps each rank to its shard.
    """
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, batch in enumerate(
        _dictionary_encode_blocks(batches), first_block_id
    ):
        encoded = batch["words"].flatten()
        codes = encoded.indices.to_numpy()
        frequency_order = np.argsort(-np.bincount(codes), kind="stable")
        distinct_words = encoded.dictionary.take(frequency_order)
        ranks = np.argsort(frequency_order).astype(np.uint32)
        word_bytes = distinct_words.to_numpy(zero_copy_only=False)
        word_shards = np.fromiter(map(zlib.crc32, word_bytes), np.int64) % shards
        shard_order = np.argsort(word_shards, kind="stable")
        shard_ids, sizes = np.unique(word_shards.astype(np.int32), return_counts=True)
        words = pc.binary_join(
            to_list_array(sizes_to_bounds(sizes), distinct_words.take(shard_order)),
            _WORD_SEPARATOR,
        )
        words_by_shard = pa.StructArray.from_arrays(
            [shard_ids, words], ["shard", "words"]
        )
        row = {
            "block": [block_id],
            "doc_ids": to_list_array([0, len(batch)], batch["doc_id"]),
            "word_counts": to_list_array(
                [0, len(batch)], pc.list_value_length(batch["words"])
            ),
            "positions": [_compress_ints(ranks[codes])],
            "word_shards": [_compress_ints(word_shards)],
            "shards": to_list_array([0, len(shard_ids)], words_by_shard),
        }
        yield pa.record_batch(row)
        release_memory()


def _dictionary_encode_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield batches of about `WORDS_PER_BLOCK` words, each encoded with a single dictionary."""
    buffered, buffered_size = [], 0
    for batch in batches:
        words, bounds = split_words(batch["text"])
        encoded = words.cast(pa.binary()).dictionary_encode()
        # Copy the ids, because a view would keep the whole batch in memory.
        doc_ids = pa.concat_arrays([batch["doc_id"]])
        buffered.append(
            pa.record_batch(
                {"doc_id": doc_ids, "words": to_list_array(bounds, encoded)}
            )
        )
        buffered_size += len(encoded) + len(batch)
        if buffered_size >= WORDS_PER_BLOCK:
            yield pa.concat_batches(buffered)
            buffered, buffered_size = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def _pack_words(ids: pa.ListArray, bounds: np.ndarray, id_type: np.dtype) -> pa.Array:
    """Serialize each range of words to bytes, storing token id + 1 and ending each word with 0."""
    word_bounds = list_bounds(ids)
    values = np.insert(ids.flatten().to_numpy() + 1, word_bounds[1:], 0).astype(id_type)
    packed = unflatten_texts(
        values.view(np.uint8), (word_bounds[bounds] + bounds) * id_type.itemsize
    )
    return packed.cast(pa.binary())


def _unpack_words(packed: list[bytes], id_type: np.dtype) -> pa.ListArray:
    values = np.frombuffer(b"".join(packed), id_type).astype(np.int32)
    ends = np.flatnonzero(values == 0)
    return to_list_array(
        np.append(0, ends - np.arange(len(ends))), values[values > 0] - 1
    )


def _assemble_document_tokens(
    id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in batch.to_struct_array():
            word_tokens = _unpack_words(block["word_ids"].as_py() or [], id_type)
            ranks = np.argsort(
                _decompress_ints(block["word_shards"].as_py()), kind="stable"
            )
            tokens_by_rank = word_tokens.take(np.argsort(ranks))
            positions = _decompress_ints(block["positions"].as_py())
            word_counts = block["word_counts"].values.to_numpy()
            bounds = sizes_to_bounds(word_counts)
            for rows in slice_by_size(word_counts, WORDS_PER_SLICE):
                slice_tokens = tokens_by_rank.take(
                    positions[bounds[rows.start] : bounds[rows.stop]]
                )
                ids = merge_lists(slice_tokens, sizes_to_bounds(word_counts[rows]))
                yield pa.record_batch(
                    {"doc_id": block["doc_ids"].values[rows], "ids": ids}
                )
        release_memory()


def _compress_ints(numbers: np.ndarray) -> bytes:
    """Byte-shuffle 32-bit integers (group their bytes by position) and compress them with zstd."""
    byte_planes = numbers.astype("<i4").view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(byte_planes.tobytes(), level=1)


def _decompress_ints(compressed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8).reshape(
        4, -1
    )
    return np.stack(list(byte_planes), axis=1).ravel().view("<i4")
