"""Store token ids in bit-packed binary files, using the minimum bit width for the vocabulary.

    <folder>/tokens/part-*.bin   byte-aligned blocks of ids, least significant bit first
    <folder>/blocks/             Parquet index with one row per block (`BLOCK_INDEX_SCHEMA`)

Documents never span blocks. Token i of a block starts `i * bits` bits after its `byte_offset`, so
any range within a block takes a single read. Each task attempt writes a separate file, and only
files referenced by the index are read, so task retries cannot corrupt the corpus.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsmill.llm.batches import (
    SLICE_BYTES,
    to_list_array,
    sizes_to_bounds,
    doc_id,
    list_bounds,
    broadcast_with_code,
    slice_by_size,
    text_bytes,
)
from obsmill.llm.tokenizer import Tokenizer
from obsmill.session import register_module_by_value, get_shuffle_partitions
from obsmill.sources.folders import Folder, materialize

register_module_by_value(__name__)

TOKENS_PER_BLOCK = 1 << 18
BLOCK_INDEX_SCHEMA = (
    "start long, n_tokens long, bits long, file string, byte_offset long, "
    "doc_ids array<long>, lengths array<long>"
)


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Pack ids of up to 32 bits into a bit stream, padded to a byte boundary."""
    bit_array = np.unpackbits(ids.astype("<u4").view(np.uint8), bitorder="little")
    return np.packbits(bit_array.reshape(-1, 32)[:, :bits], bitorder="little").tobytes()


def unpack_bits(data: bytes, bits: int, count: int, first_bit: int = 0) -> np.ndarray:
    """Unpack `count` ids from a bit stream, starting at `first_bit`."""
    strided_view = np.ndarray(len(data), "<i8", data + bytes(8), strides=1)
    bit_offsets = first_bit + bits * np.arange(count)
    return (
        (strided_view[bit_offsets >> 3] >> (bit_offsets & 7)) & ((1 << bits) - 1)
    ).astype("<u4")


class PackedCorpus:
    """A bit-packed corpus. Its folder must be accessible to Spark and Arrow on every executor."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def write(self, docs: DataFrame, tokenizer: Tokenizer, end_id: int) -> PackedCorpus:
        """Tokenize documents, append `end_id` to each, and write them in ascending `doc_id` order.

        A null or empty text is encoded as just `end_id`. Null document ids sort first, and rows
        with duplicate ids are all written, ordered by text hash. Other columns are ignored. Raises
        `FileExistsError` if the folder already contains a corpus.
        """
        spark = self.folder.spark
        if (self.folder / "blocks").exists():
            raise FileExistsError(self.folder.uri)
        bits = max(tokenizer.largest_id, end_id, 1).bit_length()
        broadcast_tokenizer = broadcast_with_code(spark, tokenizer)
        write_partition = partial(
            _write_partition,
            self._tokens_uri(create=True),
            broadcast_tokenizer,
            end_id,
            bits,
        )
        sort_keys = F.col("doc_id"), F.xxhash64("text")
        blocks_df = (
            docs.select(doc_id(), text_bytes().alias("text"))
            .repartitionByRange(get_shuffle_partitions(spark), *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(write_partition, f"part long, {BLOCK_INDEX_SCHEMA}")
        )
        blocks_df = materialize(blocks_df, "token_blocks")
        # The unpartitioned window for the running total only processes one row per file.
        token_count = F.sum("n_tokens")
        partition_offset = F.sum(token_count).over(Window.orderBy("part")) - token_count
        offsets_df = blocks_df.groupBy("part").agg(partition_offset.alias("before"))
        index_df = blocks_df.join(offsets_df, "part").withColumn(
            "start", F.col("start") + F.col("before")
        )
        with self.folder.temporary_child() as staging:
            index_df.drop("part", "before").orderBy("start").write.parquet(staging.uri)
            staging.publish_as(self.folder / "blocks")
        return self

    def blocks(self) -> DataFrame:
        return self.folder.spark.read.schema(BLOCK_INDEX_SCHEMA).parquet(
            (self.folder / "blocks").uri
        )

    def documents(self, as_bytes: bool = False) -> DataFrame:
        """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

        If `as_bytes` is true, `ids` is a binary value of little-endian unsigned 32-bit integers.
        """
        ids_type = "binary" if as_bytes else "array<int>"
        schema = f"doc_id long, start long, n_tokens long, ids {ids_type}"
        blocks_df = self.blocks().repartition(
            get_shuffle_partitions(self.folder.spark), "start"
        )
        return blocks_df.mapInArrow(
            partial(_read_documents, self._tokens_uri(), as_bytes), schema
        )

    def tokens(self, start: int, count: int) -> np.ndarray:
        """Return up to `count` token ids from offset `start`, reading only that range."""
        end = start + count
        overlaps_range = (F.col("start") < end) & (
            F.col("start") + F.col("n_tokens") > start
        )
        chunks = [np.empty(0, "<u4")]
        for block in sorted(
            self.blocks().filter(overlaps_range).drop("doc_ids", "lengths").collect()
        ):
            local_start = max(start - block.start, 0)
            local_end = min(end - block.start, block.n_tokens)
            chunks.append(
                _read_ids(
                    self._tokens_uri(),
                    block.asDict(),
                    local_start,
                    local_end - local_start,
                )
            )
        return np.concatenate(chunks)

    def _tokens_uri(self, create: bool = False) -> str:
        tokens_folder = self.folder / "tokens"
        return (tokens_folder.create() if create else tokens_folder).qualified_uri()


def _write_partition(
    uri: str,
    tokenizer: Broadcast,
    end_id: int,
    bits: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write a partition to a new file and yield block index rows with a file-relative `start`."""
    blocks = _encode_blocks(tokenizer, end_id, batches)
    if (first_block := next(blocks, None)) is None:
        return
    partition_id = TaskContext.get().partitionId()
    file_name = f"part-{partition_id:06}-{uuid.uuid4().hex}.bin"
    fs, folder = FileSystem.from_uri(uri)
    start = 0
    with fs.open_output_stream(f"{folder}/{file_name}") as file:
        for doc_ids, lengths, ids in chain([first_block], blocks):
            metadata = {
                "part": partition_id,
                "start": start,
                "n_tokens": len(ids),
                "bits": bits,
            }
            metadata |= {"file": file_name, "byte_offset": file.tell()}
            file.write(pack_bits(ids, bits))
            start += len(ids)
            bounds = [0, len(lengths)]
            row = {column: [value] for column, value in metadata.items()}
            row |= {
                "doc_ids": to_list_array(bounds, doc_ids),
                "lengths": to_list_array(bounds, lengths),
            }
            yield pa.record_batch(row)


def _encode_blocks(
    tokenizer: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), 2 * SLICE_BYTES
        ):
            encoded = tokenizer.value.encode(batch["text"][row_slice])
            encoded_bounds = list_bounds(encoded)
            ids = np.insert(encoded.flatten().to_numpy(), encoded_bounds[1:], end_id)
            lengths = np.diff(encoded_bounds) + 1
            bounds = sizes_to_bounds(lengths)
            for block_slice in slice_by_size(lengths, TOKENS_PER_BLOCK):
                block_tokens = ids[bounds[block_slice.start] : bounds[block_slice.stop]]
                yield batch["doc_id"][row_slice][block_slice], lengths[
                    block_slice
                ], block_tokens


def _read_ids(uri: str, block: dict, token_offset: int, count: int) -> np.ndarray:
    bits = block["bits"]
    first_byte, first_bit = divmod(token_offset * bits, 8)
    fs, folder = FileSystem.from_uri(uri)
    with fs.open_input_file(f"{folder}/{block['file']}") as file:
        data = file.read_at(
            (first_bit + count * bits + 7) // 8, block["byte_offset"] + first_byte
        )
    if 8 * len(data) < first_bit + count * bits:
        raise EOFError(f"{block['file']} is shorter than its index says")
    return unpack_bits(data, bits, count, first_bit)


def _read_documents(
    uri: str, as_bytes: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_struct_array():
            block = row.as_py()
            ids, bounds = _read_ids(uri, block, 0, block["n_tokens"]), sizes_to_bounds(
                block["lengths"]
            )
            if as_bytes:
                doc_tokens = pa.array(
                    [ids[start:end].tobytes() for start, end in pairwise(bounds)]
                )
            else:
                doc_tokens = to_list_array(bounds, ids.view("<i4"))
            yield pa.record_batch(
                {
                    "doc_id": row["doc_ids"].values,
                    "start": block["start"] + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": doc_tokens,
                }
            )
