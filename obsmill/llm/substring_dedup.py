"""Exact substring deduplication using content-defined chunking.

Texts are split at local minima of a gear rolling hash. A cut point depends only on the surrounding
bytes, so an insertion affects only nearby cut points and a passage produces the same chunks
wherever it occurs. Chunks are grouped by digest, and any passage that contains a unique chunk is
pruned because it can't be a duplicate.

The remaining word windows are grouped by their own digests, and all but the first occurrence are
removed, regardless of which documents contain shorter substrings of them. To shuffle fewer rows,
consecutive windows that share their first cut point are compared as a single run, and only the
first occurrence of each run is exploded into individual windows.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsmill.llm.batches import (
    SHUFFLE_CLEANUP_CONF,
    SLICE_BYTES,
    annotate,
    to_list_array,
    sizes_to_bounds,
    doc_id,
    row_key,
    run_bounds,
    slice_by_size,
    text_bytes,
    use_small_batches,
    join_annotations,
)
from obsmill.llm.spans import SPANS_TYPE, merge_spans, remove_spans
from obsmill.llm.words import byte_lookup_table
from obsmill.session import defaults, register_module_by_value
from obsmill.sources.folders import materialize

register_module_by_value(__name__)

MIN_WORDS = 50
# A cut point has the minimum hash within this many bytes on either side, so the average chunk size
# is twice this value.
CUT_RADIUS = 24
MAX_CHUNK_BYTES = 128

_GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)
# Each hash depends on the current byte and this many preceding bytes.
_GEAR_LOOKBACK = 15
_WORD_BYTES = ~byte_lookup_table(string.whitespace.encode())
_RUN_SCHEMA = "doc_id long, text_hash long, word int, anchor long, again boolean, windows array<long>"


def drop_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Remove every passage of at least `min_words` words that occurs earlier in the corpus.

    Occurrences are ordered by document id, then by start offset, and the first is kept. Passages
    are compared by digests of their bytes, and both occurrences must be whole words delimited by
    ASCII whitespace. A text that only repeats a few words keeps one copy of them.

    Returns one row per document: `doc_id`, the remaining `text`, `removed_spans` as byte offsets
    into the original, and their total length `n_removed_bytes`. Null and empty texts are unchanged.
    Rows that share an id are treated as one document and are not deduplicated against each other.
    Rows with a null id are excluded from matching and pass through unchanged. Other columns are
    ignored.
    """
    use_small_batches(docs.sparkSession)
    texts = docs.select(doc_id(), F.col("text").cast("string"))
    texts_with_id = texts.filter("doc_id IS NOT NULL").select(
        "doc_id", text_bytes().alias("text")
    )
    with defaults(docs.sparkSession, SHUFFLE_CLEANUP_CONF):
        with_duplicate_chunks = texts_with_id.join(
            _find_duplicate_chunks(texts_with_id), "doc_id", "left"
        )
        runs = with_duplicate_chunks.select(*row_key(), "text", "shared").mapInArrow(
            partial(_generate_candidate_runs, min_words), _RUN_SCHEMA
        )
        repeats = _find_repeated_windows(materialize(runs, "runs"))
    repeats_by_text = repeats.groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("word", "size")).alias("repeats")
    )
    joined = join_annotations(texts, repeats_by_text)
    fields = f"kept binary, removed_spans {SPANS_TYPE}, n_removed_bytes long"
    deduplicated = annotate(
        joined, fields, partial(_remove_passages, min_words), F.col("repeats")
    )
    text = F.coalesce(F.col("kept").cast("string"), "text").alias("text")
    return deduplicated.select("doc_id", text, "removed_spans", "n_removed_bytes")


def gear_hashes(text: bytes) -> np.ndarray:
    """Compute the 16-bit rolling hash `hash = (hash << 1) + gear[byte]` at every byte.

    The recurrence is vectorized using recursive doubling.
    """
    hashes = _GEAR_TABLE[np.frombuffer(text, np.uint8)]
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def chunk_bounds(text: bytes) -> list[int]:
    """Return the start offset of each chunk, followed by the end offset of the last."""
    return _find_cuts_and_bounds(text)[1]


def _find_cuts_and_bounds(text: bytes) -> tuple[np.ndarray, list[int]]:
    """Return the cut points (strict local minima of the hash) and all chunk boundaries.

    The boundaries also include both ends of the text and the forced splits of oversized chunks.
    """
    hashes = gear_hashes(text)
    rolling_min, width = hashes, 1
    while width < CUT_RADIUS:
        step = min(width, CUT_RADIUS - width)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    neighbour_min = np.minimum(
        rolling_min[: -CUT_RADIUS - 1], rolling_min[CUT_RADIUS + 1 :]
    )
    cuts = np.flatnonzero(hashes[CUT_RADIUS:-CUT_RADIUS] < neighbour_min) + CUT_RADIUS
    bounds = [0]
    for cut in [*cuts.tolist(), len(text)] if text else []:
        # Text that repeats every few bytes has no strict local minimum, so split an oversized chunk
        # at the first of the tied minima.
        while cut - bounds[-1] > MAX_CHUNK_BYTES:
            middle = bounds[-1] + MAX_CHUNK_BYTES // 2
            bounds.append(
                middle + int(hashes[middle : bounds[-1] + MAX_CHUNK_BYTES].argmin())
            )
        bounds.append(cut)
    return cuts, bounds


def _split_into_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per chunk with its `digest`, `doc_id` and `start` offset."""
    for batch in batches:
        for rows in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        ):
            counts, starts, digests = [], [], []
            for text in batch["text"][rows].to_pylist():
                bounds = chunk_bounds(text)
                counts.append(len(bounds) - 1)
                starts += bounds[:-1]
                digests += [
                    xxhash.xxh3_64_digest(text[start:end])
                    for start, end in pairwise(bounds)
                ]
            yield pa.record_batch(
                {
                    "digest": np.frombuffer(b"".join(digests), "<i8"),
                    "doc_id": np.repeat(batch["doc_id"][rows].to_numpy(), counts),
                    "start": np.array(starts, np.int32),
                }
            )


def _find_duplicate_chunks(texts: DataFrame) -> DataFrame:
    """Collect the start offsets of each `doc_id`'s non-unique chunks into a `shared` column."""
    # Chunking the texts twice is cheaper than materializing the chunks.
    chunks = texts.mapInArrow(_split_into_chunks, "digest long, doc_id long, start int")
    duplicate_digests = (
        chunks.groupBy("digest").count().filter("count > 1").select("digest")
    )
    # Materialize the join before aggregating so that AQE can split partitions with skewed digests.
    duplicate_chunks = chunks.join(
        materialize(duplicate_digests, "digests"), "digest"
    ).drop("digest")
    duplicate_chunks = materialize(duplicate_chunks, "shared_chunks")
    return duplicate_chunks.groupBy("doc_id").agg(
        F.collect_set("start").alias("shared")
    )


def _window_bounds(text: bytes, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each sliding window of `min_words` words."""
    is_word_byte = _WORD_BYTES[np.frombuffer(b" " + text + b" ", np.uint8)]
    word_bounds = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    ends = word_bounds[2 * min_words - 1 :: 2]
    return word_bounds[: 2 * len(ends) : 2], ends


def _generate_candidate_runs(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of candidate duplicate windows.

    `word` is the index of the run's first word, and `windows` holds the window digests. `anchor` is
    a digest of the bytes around the windows' first cut point, which is the same for every
    occurrence. `again` is true if the windows occur earlier in the same text.
    """
    for batch in batches:
        for rows in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        ):
            batch_slice, row_idx, runs_by_text = batch[rows], [], []
            pairs = zip(
                batch_slice["text"].to_pylist(), batch_slice["shared"].to_pylist()
            )
            for row, (text, duplicate_starts) in enumerate(pairs):
                if runs := _find_text_runs(
                    text, set(duplicate_starts or ()), min_words
                ):
                    row_idx += [row] * len(runs[0])
                    runs_by_text.append(runs)
            if runs_by_text:
                word_idx, anchors, is_repeat, sizes, digests = map(
                    np.concatenate, zip(*runs_by_text)
                )
                key_cols = {
                    name: batch_slice[name].take(row_idx)
                    for name in ("doc_id", "text_hash")
                }
                run_cols = {
                    "word": word_idx.astype(np.int32),
                    "anchor": anchors,
                    "again": is_repeat,
                }
                window_cols = {
                    "windows": to_list_array(sizes_to_bounds(sizes), digests)
                }
                yield pa.record_batch(key_cols | run_cols | window_cols)


def _find_text_runs(
    text: bytes, duplicate_starts: set[int], min_words: int
) -> tuple[np.ndarray, ...] | None:
    """Find the candidate runs in a text, or return None if there are none.

    Returns each run's first word index, anchor, `again` flag and size, plus all window digests.
    """
    starts, ends = _window_bounds(text, min_words)
    if not len(starts):
        return None
    cuts, bounds = _find_cuts_and_bounds(text)
    unique_chunk_starts = [
        start for start in bounds[:-1] if start not in duplicate_starts
    ]
    num_unique_before = np.append(
        np.searchsorted(unique_chunk_starts, cuts), len(unique_chunk_starts)
    )
    # Only cut points fully determined by a window's own bytes are the same in every occurrence. A
    # window with fewer than two of them contains no complete chunk, so it can't be pruned.
    first_cut = cuts.searchsorted(starts + CUT_RADIUS + _GEAR_LOOKBACK)
    last_cut = cuts.searchsorted(ends - CUT_RADIUS) - 1
    word_idx = np.flatnonzero(
        num_unique_before[first_cut]
        == num_unique_before[np.maximum(first_cut, last_cut)]
    )
    if not len(word_idx):
        return None
    digests = _hash_spans(text, starts[word_idx], ends[word_idx])
    is_repeat = np.ones(len(word_idx), bool)
    is_repeat[np.unique(digests, return_index=True)[1]] = False
    anchor_offsets = np.where(first_cut <= last_cut, np.append(cuts, 0)[first_cut], 0)[
        word_idx
    ]
    run_keys = anchor_offsets, is_repeat, word_idx - np.arange(len(word_idx))
    run_offsets = np.unique(np.concatenate([run_bounds(key) for key in run_keys]))
    run_starts = run_offsets[:-1]
    radius = np.minimum(anchor_offsets[run_starts], CUT_RADIUS)
    anchors = _hash_spans(
        text, anchor_offsets[run_starts] - radius, anchor_offsets[run_starts] + radius
    )
    return (
        word_idx[run_starts],
        anchors,
        is_repeat[run_starts],
        np.diff(run_offsets),
        digests,
    )


def _hash_spans(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    digests = [
        xxhash.xxh3_64_digest(text[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.frombuffer(b"".join(digests), "<i8")


def _find_repeated_windows(runs: DataFrame) -> DataFrame:
    """Return each text's previously seen windows as ranges of `size` windows starting at `word`."""
    join_keys = ["anchor", "digest"]
    position_cols = ["doc_id", "text_hash", "word"]
    runs = runs.withColumns(
        {"digest": F.xxhash64("windows"), "size": F.size("windows")}
    )
    is_duplicate = F.expr("again OR coalesce(doc_id > first, false)")
    remaining = F.when(~is_duplicate, F.struct("anchor", "windows")).alias("rest")
    # Materialize both joins so that AQE can split skewed partitions, as in `_find_duplicate_chunks`.
    classified = runs.join(
        _find_first_doc_per_key(runs, join_keys), join_keys, "left"
    ).select(*position_cols, "size", remaining)
    classified = materialize(classified, "judged_runs")
    windows = classified.select(
        *position_cols, "rest.anchor", F.posexplode("rest.windows")
    ).selectExpr("doc_id", "text_hash", "word + pos AS word", "anchor", "col AS digest")
    duplicates = windows.join(
        _find_first_doc_per_key(windows, join_keys), join_keys
    ).filter("doc_id > first")
    duplicates = materialize(
        duplicates.selectExpr(*position_cols, "1 AS size"), "later_windows"
    )
    return classified.filter("rest IS NULL").drop("rest").union(duplicates)


def _find_first_doc_per_key(df: DataFrame, key_cols: list[str]) -> DataFrame:
    """Return the minimum `doc_id` as `first` for each key that occurs in multiple documents."""
    id_ranges = df.groupBy(key_cols).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    return materialize(id_ranges.filter("first < last").drop("last"), "first_holders")


def _remove_passages(min_words: int, texts: pa.Array, repeats: pa.Array):
    deduplicated = [None] * len(texts)
    spans = [[]] * len(texts)
    removed_bytes = [0] * len(texts)
    for row in pc.indices_nonzero(repeats.is_valid()).to_pylist():
        text = texts[row].as_py()
        starts, ends = _window_bounds(text, min_words)
        word_idx, sizes = (field.to_numpy() for field in repeats[row].values.flatten())
        spans[row] = merge_spans(
            zip(starts[word_idx].tolist(), ends[word_idx + sizes - 1].tolist())
        )
        deduplicated[row] = remove_spans(text, spans[row])
        removed_bytes[row] = len(text) - len(deduplicated[row])
    return deduplicated, spans, removed_bytes
