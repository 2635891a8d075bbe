"""Bit-sliced Hamming distance search over 64-bit fingerprints, 64 at a time.

Each block of 64 fingerprints is transposed into bit planes: plane b is one word containing bit b
of every fingerprint. A single XOR then compares one query bit with the whole block, and distances
accumulate in counters that are also bit-sliced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from obsmill.llm.batches import concat_ranges, slice_by_size
from obsmill.session import register_module_by_value

register_module_by_value(__name__)

BITS = 64
LANES = 64
PLANES_BETWEEN_CHECKS = 8
COMPARISONS_PER_STEP = 1 << 15

_ALL_LANES = ~np.uint64(0)


def find_near_pairs(
    fingerprints: np.ndarray, bounds: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs i < j in each range of `bounds` with Hamming distance at most `radius`."""
    planes = to_bit_planes(fingerprints)
    ends = np.repeat(bounds[1:], np.diff(bounds))
    queries = np.flatnonzero(np.arange(1, len(ends) + 1) < ends)
    first_block = (queries + 1) // LANES
    block_counts = (ends[queries] - 1) // LANES + 1 - first_block
    for chunk in slice_by_size(block_counts, COMPARISONS_PER_STEP):
        query_idx = np.repeat(queries[chunk], block_counts[chunk])
        block_idx = concat_ranges(first_block[chunk], block_counts[chunk])
        lane_masks = _lane_mask_from(
            query_idx + 1 - block_idx * LANES
        ) & ~_lane_mask_from(ends[query_idx] - block_idx * LANES)
        matched, match_masks = _within_radius(
            planes, fingerprints[query_idx], block_idx, lane_masks, radius
        )
        match_idx, lane_idx = np.nonzero(_unpack_bits(match_masks))
        yield query_idx[matched[match_idx]], block_idx[
            matched[match_idx]
        ] * LANES + lane_idx


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints so that `planes[b, k]` holds bit b of each fingerprint in block k."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    transposed = np.ascontiguousarray(_unpack_bits(padded).T)
    return np.packbits(transposed, axis=1, bitorder="little").view("<u8")


def _within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the lanes of its block selected by `lane_masks`.

    Return the indices of comparisons with a match within `radius`, and masks of the matching lanes.
    """
    # Bias the counters so that they overflow exactly when a distance exceeds the radius.
    counter_bits = max(radius.bit_length(), 1)
    bias = np.full(len(queries), (1 << counter_bits) - 1 - radius, np.uint64)
    counters = np.stack([_bit_to_lane_mask(bias, i) for i in range(counter_bits)])
    candidates = np.arange(len(queries))
    for bit in range(0, BITS, 2):
        a, b = (
            planes[i, blocks] ^ _bit_to_lane_mask(queries, i) for i in (bit, bit + 1)
        )
        # Accumulate both planes at once with a carry-save adder.
        carry = (a & b) | (counters[0] & (a ^ b))
        counters[0] ^= a ^ b
        for counter_plane in counters[1:]:
            counter_plane ^= carry
            carry &= ~counter_plane
        lane_masks = lane_masks & ~carry
        if (bit + 2) % PLANES_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lane_masks)
            candidates, queries, blocks, lane_masks = (
                array[active] for array in (candidates, queries, blocks, lane_masks)
            )
            counters = counters[:, active]
            if not len(active):
                break
    return candidates, lane_masks


def _bit_to_lane_mask(words: np.ndarray, bit: int) -> np.ndarray:
    """Return an all-ones mask for each word that has `bit` set, and zero otherwise."""
    return ((words >> np.uint64(bit)) & np.uint64(1)) * _ALL_LANES


def _lane_mask_from(first_lane: np.ndarray) -> np.ndarray:
    shifted = _ALL_LANES << np.clip(first_lane, 0, LANES - 1).astype(np.uint64)
    return np.where(first_lane < LANES, shifted, np.uint64(0))


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )
