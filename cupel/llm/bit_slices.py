"""Find fingerprints within a Hamming radius using bit-sliced comparison.

A block stores 64 fingerprints transposed: bit plane `b` is a 64-bit word holding bit `b` of each.
One bitwise operation then updates 64 distances, which are also stored in bit-sliced counters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from cupel.llm.arrays import lengths_to_offsets, is_run_start, ranges

_ALL_BITS_MASK = np.uint64(2**64 - 1)
_COMPARISONS_PER_STEP = 1 << 15
# Fingerprints in a bucket share a contiguous bit range, so planes are visited in strided order.
_PLANE_ROUNDS = np.arange(64, dtype=np.uint64).reshape(8, 8).T.reshape(8, 4, 2)


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def _to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes, indexed by bit and block."""
    blocks = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % 64))).reshape(
        -1, 64, 64
    )
    packed_planes = np.packbits(
        blocks.transpose(2, 0, 1).reshape(-1), bitorder="little"
    )
    return packed_planes.view("<u8").reshape(64, -1)


def _low_lanes_mask(count: np.ndarray) -> np.ndarray:
    return np.where(
        count >= 64,
        _ALL_BITS_MASK,
        ~(_ALL_BITS_MASK << np.clip(count, 0, 63).astype(np.uint64)),
    )


def _match_within_radius(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each probe with its block's active lanes; return matching probe and lane indices."""
    # Bias the counters so that they overflow exactly when the distance exceeds the radius.
    width = max(radius.bit_length(), 1)
    bias = 2**width - 1 - radius
    counters = [
        np.full(len(probes), _ALL_BITS_MASK * np.uint64(bias >> n & 1))
        for n in range(width)
    ]
    active_indices = np.arange(len(probes))
    for pairs in _PLANE_ROUNDS:
        probe, block = probes[active_indices], blocks[active_indices]
        for pair in pairs:
            diff_a, diff_b = (
                planes[bit][block] ^ (probe >> bit & np.uint64(1)) * _ALL_BITS_MASK
                for bit in pair
            )
            # A carry-save adder sums two planes at once and propagates a single carry.
            partial_sum = counters[0] ^ diff_a
            counters[0], carry = (
                partial_sum ^ diff_b,
                counters[0] & diff_a | partial_sum & diff_b,
            )
            for i in range(1, width):
                counters[i], carry = counters[i] ^ carry, counters[i] & carry
            lane_masks = lane_masks & ~carry
        candidates = np.flatnonzero(lane_masks)
        active_indices = active_indices[candidates]
        lane_masks = lane_masks[candidates]
        counters = [counter[candidates] for counter in counters]
    matches, lanes = np.nonzero(_unpack_bits(lane_masks))
    return active_indices[matches], lanes


def find_near_pairs(
    fingerprints: np.ndarray, buckets: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs within Hamming `radius` in the same run of `buckets`."""
    planes = _to_bit_planes(fingerprints)
    indices = np.arange(len(fingerprints))
    bucket_start = np.maximum.accumulate(indices * is_run_start(buckets))
    block_counts = (indices - 1 >> 6) - (bucket_start >> 6) + 1
    is_batch_start = is_run_start(
        lengths_to_offsets(block_counts)[:-1] // _COMPARISONS_PER_STEP
    )
    for rows in np.split(indices, np.flatnonzero(is_batch_start)[1:]):
        probes = np.repeat(rows, block_counts[rows])
        blocks = ranges(bucket_start[rows] >> 6, block_counts[rows])
        block_start = 64 * blocks
        lane_masks = _low_lanes_mask(probes - block_start) ^ _low_lanes_mask(
            bucket_start[probes] - block_start
        )
        matches, lanes = _match_within_radius(
            planes, fingerprints[probes], blocks, lane_masks, radius
        )
        yield probes[matches], block_start[matches] + lanes
