"""Select an anchor in every sliding window of a text, so that identical windows share an anchor.

The anchor is the window's fixed-length substring with the minimum hash (Schleimer, Wilkerson and
Aiken, "Winnowing", 2003). Adjacent windows usually select the same one, so anchors are sparse.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from cupel.llm.arrays import RaggedArray, is_run_start

# Windows per chunk, sized to fit in the CPU cache.
_CHUNK_SIZE = 1 << 15
_POSITION_MASK = np.uint64(2**32 - 1)
# 2**64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Anchors(NamedTuple):
    """Windows of text `row` that start in `first:stop` share the anchor with hash `key` at position `at`.

    Positions are offsets into the concatenated texts of the batch.
    """

    row: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    at: np.ndarray
    key: np.ndarray


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values, doubling the covered width on each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * _MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    mixed += right
    return mixed


def _select_anchors(
    values: np.ndarray, start: int, window_size: int, anchor_size: int
) -> tuple[np.ndarray, ...]:
    values = values[start : start + _CHUNK_SIZE + window_size - 1].astype(np.uint64)
    hashes = _rolling_reduce(values, anchor_size, _combine_hashes) * _MULTIPLIER
    indexed_hashes = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    window_mins = _rolling_reduce(
        indexed_hashes, window_size - anchor_size + 1, np.minimum
    )
    run_starts = np.flatnonzero(is_run_start(window_mins))
    positions = (window_mins[run_starts] & _POSITION_MASK).view(np.int64)
    return start + run_starts, start + positions, hashes[positions].view(np.int64)


def winnow(texts: RaggedArray, window_size: int, anchor_size: int) -> Anchors:
    """Select an anchor of length `anchor_size` for every window of length `window_size` in each text."""
    has_window = texts.lengths >= window_size
    if not has_window.any():
        return Anchors(*np.empty((5, 0), np.int64))
    chunk_starts = range(0, len(texts.values) - window_size + 1, _CHUNK_SIZE)
    chunk_anchors = [
        _select_anchors(texts.values, start, window_size, anchor_size)
        for start in chunk_starts
    ]
    run_starts, positions, keys = map(np.concatenate, zip(*chunk_anchors))
    text_bounds = [
        texts.offsets[:-1][has_window],
        texts.offsets[1:][has_window] - window_size + 1,
    ]
    boundaries = np.sort(
        np.concatenate([run_starts[is_run_start(positions)], *text_bounds])
    )
    first, stop = boundaries[:-1], boundaries[1:]
    row = texts.row_at(first)
    is_valid = (first < stop) & (first + window_size <= texts.offsets[row + 1])
    run_index = np.searchsorted(run_starts, first[is_valid], "right") - 1
    return Anchors(
        row[is_valid],
        first[is_valid],
        stop[is_valid],
        positions[run_index],
        keys[run_index],
    )
