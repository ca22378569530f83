"""Induced suffix sorting with longest common prefix (LCP) lengths, on disk-backed priority queues.

Follows Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013).
A suffix is *S-type* if it is smaller than the next one, and *L-type* otherwise. An S-type suffix
preceded by an L-type one is *LMS* (leftmost S-type). LMS suffixes are sorted by recursing on a text
of at most half the length. Their order induces the L-type order, which induces the S-type order.

Suffixes are streamed in batches and through the queues. Only the texts and their per-position
metadata are held as arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np

from cupel.llm.arrays import is_run_start
from cupel.llm.spill_queue import SpillQueue

# Batches of suffix start positions, each with its LCP with the previous suffix.
SuffixBatches = Iterator[tuple[np.ndarray, np.ndarray]]

# A queue entry's key packs its first symbol, a seed flag, and the rank of the suffix that induced
# it. Its value packs its start position and LCP.
_RANK_BITS, _PREFIX_BITS = 31, 15
_SEED_FLAG = 1 << _RANK_BITS
_SYMBOL_SHIFT = _RANK_BITS + 1
_NO_SYMBOL = 2**31 - 1
MAX_PREFIX = (1 << _PREFIX_BITS) - 1
_LOOK_AHEAD = 1 << 18


def sort_suffixes(
    data: np.ndarray, cap: int, queue_factory: Callable[[], SpillQueue]
) -> SuffixBatches:
    """Yield the suffixes of a byte array in descending order, ending with the empty suffix.

    LCP values are capped at `cap`.
    """
    if not 0 < cap < MAX_PREFIX:
        raise ValueError(
            f"Common prefixes can be measured up to {MAX_PREFIX - 1} bytes"
        )
    text = np.zeros(len(data) + 1, np.int16)
    np.add(data, 1, out=text[:-1], dtype=np.int16)
    return _sort_descending(text, cap, queue_factory)


def _sort_descending(
    text: np.ndarray, cap: int, queue_factory: Callable[[], SpillQueue]
) -> SuffixBatches:
    """Sort the suffixes of a text terminated by a unique zero sentinel."""
    if len(text) > 1:
        is_s_type, run_lengths = _classify_suffixes(text, cap)
        lms_starts = (np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1).astype(
            np.int32
        )
        inverted_text = text.max() - text
        with queue_factory() as descending_queue:
            with queue_factory() as ascending_queue:
                _seed_queue(
                    ascending_queue,
                    text,
                    _sort_lms_suffixes(text, lms_starts, cap, queue_factory),
                )
                ascending = _induce(ascending_queue, text, ~is_s_type, run_lengths, cap)
                _seed_queue(
                    descending_queue,
                    inverted_text,
                    _filter_suffixes(~is_s_type, ascending),
                )
            yield from _induce(
                descending_queue, inverted_text, is_s_type, run_lengths, cap
            )
    yield np.array([len(text) - 1]), np.array([0])


def _filter_suffixes(mask: np.ndarray, suffixes: SuffixBatches) -> SuffixBatches:
    for starts, lcp in suffixes:
        selected = np.flatnonzero(mask[starts])
        yield starts[selected], lcp[selected]


def _classify_suffixes(text: np.ndarray, cap: int) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each suffix is S-type, and the run length of its first symbol, up to `cap`."""
    positions = np.arange(len(text), dtype=np.int32)
    is_run_end = np.append(text[:-1] != text[1:], True)
    run_ends = np.minimum.accumulate(np.where(is_run_end, positions, len(text))[::-1])[
        ::-1
    ]
    is_s_type = np.append(text[:-1] < text[1:], True)[run_ends]
    return is_s_type, np.minimum(run_ends - positions + 1, cap).astype(np.int16)


def _names(text: np.ndarray, lms_starts: np.ndarray) -> np.ndarray:
    """Return the dense ranks (names) of the LMS substrings, comparing a few symbols per pass."""
    # If one substring is a prefix of another, the shorter one belongs to the greater suffix.
    end_marker = int(text.max()) + 1
    symbol_bits = end_marker.bit_length()
    ranks = np.zeros(len(lms_starts), np.int32)
    tied = np.arange(len(lms_starts), dtype=np.int32)
    cursors = lms_starts.copy()
    ends = np.append(lms_starts[1:], lms_starts[-1])
    while len(tied):
        keys = ranks[tied].astype(np.int64)
        for _ in range((63 - int(keys.max()).bit_length()) // symbol_bits):
            keys <<= symbol_bits
            keys |= np.where(
                cursors <= ends, text.take(cursors, mode="clip"), end_marker
            )
            cursors += 1
        order = keys.argsort()
        tied = tied[order]
        cursors = cursors[order]
        ends = ends[order]
        is_new_key = is_run_start(keys[order])
        positions = np.arange(len(tied), dtype=np.int32)
        old_group_starts = np.maximum.accumulate(positions * is_run_start(ranks[tied]))
        ranks[tied] += np.maximum.accumulate(positions * is_new_key) - old_group_starts
        unresolved = (cursors <= ends + 1) & ~(
            is_new_key & np.append(is_new_key[1:], True)
        )
        tied = tied[unresolved]
        cursors = cursors[unresolved]
        ends = ends[unresolved]
    used = np.zeros(len(lms_starts), bool)
    used[ranks] = True
    return (used.cumsum(dtype=np.int32) - 1)[ranks]


def _sort_lms_suffixes(
    text: np.ndarray,
    lms_starts: np.ndarray,
    cap: int,
    queue_factory: Callable[[], SpillQueue],
) -> SuffixBatches:
    """Yield LMS suffixes in descending order, mapping LCPs in the reduced text back to `text`."""
    names = _names(text, lms_starts)
    if names.max() == len(names) - 1:
        reduced = [(names.argsort()[::-1], np.zeros(len(names), np.int64))]
    else:
        reduced = _sort_descending(names, cap, queue_factory)
    last_start = len(text) - 1
    for indices, reduced_lcp in reduced:
        starts = lms_starts[indices].astype(np.int64)
        prev_starts = np.append(last_start, starts[:-1])
        lcp = np.minimum(lms_starts[indices + reduced_lcp] - starts, cap)
        active = np.flatnonzero((lcp < cap) & (starts != prev_starts))
        while len(active):
            offsets = lcp[active]
            active = active[
                text[starts[active] + offsets] == text[prev_starts[active] + offsets]
            ]
            lcp[active] += 1
            active = active[lcp[active] < cap]
        last_start = starts[-1]
        yield starts, lcp


def _seed_queue(
    queue: SpillQueue, symbols: np.ndarray, suffixes: SuffixBatches
) -> None:
    """Enqueue sorted suffixes as seeds that pop in reverse, after their bucket's induced suffixes."""
    rank, pending = _SEED_FLAG, np.empty(0, np.int64)

    def push(starts: np.ndarray, lcp: np.ndarray) -> int:
        ranks = np.arange(rank - 1, rank - 1 - len(starts), -1)
        keys = symbols[starts].astype(np.int64) << _SYMBOL_SHIFT | _SEED_FLAG | ranks
        queue.push(np.column_stack([keys[::-1], (starts << _PREFIX_BITS | lcp)[::-1]]))
        return rank - len(starts)

    # Reversing the order moves each LCP to the other suffix of its pair.
    for starts, lcp in suffixes:
        lcp, starts = lcp[1 - len(pending) :], np.concatenate([pending, starts])
        rank, pending = push(starts[:-1], lcp), starts[-1:]
    push(pending, np.zeros(len(pending), np.int64))


class _LcpRangeMinima:
    """Computes the LCP of two suffixes in a sorted stream with a range minimum query.

    From earlier batches, it only needs the few values that are smaller than all later ones.
    """

    def __init__(self):
        self.rank = 0
        self._ranks = np.empty(0, np.int64)
        self._values = np.empty(0, np.int16)

    def between(
        self, lcp: np.ndarray, left_ranks: np.ndarray, right_ranks: np.ndarray
    ) -> np.ndarray:
        """Return the LCP of each pair of ranks. `right_ranks` must be in the current batch, `lcp`."""
        size = len(self._values) + len(lcp)
        table = np.empty((size.bit_length(), size), np.int16)
        table[0] = np.concatenate([self._values, lcp])
        for level in range(1, len(table)):
            half, prev_row = 1 << level - 1, table[level - 1]
            np.minimum(prev_row[:-half], prev_row[half:], out=table[level, :-half])
        shift = len(self._values) + 1 - self.rank
        start = np.maximum(
            left_ranks + shift, self._ranks.searchsorted(left_ranks, "right")
        )
        stop = right_ranks + shift
        level = np.frexp(stop - start)[1] - 1
        row = level * size
        return np.minimum(
            table.take(row + start), table.take(row + stop - (1 << level))
        )

    def advance(self, lcp: np.ndarray) -> None:
        values = np.concatenate([self._values, lcp, [MAX_PREFIX]], dtype=np.int16)
        ranks = np.concatenate(
            [self._ranks, np.arange(self.rank, self.rank + len(lcp))]
        )
        trailing_min = np.minimum.accumulate(values[::-1])[::-1]
        retained = np.flatnonzero(trailing_min[:-1] < trailing_min[1:])
        self._ranks, self._values = ranks[retained], values[retained]
        self.rank += len(lcp)


def _induce_within_page(
    keys: np.ndarray,
    starts: np.ndarray,
    key_fn: Callable[[np.ndarray], np.ndarray],
    rank: int,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return the sorted keys and starts of the suffixes a page induces within its own key range.

    These bypass the queue, so the page can be processed as one batch. The page is truncated only if
    they exceed the look-ahead limit; the third result is the number of its entries to consume.
    """
    roots = np.flatnonzero(key_fn(starts) + rank < keys[-1])
    chains = [starts[roots]]
    inducers = [np.arange(len(roots))]
    tails = chains[0]
    tail_ids = inducers[0]
    total = len(roots)
    while len(tails) and total <= len(roots) + _LOOK_AHEAD:
        chains.append(tails - 1)
        inducers.append(tail_ids)
        active = np.flatnonzero(key_fn(tails - 1) + rank < keys[-1])
        tails, tail_ids, total = tails[active] - 1, total + active, total + len(tails)
    cutoff = (key_fn(tails) + rank).min(initial=keys[-1] + 1)
    chain = np.concatenate(chains)
    inducer = np.concatenate(inducers)
    chain_keys = np.append(keys[roots], key_fn(chain[len(roots) :] + 1) + rank)

    # Break ties between equal symbols by inducer order, using pointer doubling along the chains.
    unique_keys, chain_ranks = np.unique(chain_keys, return_inverse=True)
    while len(unique_keys) < total:
        unique_keys, chain_ranks = np.unique(
            chain_ranks * total + chain_ranks[inducer], return_inverse=True
        )
        inducer = inducer[inducer]
    order = np.empty(total, np.int64)
    order[chain_ranks] = np.arange(total)
    order = order[(order >= len(roots)) & (chain_keys[order] < cutoff)]
    return chain_keys[order], chain[order], keys.searchsorted(cutoff)


def _induce(
    queue: SpillQueue,
    symbols: np.ndarray,
    mask: np.ndarray,
    run_lengths: np.ndarray,
    cap: int,
) -> SuffixBatches:
    """Drain a seeded queue. The suffix at `i` induces the one at `i - 1` if `mask[i - 1]` is set."""
    prev_symbols = np.full(len(symbols), _NO_SYMBOL, np.int32)
    np.copyto(prev_symbols[1:], symbols[:-1], where=mask[:-1])
    last_inducer = np.full(int(symbols.max()) + 1, -1, np.int32)
    minima = _LcpRangeMinima()
    last_group = -1
    last_start = 0

    def get_bucket_keys(starts: np.ndarray) -> np.ndarray:
        return prev_symbols[starts].astype(np.int64) << _SYMBOL_SHIFT

    def compute_induced_lcp(
        lcp: np.ndarray, left_ranks: np.ndarray, right_ranks: np.ndarray
    ) -> np.ndarray:
        """Return the LCP of adjacent suffixes in a bucket: one plus the LCP of their inducers."""
        return np.minimum(minima.between(lcp, left_ranks, right_ranks) + 1, cap) * (
            left_ranks >= 0
        )

    while len(page := queue.peek()):
        rank, keys, starts = minima.rank, page[:, 0], page[:, 1] >> _PREFIX_BITS
        in_page_keys, in_page_starts, count = _induce_within_page(
            keys, starts, get_bucket_keys, rank
        )
        queue.pop(count)
        insert_idx = keys.searchsorted(in_page_keys)
        in_page_idx = insert_idx + np.arange(len(insert_idx))
        groups = np.insert(keys[:count], insert_idx, in_page_keys) >> _RANK_BITS
        values = np.insert(
            page[:count, 1], insert_idx, in_page_starts << _PREFIX_BITS | cap
        )
        starts, lcp = values >> _PREFIX_BITS, (values & MAX_PREFIX).astype(np.int16)

        # A bucket's last induced suffix and first seed share only a run of the bucket's symbol.
        boundaries = np.flatnonzero(np.append(last_group, groups[:-1]) ^ groups == 1)
        prev_starts = np.where(boundaries > 0, starts[boundaries - 1], last_start)
        lcp[boundaries] = np.minimum(
            run_lengths[prev_starts], run_lengths[starts[boundaries]]
        )
        last_group, last_start = groups[-1], starts[-1]

        induced_keys = get_bucket_keys(starts) + np.arange(rank, rank + len(starts))
        induced_keys = np.sort(
            induced_keys.compress(induced_keys < _NO_SYMBOL << _SYMBOL_SHIFT)
        )
        buckets = induced_keys >> _SYMBOL_SHIFT
        inducers = induced_keys & (_SEED_FLAG - 1)
        prev_inducers = np.where(
            is_run_start(buckets), last_inducer[buckets], np.roll(inducers, 1)
        )
        last_inducer[buckets] = inducers

        # The smallest keys are the in-page ones. Their LCPs are interdependent, so iterate until stable.
        in_page = slice(len(in_page_idx))
        queued = slice(len(in_page_idx), None)
        while len(in_page_idx):
            induced_lcp = compute_induced_lcp(
                lcp, prev_inducers[in_page], inducers[in_page]
            )
            if np.array_equal(induced_lcp, lcp[in_page_idx]):
                break
            lcp[in_page_idx] = induced_lcp
        induced_lcp = compute_induced_lcp(lcp, prev_inducers[queued], inducers[queued])
        values = (starts[inducers[queued] - rank] - 1) << _PREFIX_BITS | induced_lcp
        queue.push(np.column_stack([induced_keys[queued], values]))
        minima.advance(lcp)
        yield starts, lcp
