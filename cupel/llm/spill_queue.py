"""An external-memory priority queue with bulk push and pop that spills tuples to disk.

Based on Bingmann, Keh and Sanders, "A Bulk-Parallel Priority Queue in External Memory" (2015):
sorted runs, each with only its first page in memory, feed a small buffer of the smallest tuples.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack
from uuid import uuid4

import numpy as np

from cupel.llm.tasks import resolve_filesystem

_PAGE_SIZE = 1 << 15
_SAMPLES_PER_PAGE = 256
_EMPTY_TUPLES = np.empty((0, 2), np.int64)


def _merge_sorted(arrays: list[np.ndarray]) -> np.ndarray:
    tuples = np.concatenate(arrays)
    return tuples.take(tuples[:, 0].argsort(kind="stable"), axis=0)


class _SortedRun:
    """A sorted run of tuples, with the current page in `loaded` and any later pages on disk."""

    def __init__(self, pages: Iterator[np.ndarray], on_disk: bool):
        self._pages, self.on_disk = pages, on_disk
        self.loaded = next(pages)

    def take_through(self, max_key: int) -> np.ndarray:
        count = self.loaded[:, 0].searchsorted(max_key, "right")
        taken, self.loaded = self.loaded[:count], self.loaded[count:]
        if not len(self.loaded):
            self.loaded = next(self._pages, _EMPTY_TUPLES)
        return taken


class SpillQueue(ExitStack):
    """A min-priority queue of int64 (key, value) tuples with unique, non-negative keys.

    Above `capacity` tuples, the queue spills to its own files in `spill_dir`. Those files are
    deleted when the context manager exits.
    """

    def __init__(self, spill_dir: str, capacity: int):
        super().__init__()
        self._folder, self._capacity = spill_dir, capacity
        self._page = min(_PAGE_SIZE, capacity)
        # The head buffer is sorted and holds every key up to and including the limit.
        self._head, self._limit = _EMPTY_TUPLES, -1
        self._unsorted: list[np.ndarray] = []
        self._runs: list[_SortedRun] = []
        self._since_spill = 0

    def push(self, tuples: np.ndarray) -> None:
        """Add tuples, which must be sorted by key."""
        n_head = tuples[:, 0].searchsorted(self._limit, "right")
        if n_head:
            self._head = _merge_sorted([self._head, tuples[:n_head]])
        if n_head < len(tuples):
            self._unsorted.append(tuples[n_head:])
            self._since_spill += len(tuples) - n_head
            if self._since_spill > self._capacity:
                self._spill()

    def peek(self) -> np.ndarray:
        """Return about one page of the smallest tuples; empty only if the queue is empty."""
        if not len(self._head):
            self._refill()
        return self._head

    def pop(self, count: int) -> None:
        """Remove the first `count` tuples returned by `peek`."""
        self._head = self._head[count:]

    def _refill(self) -> None:
        if self._unsorted:
            self._runs.append(
                _SortedRun(iter([_merge_sorted(self._unsorted)]), on_disk=False)
            )
            self._unsorted = []
        if not self._runs:
            return
        stride = max(self._page // _SAMPLES_PER_PAGE, 1)
        samples = np.concatenate(
            [run.loaded[: self._page : stride, 0] for run in self._runs]
        )
        if len(samples) < _SAMPLES_PER_PAGE:
            page_end = max(run.loaded[-1, 0] for run in self._runs)
        else:
            page_end = np.sort(samples)[_SAMPLES_PER_PAGE - 1]
        self._limit = min(
            [page_end, *(run.loaded[-1, 0] for run in self._runs if run.on_disk)]
        )
        self._head = _merge_sorted(
            [run.take_through(self._limit) for run in self._runs]
        )
        self._runs = [run for run in self._runs if len(run.loaded)]

    def _spill(self) -> None:
        tuples = _merge_sorted(
            self._unsorted + [run.loaded for run in self._runs if not run.on_disk]
        )
        fs, spill_dir = resolve_filesystem(self._folder)
        path = f"{spill_dir}/run-{uuid4().hex}"
        fs.create_dir(spill_dir)
        with fs.open_output_stream(path) as sink:
            self.callback(fs.delete_file, path)
            sink.write(tuples)
        source = self.enter_context(fs.open_input_stream(path))
        page_bytes = self._page * tuples[0].nbytes
        pages = iter(lambda: source.read(page_bytes), b"")
        spilled = _SortedRun(
            (np.frombuffer(page, np.int64).reshape(-1, 2) for page in pages), True
        )
        self._runs = [*(run for run in self._runs if run.on_disk), spilled]
        self._unsorted, self._since_spill = [], 0
