"""Exact byte-level substring deduplication using suffix arrays.

Spark partitions the corpus so that equal substrings are co-located (see `passages`). Each task
streams its partition, of any size, through induced sorting one block at a time. In suffix order,
equal substrings are adjacent and share a long common prefix; all but the earliest are duplicates.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cupel.llm.arrays import RaggedArray, lengths_to_offsets, ranges, find_true_runs
from cupel.llm.induced_sorting import SuffixBatches, sort_suffixes
from cupel.llm.passages import RepeatSearch, Spans, to_span_lists
from cupel.llm.spill_queue import SpillQueue
from cupel.llm.tasks import ColumnBatch
from cupel.sources.files import Folder
from cupel.sources.scratch import scratch_folder


def remove_repeated_bytes(
    docs: DataFrame,
    min_length: int = 100,
    *,
    max_pieces: int = 1024,
    block_bytes: int = 4 << 20,
    queue_capacity: int = 1 << 19,
) -> DataFrame:
    """Remove every substring of `min_length` bytes that has an earlier occurrence.

    An earlier occurrence starts in an earlier document, or at a smaller offset in the same one.
    Substrings may overlap, never span documents, and are matched against the original input. Adds
    `removed` (maximal byte ranges with `start` and exclusive `end`) and `kept` (the remaining
    bytes, which may be cut in the middle of a UTF-8 character).

    Nothing is removed from null, empty or short texts. Copies of the same row are not deduplicated
    against each other. The keyword-only arguments limit per-task memory and do not affect the
    result: an anchor is split when it exceeds `max_pieces`, a task sorts `block_bytes` at a time,
    and a queue spills to the shared scratch folder when it holds more than `queue_capacity` tuples.
    """
    spark = docs.sparkSession
    anchor_lengths = sorted({max(min_length * fifths // 5, 1) for fifths in (2, 4, 5)})
    spill_dir = Folder(spark, scratch_folder(spark, "queues")).path
    search = _SuffixSearch(
        min_length, anchor_lengths, max_pieces, block_bytes, spill_dir, queue_capacity
    )
    return search.remove(
        docs, _remove_spans, "removed array<struct<start: int, end: int>>, kept binary"
    )


@dataclass(frozen=True)
class _SuffixSearch(RepeatSearch):
    queue_folder: str
    queue_capacity: int

    order = ("id", "version", "origin", "start")

    def units(self, texts: RaggedArray) -> RaggedArray:
        return texts

    def excerpts(self, texts: RaggedArray, spans: Spans) -> RaggedArray:
        row, start, end = spans
        return texts.slices(texts.offsets[row] + start, texts.offsets[row] + end)

    def search(self, pieces: pa.RecordBatch) -> Spans:
        texts = RaggedArray.of_bytes(pieces["text"])
        is_valid_start = np.zeros(len(texts.values) + 1, bool)
        is_valid_start[ranges(texts.offsets[:-1], texts.lengths - self.window + 1)] = (
            True
        )
        queue_factory = partial(SpillQueue, self.queue_folder, self.queue_capacity)
        suffixes = sort_suffixes(texts.values, self.window, queue_factory)
        is_duplicate = _find_duplicate_starts(suffixes, is_valid_start, self.window)
        first, stop = find_true_runs(np.insert(is_duplicate, texts.offsets[1:], False))
        padded_offsets = texts.offsets + np.arange(len(texts) + 1)
        row = np.searchsorted(padded_offsets, first, "right") - 1
        return (
            row,
            first - padded_offsets[row],
            stop - padded_offsets[row] + self.window - 1,
        )


def _find_duplicate_starts(
    suffixes: SuffixBatches, is_valid_start: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of valid starts whose first `length` bytes also occur at an earlier one."""
    is_duplicate = np.zeros_like(is_valid_start)
    sentinel = len(is_valid_start) - 1
    min_starts = np.array([sentinel])
    for starts, lcp in suffixes:
        # A batch's last group may continue in the next batch, so carry over its earliest start.
        starts = np.append(
            min_starts[-1], np.where(is_valid_start[starts], starts, sentinel)
        )
        is_group_start = np.append(True, lcp < length)
        min_starts = np.minimum.reduceat(starts, np.flatnonzero(is_group_start))
        is_duplicate[starts[starts > min_starts[is_group_start.cumsum() - 1]]] = True
    return is_duplicate[:sentinel]


def _remove_spans(texts: RaggedArray, spans: Spans) -> ColumnBatch:
    row, start, end = spans
    bounds = (texts.offsets[row, None] + np.column_stack([start, end])).ravel()
    run_lengths = np.diff(bounds, prepend=0, append=len(texts.values))
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    lengths = texts.lengths - np.bincount(row, end - start, len(texts)).astype(np.int64)
    deduped_texts = RaggedArray(texts.values[keep_mask], lengths_to_offsets(lengths))
    return {
        "removed": to_span_lists(spans, len(texts)),
        "kept": deduped_texts.to_binary(),
    }
