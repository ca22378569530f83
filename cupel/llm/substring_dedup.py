"""Passage-level deduplication across documents using seed-and-extend matching.

Spark joins the documents on their winnowed anchors (see `passages`). Each occurrence of an anchor
is a seed, which is extended word by word in both directions. Matches that reach the length
threshold are chained into maximal repeats.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_digest

from cupel.llm.arrays import RaggedArray, TokenizedTexts, is_run_start
from cupel.llm.passages import RepeatSearch, Spans, to_span_lists
from cupel.llm.tasks import ColumnBatch
from cupel.llm.winnowing import winnow


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 13,
    *,
    single_spaces: bool = False,
    max_pieces: int = 1024,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove every run of `min_words` words that also occurs in a document with a smaller `doc_id`.

    Words are split on ASCII whitespace and matched exactly against the original input. Adds
    `n_words`, `removed` (maximal word ranges with `start` and exclusive `end`) and `kept` (the
    remaining text). Whitespace is preserved unless `single_spaces` is set, in which case the
    remaining words are joined by one space.

    Null and empty texts have no words. Rows with the same id, including null, are not deduplicated
    against each other. `max_pieces` and `block_bytes` limit per-task memory and do not affect the
    result.
    """
    anchor_lengths = sorted({max(min_words * tenths // 10, 1) for tenths in (5, 8, 10)})
    return _SeedSearch(min_words, anchor_lengths, max_pieces, block_bytes).remove(
        docs,
        partial(_remove_spans, single_spaces),
        "n_words long, removed array<struct<start: int, end: int>>, kept string",
    )


class _Seeds(NamedTuple):
    """A columnar batch of seeds.

    Seeds in the same `group` match on words `begin:end`, which lie within windows `first:stop`.
    """

    group: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    first: np.ndarray
    stop: np.ndarray
    row: np.ndarray

    def take(self, indexer: np.ndarray) -> _Seeds:
        return _Seeds(*(column[indexer] for column in self))


@dataclass(frozen=True)
class _SeedSearch(RepeatSearch):
    order = ("id",)

    def units(self, texts: RaggedArray) -> RaggedArray:
        words, vocab = TokenizedTexts(texts).numbered()
        hashes = np.frombuffer(
            b"".join(map(xxh3_64_digest, vocab.to_numpy(False))), np.uint64
        )
        return RaggedArray(hashes[words.values], words.offsets)

    def excerpts(self, texts: RaggedArray, spans: Spans) -> RaggedArray:
        return texts.slices(*_to_byte_ranges(TokenizedTexts(texts), spans))

    def search(self, pieces: pa.RecordBatch) -> Spans:
        """Find duplicate spans by extending each seed against only the earliest seed in its group.

        This avoids an all-pairs comparison. A window that does not match this reference seed may
        still equal another that diverges from it at the same position with the same word. Such
        windows form a new group, whose seed is extended to include that word.
        """
        words, vocab = TokenizedTexts(RaggedArray.of_bytes(pieces["text"])).numbered()
        ids = pieces["id"].to_numpy()
        anchors = winnow(words, self.window, self.anchors[0])
        # Seeds start empty, so extension also verifies the anchor words in case of hash collisions.
        seeds = _Seeds(
            anchors.key,
            anchors.at,
            anchors.at,
            anchors.first,
            anchors.stop,
            anchors.row,
        )
        matches = [seeds.take(slice(0))]
        while len(seeds.row):
            seeds = seeds.take(np.lexsort((seeds.row, seeds.group)))
            is_group_start = is_run_start(seeds.group)
            group_idx = is_group_start.cumsum() - 1
            ref_seeds = seeds.take(np.flatnonzero(is_group_start)[group_idx])
            begin = seeds.begin - _compute_match_extension(words, seeds, ref_seeds, -1)
            end = seeds.end + _compute_match_extension(words, seeds, ref_seeds, 1)
            first = np.clip(begin, seeds.first, seeds.stop)
            stop = np.clip(end - self.window + 1, first, seeds.stop)
            is_later = ids[ref_seeds.row] < ids[seeds.row]
            matches.append(
                seeds._replace(first=first, stop=stop).take(is_later & (first < stop))
            )

            left = seeds._replace(begin=begin - 1, stop=first)
            right = seeds._replace(end=end + 1, first=stop)
            unmatched = []
            for side, mismatch_pos in ((left, begin - 1), (right, end)):
                position_key = group_idx * 2 * self.window + mismatch_pos - seeds.begin
                group = position_key * len(vocab) + words.values.take(
                    mismatch_pos, mode="clip"
                )
                unmatched.append(
                    side._replace(group=group).take(side.first < side.stop)
                )
            seeds = _Seeds(*map(np.concatenate, zip(*unmatched)))
        matched = _Seeds(*map(np.concatenate, zip(*matches)))
        row_offset = words.offsets[matched.row]
        return (
            matched.row,
            matched.first - row_offset,
            matched.stop - row_offset + self.window - 1,
        )


def _compute_match_extension(
    words: RaggedArray, seeds: _Seeds, ref_seeds: _Seeds, direction: int
) -> np.ndarray:
    """Count how many more words match each seed's reference, to the left (-1) or right (1)."""

    def get_scan_bounds(batch: _Seeds) -> tuple[np.ndarray, np.ndarray]:
        if direction < 0:
            return batch.begin - 1, batch.begin - words.offsets[batch.row]
        return batch.end, words.offsets[batch.row + 1] - batch.end

    (seed_pos, seed_limit), (ref_pos, ref_limit) = get_scan_bounds(
        seeds
    ), get_scan_bounds(ref_seeds)
    max_length = np.minimum(seed_limit, ref_limit)
    length = np.zeros(len(seed_pos), np.int64)
    active = np.flatnonzero(max_length)
    while len(active):
        offset = direction * length[active]
        is_match = (
            words.values[seed_pos[active] + offset]
            == words.values[ref_pos[active] + offset]
        )
        length[active] += is_match
        active = active[is_match & (length[active] < max_length[active])]
    return length


def _to_byte_ranges(
    words: TokenizedTexts, spans: Spans
) -> tuple[np.ndarray, np.ndarray]:
    row, start, end = spans
    return (
        words.starts[words.offsets[row] + start],
        words.ends[words.offsets[row] + end - 1],
    )


def _remove_spans(single_spaces: bool, texts: RaggedArray, spans: Spans) -> ColumnBatch:
    words = TokenizedTexts(texts)
    data = texts.values.tobytes()
    bounds_by_row = [[start] for start in texts.offsets[:-1].tolist()]
    for row, start, end in zip(spans[0], *_to_byte_ranges(words, spans)):
        bounds_by_row[row] += start, end
    deduped_texts = [
        b"".join(
            data[start:end]
            for start, end in zip(bounds[::2], [*bounds[1::2], text_end])
        )
        for bounds, text_end in zip(bounds_by_row, texts.offsets[1:].tolist())
    ]
    if single_spaces:
        deduped_texts = [b" ".join(text.split()) for text in deduped_texts]
    return {
        "n_words": np.diff(words.offsets),
        "removed": to_span_lists(spans, len(texts)),
        "kept": pa.array(deduped_texts, pa.binary()).view(pa.string()),
    }
