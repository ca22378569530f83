"""Co-locate identical windows of a corpus in the same task without shuffling every window.

Texts are split into overlapping *pieces*: runs of windows that select the same winnowed anchor.
Identical windows always lie in pieces with the same anchor, so anchors are processed independently.

1. Pieces are first shuffled as digests. The only occurrence of an anchor cannot be a duplicate.
2. Identical pieces are deduplicated to the earliest one, within each batch and again after the
   shuffle. So a passage costs the same to search whether two documents share it or a billion.
3. The distinct pieces of an anchor are joined with their text and searched together.
4. A skewed anchor with too many distinct pieces has them split again on a longer anchor.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import ClassVar

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, rank, struct
from pyspark.sql.types import StructType
from xxhash import xxh3_64_digest

from cupel.llm.arrays import RaggedArray, is_run_start
from cupel.llm.corpus import (
    DOC_KEY_COLUMNS,
    pack_rows,
    bytes_or_empty,
    build_doc_key,
    unpack_rows,
)
from cupel.llm.tasks import (
    ColumnBatch,
    split_batches,
    map_partitions,
    rebatch_by_key,
    with_computed_columns,
)
from cupel.llm.winnowing import winnow
from cupel.session import shuffle_partitions
from cupel.sources.scratch import materialize

# A text is a document or, after a split, a piece of one that starts at unit `origin`.
_TEXT_KEY_COLUMNS = (*DOC_KEY_COLUMNS, "origin")
_TEXT_KEY_SCHEMA = "id long, version long, origin int"
# Periodic text never changes anchor, so its pieces are capped at this many windows.
_MAX_WINDOWS = 256

Spans = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class RepeatSearch(ABC):
    """Base class for finding all windows of `window` units that also occur earlier in a corpus.

    `anchors` are ascending anchor lengths, the last equal to `window`. Anchors with more than
    `max_pieces` pieces are split, and tasks search about `block_bytes` at a time. These three
    settings do not affect results.
    """

    window: int
    anchors: Sequence[int]
    max_pieces: int
    block_bytes: int

    # Sort columns that determine which of two pieces is earlier.
    order: ClassVar[tuple[str, ...]]

    @abstractmethod
    def units(self, texts: RaggedArray) -> RaggedArray:
        """Encode the texts as one number per unit, with equal units always encoded the same."""

    @abstractmethod
    def excerpts(self, texts: RaggedArray, spans: Spans) -> RaggedArray:
        """Extract the bytes of each span, given as its row, start unit and end unit."""

    @abstractmethod
    def search(self, pieces: pa.RecordBatch) -> Spans:
        """Return spans covering exactly the repeated windows. `pieces` is sorted earliest first."""

    def repeats(self, docs: DataFrame) -> DataFrame:
        """Return the document key, `start` and `end` of repeated spans, which may overlap."""
        texts = docs.select(
            *build_doc_key(), lit(0).alias("origin"), bytes_or_empty().alias("text")
        )
        spans, shards = [], []
        for anchor_length in self.anchors:
            shared = materialize(self._shared_pieces(texts, anchor_length), "pieces")
            start = col("origin") + col("start")
            spans.append(
                shared.where("copy").select(
                    *DOC_KEY_COLUMNS,
                    start.alias("start"),
                    (start + col("size")).alias("end"),
                )
            )
            pieces = materialize(
                self._fetch(texts, shared.where("NOT copy")), "excerpts"
            )
            key_counts = pieces.groupBy("key").count()
            skewed_keys = key_counts.where(col("count") > self.max_pieces).select("key")
            if anchor_length == self.window or skewed_keys.isEmpty():
                shards.append(pieces)
                break
            skewed_keys = materialize(skewed_keys, "anchors")
            shards.append(pieces.join(skewed_keys, "key", "left_anti"))
            texts = pieces.join(skewed_keys, "key", "left_semi").drop("key")
        # Searching costs far more per byte than AQE assumes when it coalesces partitions.
        num_partitions = shuffle_partitions(docs.sparkSession)
        candidates = reduce(DataFrame.unionByName, shards).repartition(
            num_partitions, "key"
        )
        candidates = candidates.sortWithinPartitions("key")
        matches = map_partitions(
            candidates, self._search, "id long, version long, start int, end int"
        )
        return reduce(DataFrame.unionByName, spans, matches)

    def remove(
        self,
        docs: DataFrame,
        remove_spans: Callable[[RaggedArray, Spans], ColumnBatch],
        schema: str,
    ) -> DataFrame:
        """Add the columns `remove_spans` computes from the texts and their merged repeat spans."""
        spans = _collect_per_text(
            self.repeats(docs), DOC_KEY_COLUMNS, ["start", "end"], "spans"
        )
        rows = pack_rows(docs, *build_doc_key()).join(
            spans, list(DOC_KEY_COLUMNS), "left"
        )

        def process_batch(texts: pa.Array, spans: pa.Array) -> ColumnBatch:
            return remove_spans(RaggedArray.of_bytes(texts), _merge_spans(spans))

        rows = with_computed_columns(
            rows, process_batch, schema, bytes_or_empty("row.text"), col("spans")
        )
        return unpack_rows(rows, *StructType.fromDDL(schema).names)

    def _shared_pieces(self, texts: DataFrame, anchor_length: int) -> DataFrame:
        """Return the pieces that duplicate an earlier one (`copy`) or need to be searched."""
        pieces = map_partitions(
            texts,
            partial(self._digests, anchor_length),
            f"{_TEXT_KEY_SCHEMA}, start int, size int, key long, digest long, salt long, "
            "copy boolean, contested boolean",
        )
        key_window = (
            Window.partitionBy("key", "salt")
            .orderBy("digest", *self.order)
            .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        digests_differ = F.min("digest").over(key_window) != F.max("digest").over(
            key_window
        )
        pieces = pieces.withColumns(
            {
                "contested": F.max("contested").over(key_window) | digests_differ,
                "alone": count("*").over(key_window) == 1,
            }
        ).where("copy OR contested OR NOT alone")
        is_duplicate = (
            rank().over(
                Window.partitionBy("key", "salt", "digest").orderBy(*self.order)
            )
            > 1
        )
        pieces = pieces.withColumn("copy", col("copy") | is_duplicate).where(
            "copy OR contested"
        )
        return pieces.select(*_TEXT_KEY_COLUMNS, "start", "size", "key", "copy")

    def _digests(
        self, anchor_length: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[ColumnBatch]:
        for batch in filter(len, batches):
            parts = [
                self._cut(texts, anchor_length) for texts in split_batches([batch])
            ]
            pieces = self._combine(pd.concat(parts, ignore_index=True))
            yield {name: column.to_numpy() for name, column in pieces.items()}

    def _cut(self, texts: pa.RecordBatch, anchor_length: int) -> pd.DataFrame:
        units = self.units(RaggedArray.of_bytes(texts["text"]))
        anchors = winnow(units, self.window, anchor_length)
        starts = anchors.first - units.offsets[anchors.row]
        is_piece_start = is_run_start(anchors.row, anchors.key, starts // _MAX_WINDOWS)
        first_indices = np.flatnonzero(is_piece_start)
        last_indices = np.flatnonzero(np.roll(is_piece_start, -1))
        begin = anchors.first[first_indices]
        end = anchors.stop[last_indices] + self.window - 1
        data = units.values.tobytes()
        itemsize = units.values.itemsize
        byte_ranges = zip((begin * itemsize).tolist(), (end * itemsize).tolist())
        digests = b"".join(
            [xxh3_64_digest(data[low:high]) for low, high in byte_ranges]
        )
        return pd.DataFrame(
            {
                **{
                    name: texts[name].to_numpy()[anchors.row[first_indices]]
                    for name in _TEXT_KEY_COLUMNS
                },
                "start": starts[first_indices].astype(np.int32),
                "size": (end - begin).astype(np.int32),
                "key": anchors.key[first_indices],
                "digest": np.frombuffer(digests, np.int64),
                "salt": 0,
                "copy": False,
                # A piece that contains its anchor twice may have internal repeats.
                "contested": (last_indices > first_indices) & ("start" in self.order),
            }
        )

    def _combine(self, pieces: pd.DataFrame) -> pd.DataFrame:
        """Flag duplicates within a batch, and salt all but one distinct piece of each anchor."""
        sort_columns = list(self.order)
        shared = pieces[pieces["key"].duplicated(keep=False)]
        is_duplicate_row = shared.duplicated([*_TEXT_KEY_COLUMNS, "start"])
        shared = shared[~is_duplicate_row].sort_values(sort_columns)
        earliest = shared.groupby(["key", "digest"], sort=False)[
            sort_columns
        ].transform("first")
        is_copy = (shared[sort_columns] != earliest).any(axis=1)
        digest_differs = shared["digest"] != shared.groupby("key", sort=False)[
            "digest"
        ].transform("first")
        needs_search = (
            (shared["contested"] | digest_differs)
            .groupby(shared["key"], sort=False)
            .transform("max")
        )
        row_salt = shared["id"] ^ shared["version"] ^ shared["start"]
        salt = np.where(is_copy, row_salt, shared["digest"] * digest_differs)
        for name, values in (
            ("copy", is_copy),
            ("contested", needs_search),
            ("salt", salt),
        ):
            pieces.loc[shared.index, name] = values
        return (
            pieces.drop(is_duplicate_row.index[is_duplicate_row])
            if is_duplicate_row.any()
            else pieces
        )

    def _fetch(self, texts: DataFrame, pieces: DataFrame) -> DataFrame:
        pieces_by_text = _collect_per_text(
            pieces, _TEXT_KEY_COLUMNS, ["key", "start", "size"], "wanted"
        )
        schema = f"{_TEXT_KEY_SCHEMA}, key long, text binary"
        return map_partitions(
            texts.join(pieces_by_text, list(_TEXT_KEY_COLUMNS)), self._excerpt, schema
        )

    def _excerpt(self, batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for texts in split_batches(map(_drop_consecutive_duplicates, batches)):
            row, key, start, size = _flatten_struct_lists(texts["wanted"])
            excerpts = self.excerpts(
                RaggedArray.of_bytes(texts["text"]), (row, start, start + size)
            )
            yield {
                **{name: texts[name].take(row) for name in DOC_KEY_COLUMNS},
                "origin": texts["origin"].to_numpy()[row] + start,
                "key": key,
                "text": excerpts.to_binary(),
            }

    def _search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
        for block in rebatch_by_key(batches, "key", self.block_bytes):
            block = _drop_consecutive_duplicates(
                block.sort_by([(name, "ascending") for name in _TEXT_KEY_COLUMNS])
            )
            row, start, end = self.search(block)
            origin = block["origin"].to_numpy()[row]
            doc_keys = {name: block[name].take(row) for name in DOC_KEY_COLUMNS}
            yield {**doc_keys, "start": origin + start, "end": origin + end}


def _collect_per_text(
    rows: DataFrame, key_columns: Sequence[str], fields: Sequence[str], name: str
) -> DataFrame:
    """Group by `key_columns` and collect the distinct `fields` into the array column `name`.

    The result is materialized so that a join with it can split the skewed partition of a heavily
    duplicated text.
    """
    return materialize(
        rows.groupBy(*key_columns).agg(collect_set(struct(*fields)).alias(name)), name
    )


def _drop_consecutive_duplicates(texts: pa.RecordBatch) -> pa.RecordBatch:
    """Drop rows that have the same text key as the previous row."""
    return texts.filter(
        is_run_start(*(texts[name].to_numpy() for name in _TEXT_KEY_COLUMNS))
    )


def _flatten_struct_lists(lists: pa.Array) -> list[np.ndarray]:
    """Flatten struct lists into row indices and one array per field. Null lists count as empty."""
    rows = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
    return [
        rows,
        *(field.to_numpy().astype(np.int64) for field in lists.flatten().flatten()),
    ]


def _merge_spans(span_lists: pa.Array) -> Spans:
    """Sort each row's spans and merge those that overlap or are adjacent."""
    row, start, end = _flatten_struct_lists(span_lists)
    start = np.sort(row << 32 | start)
    end = np.sort(row << 32 | end)
    is_span_start = start > np.append(-1, end)[:-1]
    start = start[is_span_start]
    end = end[np.roll(is_span_start, -1)]
    return start >> 32, start & 0xFFFFFFFF, end & 0xFFFFFFFF


def to_span_lists(spans: Spans, num_rows: int) -> pa.Array:
    """Convert spans sorted by row into one list of (`start`, `end`) structs per row."""
    row, start, end = (column.astype(np.int32) for column in spans)
    entries = pa.StructArray.from_arrays([start, end], ["start", "end"])
    return pa.ListArray.from_arrays(
        np.searchsorted(row, np.arange(num_rows + 1)), entries
    )
