"""Benchmark decontamination of training data, using only built-in Spark functions.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. An item's
windows are its n-grams of `window` words; a shorter item is one window, or none if it has no words.
"""

from __future__ import annotations

import math
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    broadcast,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from cupel.llm.corpus import (
    DOC_KEY_COLUMNS,
    join_on_doc_key,
    pack_rows,
    build_doc_key,
    text_or_empty,
    unpack_rows,
)
from cupel.sources.scratch import materialize

WINDOW = 10
BROADCAST_BYTES = 128 << 20

# Non-alphanumeric ASCII characters.
_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Annotate documents with their matches against the windows of `benchmark` (`item_id`, `text`).

    Adds `n_words`, `hit_words` (sorted, zero-based positions of words covered by a matched window)
    and `items` (distinct ids of the matched items, sorted as strings). Null and empty texts have no
    words. Items that share an id are treated as one. An item with a null id produces hits but is
    omitted from `items`.

    The size of the windows is estimated before broadcasting. If it exceeds `broadcast_bytes`, they
    are hash-partitioned into buckets, and the documents are scanned once per bucket.
    """
    contamination = _compute_contamination(docs, benchmark, window, broadcast_bytes)
    return join_on_doc_key(docs, materialize(contamination, "findings"))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return the rows, unchanged, for which `flag_contamination` finds no hits."""
    contaminated = _compute_contamination(
        docs, benchmark, window, broadcast_bytes
    ).filter(size("hit_words") > 0)
    # Materialize so Spark knows the size and can broadcast a small key set, not shuffle the texts.
    contaminated = materialize(contaminated.select(*DOC_KEY_COLUMNS), "contaminated")
    return unpack_rows(
        pack_rows(docs, *build_doc_key()).join(
            contaminated, list(DOC_KEY_COLUMNS), "left_anti"
        )
    )


def remove_hit_words(text: str = "text", hit_words: str = "hit_words") -> Column:
    """Return a flagged document's text without its hit words and their trailing separators."""
    segments = regexp_extract_all(text, lit(f"[^{_SEPARATORS}]+[{_SEPARATORS}]*"), 0)

    def join_unmatched(segments: Column) -> Column:
        positions = array_except(sequence(lit(0), size(segments) - 1), hit_words)
        return array_join(transform(positions, lambda position: segments[position]), "")

    # Passing the segments through a lambda splits the text once instead of once per word.
    cleaned = concat(
        regexp_extract(text, f"^[{_SEPARATORS}]*", 0),
        transform(array(segments), join_unmatched)[0],
    )
    return when(size(hit_words) > 0, cleaned).otherwise(col(text))


def _split_words() -> Column:
    lowercased = translate(text_or_empty(), ascii_uppercase, ascii_lowercase)
    return array_remove(split(lowercased, f"[{_SEPARATORS}]+"), "").alias("words")


def _window_words() -> Column:
    return F.slice("words", col("start") + 1, col("length"))


def _window_hash(window: int) -> Column:
    """Hash the window's words by index, without copying them into a slice."""
    words = [get("words", col("start") + offset) for offset in range(window)]
    return xxhash64(*[when(col("length") > n, word) for n, word in enumerate(words)])


def _explode_window_starts(df: DataFrame) -> DataFrame:
    """Emit one row per start of a `length`-word window, including start 0 even if no window fits."""
    last_start = greatest(size("words") - col("length"), lit(0))
    return df.withColumn("start", explode(sequence(lit(0), last_start)))


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    items = benchmark.select(
        col("item_id").cast("string").alias("item"), _split_words()
    )
    items = items.withColumn("length", least(size("words"), lit(window))).filter(
        "length > 0"
    )
    return (
        _explode_window_starts(items)
        .groupBy(_window_hash(window).alias("hash"), _window_words().alias("gram"))
        .agg(collect_set("item").alias("items"))
    )


def _find_hits(
    docs: DataFrame, windows: DataFrame, lengths: list[int], window: int
) -> DataFrame:
    """Return the verified matches of `windows`, keeping at least one row per document."""
    doc_words = docs.select(*build_doc_key(), _split_words()).withColumn(
        "length", explode(lit(lengths))
    )
    # A non-equi condition keeps the word check out of the join key, so it runs only on hash matches.
    words_differ = (size("gram") != col("length")) | (_window_words() != col("gram"))
    words_match = when(words_differ, 0).otherwise(1) == 1
    return (
        _explode_window_starts(doc_words)
        .withColumn("n_words", size("words").cast("long"))
        .join(
            broadcast(windows),
            (_window_hash(window) == col("hash")) & words_match,
            "left",
        )
        .filter(col("hash").isNotNull() | (col("start") == 0))
        .select(*DOC_KEY_COLUMNS, "n_words", "start", "length", "items")
    )


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int, broadcast_bytes: int
) -> DataFrame:
    windows = materialize(_build_benchmark_windows(benchmark, window), "benchmark")
    strings = concat("gram", "items")
    row_bytes = 96 + 16 * size(strings) + octet_length(array_join(strings, ""))
    total_bytes, lengths = windows.agg(
        F.sum(row_bytes), collect_set(size("gram"))
    ).first()
    num_buckets = math.ceil((total_bytes or 1) / broadcast_bytes)
    scans = [
        _find_hits(
            docs,
            windows.filter(pmod("hash", num_buckets) == bucket),
            lengths or [window],
            window,
        )
        for bucket in range(num_buckets)
    ]
    if num_buckets > 1:
        scans = [materialize(scan, "hits") for scan in scans]
    hit_positions = sequence("start", col("start") + col("length") - 1)

    def union_hit_arrays(arrays: Column) -> Column:
        collected = collect_set(when(col("items").isNotNull(), arrays))
        return sort_array(array_distinct(flatten(collected)))

    return (
        reduce(DataFrame.unionByName, scans)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            F.max("n_words").alias("n_words"),
            union_hit_arrays(hit_positions).alias("hit_words"),
            union_hit_arrays(col("items")).alias("items"),
        )
    )
