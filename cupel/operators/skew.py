"""Detect hot keys and distribute their rows across tasks to mitigate data skew.

Sketches only guide partitioning. A poor estimate affects load balance, never correctness.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    count,
    explode,
    get,
    lit,
    percentile_approx,
    pmod,
    sequence,
    split,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, DoubleType

from cupel.session import shuffle_partitions

MAX_SPLITS = 2_000
MAX_PARTIAL_SKETCHES = 4_000
MAX_KEY_ROWS = 2_000_000
_SAMPLES_PER_LARGE_KEY = 200


def get_split_count(rows: DataFrame) -> int:
    """Return the number of splits. A key is hot if its row count exceeds one split or `MAX_KEY_ROWS`."""
    return min(4 * shuffle_partitions(rows.sparkSession), MAX_SPLITS)


def limit_sketch_partitions(rows: DataFrame) -> DataFrame:
    """Cap the partition count, since one task merges a group's sketches from all partitions."""
    return rows.coalesce(MAX_PARTIAL_SKETCHES)


def compute_sketches(rows: DataFrame, *aggs: Column) -> Row:
    """Compute fixed-size aggregates over all rows in a single scan."""
    return limit_sketch_partitions(rows).agg(*aggs).collect()[0]


def frequent_items(value: Column, share: float) -> Column:
    """Aggregate to the `item` and estimated `count` of values in roughly `share` or more of the rows.

    Nulls are excluded. The count error is less than a third of `share` times the number of rows.
    """
    max_items = int(2 / share)
    top_items = call_function("approx_top_k", value, lit(max_items), lit(4 * max_items))
    min_count = share * count("*")
    return F.filter(
        top_items,
        lambda entry: entry["item"].isNotNull() & (entry["count"] >= min_count),
    )


def hot_key_hashes(keys: Sequence[str], num_splits: int) -> Column:
    """Aggregate to the hashes of the hot keys. Null keys are hashed like any other."""
    return frequent_items(xxhash64(*keys), 1 / num_splits)["item"]


def sketch_hot_keys(rows: DataFrame, keys: Sequence[str], *extra_aggs: Column) -> tuple:
    """Return the hot key hashes, followed by the results of `extra_aggs` from the same scan.

    In a large table, a key can overload one task yet be too infrequent for the sketch to detect.
    Such keys are counted in a small sample; there is at most about one per `MAX_KEY_ROWS` rows.
    """
    num_splits = get_split_count(rows)
    row_count, hashes, *extra_results = compute_sketches(
        rows, count("*"), hot_key_hashes(keys, num_splits), *extra_aggs
    )
    if row_count > num_splits * MAX_KEY_ROWS:
        fraction = min(_SAMPLES_PER_LARGE_KEY / MAX_KEY_ROWS, 1.0)
        sample_counts = rows.sample(fraction, seed=0).groupBy(xxhash64(*keys)).count()
        large_keys = sample_counts.filter(
            col("count") >= fraction * MAX_KEY_ROWS
        ).collect()
        hashes = sorted({*hashes, *(key_hash for key_hash, _ in large_keys)})
    return hashes, *extra_results


def find_hot_keys(rows: DataFrame, key: str) -> list[int]:
    return sketch_hot_keys(rows, [key])[0]


def _array_literal(values: Sequence[str], value_type: DataType) -> Column:
    """Build a constant array of any length from a single literal."""
    return split(lit(",".join(values)), ",").cast(ArrayType(value_type))


def quantile_boundaries(column: str, num_splits: int) -> Column:
    """Aggregate to the boundaries that split `column` evenly, as strings so any type round-trips."""
    percentiles = _array_literal(
        [str(i / num_splits) for i in range(1, num_splits + 1)], DoubleType()
    )
    boundaries = percentile_approx(column, percentiles, max(1_000, 4 * num_splits))
    return F.slice(boundaries, 1, num_splits - 1).cast("array<string>")


def block_number(
    value: Column, boundaries: Sequence[str] | None, value_type: DataType
) -> Column:
    """Count the ascending `boundaries` below `value` using binary search. Returns 0 for null."""
    if not boundaries:
        return lit(0)
    boundary_array = _array_literal(boundaries, value_type)
    steps = lit([2**power for power in reversed(range(len(boundaries).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(boundary_array, index + step - 1) < value, index + step
        ).otherwise(index)

    return aggregate(steps, lit(0), advance)


@dataclass(frozen=True)
class HotKeySplit:
    """Ordinary-key rows, hot-key rows (if any), and the block number expression for hot-key rows."""

    ordinary: DataFrame
    hot: DataFrame | None = None
    block: Column | None = None


def split_hot_keys(rows: DataFrame, keys: Sequence[str], order: str) -> HotKeySplit:
    """Split rows into ordinary and hot keys for per-key processing sorted by `order`.

    Blocks are quantile ranges of `order`, so they stay small even if a hot key's rows all arrive
    in one burst.
    """
    hashes, boundaries = sketch_hot_keys(
        rows, keys, quantile_boundaries(order, get_split_count(rows))
    )
    if not hashes:
        return HotKeySplit(rows)
    is_hot = xxhash64(*keys).isin(hashes)
    block = block_number(col(order), boundaries, rows.schema[order].dataType)
    return HotKeySplit(rows.filter(~is_hot), rows.filter(is_hot), block)


def salted_left_join(
    facts: DataFrame, details: DataFrame, key: str, hot: Sequence[int], spread_by: str
) -> DataFrame:
    """Left-join `facts` with `details`, which must be unique on `key`, salting the `hot` keys.

    Adaptive query execution cannot split a skewed join whose other side comes directly from an
    aggregation, as a table of latest versions does. The salt is a hash of the column `spread_by`,
    so a retried task sends each row to the same partition.
    """
    if not hot:
        return facts.join(details, key, "left")
    num_splits = max(get_split_count(facts), shuffle_partitions(facts.sparkSession))
    num_salts = when(xxhash64(key).isin(*hot), num_splits).otherwise(1)
    salted_facts = facts.withColumn("_salt", pmod(F.hash(spread_by), num_salts))
    replicated_details = details.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_facts.join(replicated_details, [key, "_salt"], "left").drop("_salt")
