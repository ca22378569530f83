"""Exact order statistics for groups of any size.

Spark's exact `percentile` and `median` hold a whole group in one task's memory. This module
pre-aggregates duplicate values and ranks each hot key in range-partitioned blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from cupel.functions.values import integer_divide
from cupel.operators.skew import split_hot_keys


def _with_cumulative_ranks(
    counts: DataFrame, partition_by: Sequence[str], order_by: str
) -> DataFrame:
    window = Window.partitionBy(*partition_by).orderBy(order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "rank": F.sum("copies").over(running_window),
            "total": F.sum("copies").over(full_window),
        }
    )


def compute_value_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *extra_aggs: Column,
    small_groups: bool = False,
) -> DataFrame:
    """Return one ranked row per group and distinct value of `value_col`, with any `extra_aggs`.

    `copies` is the value's frequency, `rank` the cumulative count up to and including it, and
    `total` the count of all values in the group. Null gets a row but is not counted.

    Set `small_groups` if most groups have few duplicate values. Pre-aggregating before
    repartitioning by key would then only add a shuffle.
    """
    value_count = count(value_col).alias("copies")

    split = split_hot_keys(df, keys, value_col)
    ordinary_df = split.ordinary.repartition(*keys) if small_groups else split.ordinary
    ordinary_df = _with_cumulative_ranks(
        ordinary_df.groupBy(*keys, value_col).agg(value_count, *extra_aggs),
        keys,
        value_col,
    )
    if split.hot is None:
        return ordinary_df

    # Wrap the join key in a struct to make the join null-safe.
    block_key = struct(*keys, "_block").alias("_piece")
    counts = (
        split.hot.groupBy(*keys, value_col)
        .agg(value_count, *extra_aggs)
        .withColumn("_block", split.block)
    )
    block_counts = counts.groupBy(*keys, "_block").agg(F.sum("copies").alias("copies"))
    block_offsets = _with_cumulative_ranks(block_counts, keys, "_block").select(
        block_key, (col("rank") - col("copies")).alias("_before"), "total"
    )
    local_ranks = _with_cumulative_ranks(
        counts.select("*", block_key), ["_piece"], value_col
    ).drop("total")
    hot_df = local_ranks.join(block_offsets, "_piece").withColumn(
        "rank", col("rank") + col("_before")
    )
    return ordinary_df.union(hot_df.select(*ordinary_df.columns))


def _value_at_rank(value_col: str, rank: Column) -> Column:
    return F.min(when(col("rank") >= rank, col(value_col)))


def quantile(value_col: str, numerator: int, denominator: int) -> Column:
    """Aggregate `compute_value_ranks` rows to the value at rank `ceil(total * numerator / denominator)`."""
    return _value_at_rank(
        value_col,
        integer_divide(col("total") * numerator + (denominator - 1), denominator),
    )


def median(value_col: str) -> Column:
    """Aggregate `compute_value_ranks` rows to the middle value, or the mean of the middle two."""
    return (
        quantile(value_col, 1, 2) / 2
        + _value_at_rank(value_col, integer_divide(col("total"), 2) + 1) / 2
    )
