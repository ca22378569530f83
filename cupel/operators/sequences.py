"""Ordered per-key window operations that never send an entire hot key to one task.

Ordinary keys need one shuffle and a standard window. Hot keys are first processed in blocks, and
only the rows at block boundaries are then colocated to merge the results across blocks.

Both operators first group by `keys` and `order`, computing the remaining columns from the
aggregates in `values`. For hot keys, this aggregation happens before the first shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    greatest,
    lag,
    last,
    lead,
    lit,
    row_number,
    size,
    struct,
    when,
)

from cupel.operators.skew import split_hot_keys


def _aggregate_by_key(
    df: DataFrame, group_by: Sequence[str], values: Mapping[str, Column]
) -> DataFrame:
    return df.groupBy(*group_by).agg(
        *[value.alias(name) for name, value in values.items()]
    )


def with_history(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, Column],
    remember: Column,
    depth: int = 1,
    keep: Column | None = None,
) -> DataFrame:
    """Add `history`: the non-null `remember` values of up to `depth` preceding rows, oldest first.

    `keep` filters the result and may refer to `history`. Passing it here lets hot-key rows be
    filtered out one shuffle earlier.
    """
    keep = lit(True) if keep is None else keep

    def collect_history(*partition_by: str) -> Column:
        lookback_window = (
            Window.partitionBy(*partition_by).orderBy(*order).rowsBetween(-depth, -1)
        )
        return collect_list(remember).over(lookback_window)

    split = split_hot_keys(df, keys, order[0])
    ordinary_df = _aggregate_by_key(
        split.ordinary.repartition(*keys), [*keys, *order], values
    )
    ordinary_df = ordinary_df.withColumn("history", collect_history(*keys)).filter(keep)
    if split.hot is None:
        return ordinary_df

    # A block's first rows have incomplete history; the rest comes from the last rows of earlier blocks.
    is_incomplete = size("history") < depth
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    is_boundary = is_incomplete | lead("_block", depth).over(block_window).isNull()
    hot_df = (
        _aggregate_by_key(split.hot, [*keys, *order], values)
        .withColumn("_block", split.block)
        .withColumn("history", collect_history(*keys, "_block"))
        .withColumn("_inside", when(~is_boundary, col("_block")))
        .filter(col("_inside").isNull() | keep)
        .withColumn(
            "history",
            when(is_incomplete, collect_history(*keys, "_inside")).otherwise(
                col("history")
            ),
        )
        .filter(keep)
    )
    return ordinary_df.union(hot_df.select(*ordinary_df.columns))


def compute_state_runs(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Mapping[str, Column],
    state: Column,
) -> DataFrame:
    """Return one row per run of a key's consecutive rows with the same `state` (null-safe).

    Each row has the keys, the run's `number` (1-based per key), its `length`, and three structs of
    the `order` and `values` columns: its `first` row, its `last` row and the row `following` it,
    which is null for the key's last run.
    """
    row = struct(*order, *values)

    def build_single_row_runs(
        subset_df: DataFrame, *extra_columns: Column
    ) -> DataFrame:
        return _aggregate_by_key(subset_df, [*keys, *order], values).select(
            *keys,
            *order,
            *extra_columns,
            struct(state.alias("value")).alias("state"),
            row.alias("first"),
            row.alias("last"),
            when(lit(False), row).alias("following"),
            lit(1).alias("length"),
        )

    columns = [*keys, "number", "length", "first", "last", "following"]
    split = split_hot_keys(df, keys, order[0])
    ordinary_df = _merge_adjacent_runs(
        build_single_row_runs(split.ordinary.repartition(*keys)), keys, order
    )
    if split.hot is None:
        return ordinary_df.select(*columns)
    hot_df = build_single_row_runs(split.hot, split.block.alias("_block"))
    hot_df = _merge_runs_across_blocks(
        _merge_adjacent_runs(hot_df, [*keys, "_block"], order), keys, order
    )
    return ordinary_df.select(*columns).union(hot_df.select(*columns))


def _merge_adjacent_runs(
    partial_runs: DataFrame, partition_by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Merge each partial run whose `following` is null with the next one if their states match.

    Only rows that start a run are kept. Each is first annotated with the end of the previous run
    and the end of the window partition, so a single sort is enough.
    """
    window = Window.partitionBy(*partition_by).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    open_run_state = when(col("following").isNull(), col("state"))
    run_starts = partial_runs.withColumns(
        {
            "_starts": ~col("state").eqNullSafe(lag(open_run_state).over(window)),
            "_prior_last": lag("last").over(window),
            "_prior_following": coalesce(lag("following").over(window), "first"),
            "_prior_length": F.sum("length").over(running_window) - col("length"),
            "_final_last": last("last").over(full_window),
            "_final_following": last("following").over(full_window),
            "_final_length": F.sum("length").over(full_window),
        }
    ).filter("_starts")

    def get_run_end_value(name: str) -> Column:
        return coalesce(lead(f"_prior_{name}").over(window), f"_final_{name}")

    return run_starts.withColumns(
        {
            "number": row_number().over(window).cast("bigint"),
            "last": get_run_end_value("last"),
            "following": get_run_end_value("following"),
            "length": get_run_end_value("length") - col("_prior_length"),
        }
    )


def _merge_runs_across_blocks(
    block_runs: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Merge runs that span block boundaries, and renumber all runs per key."""
    is_interior = (col("number") > 1) & col("following").isNotNull()
    partial_runs = block_runs.withColumns(
        {"_place": col("number"), "_inside": when(is_interior, col("_block"))}
    )
    merged_runs = _merge_adjacent_runs(partial_runs, [*keys, "_inside"], order)

    # Boundary runs are now numbered among themselves. A block's last run, at position p, also follows
    # p - 2 interior runs; its per-key number gives the offset for all runs that start in its block.
    boundary_window = Window.partitionBy(*keys, "_inside").orderBy("number")
    prior_interior_count = F.sum(greatest(col("_place") - 2, lit(0))).over(
        boundary_window
    )
    offset = when(
        col("_inside").isNull(), col("number") + prior_interior_count - col("_place")
    )
    block_offset = F.max("_shift").over(Window.partitionBy(*keys, "_block"))
    return merged_runs.withColumn("_shift", offset).withColumn(
        "number", col("_place") + block_offset
    )
