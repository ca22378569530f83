"""Distribution drift detection and outlier bounds for order amounts."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    ln,
    sqrt,
    struct,
    to_date,
    trunc,
    var_pop,
)

from cupel.functions.values import is_finite
from cupel.operators.ranks import quantile, compute_value_ranks
from cupel.operators.skew import find_hot_keys, salted_left_join
from cupel.schemas import INGESTED_AT
from cupel.sources.datasets import load
from cupel.sources.scratch import materialize


def compute_weekly_drift(
    baseline: DataFrame,
    incoming: DataFrame,
    num_bins: int = 10,
    psi_threshold: float = 0.1,
) -> DataFrame:
    """Compute the weekly population stability index (PSI) of finite amounts against the baseline.

    Bin edges are exact quantiles of the baseline. Bin counts use add-one smoothing, so that an
    empty bin does not make the index infinite.
    """
    amounts = baseline.filter(is_finite("amount")).select(
        "amount", lit(0).alias("everything")
    )
    quantile_exprs = [
        struct(quantile("amount", i, num_bins), quantile("rank", i, num_bins))
        for i in range(1, num_bins + 1)
    ]
    upper_edges, ranks = zip(
        *compute_value_ranks(amounts, ["everything"], "amount")
        .agg(*quantile_exprs)
        .collect()[0]
    )
    ranks = [rank or 0 for rank in ranks]
    expected = [
        (end - start + 1) / (ranks[-1] + num_bins)
        for start, end in pairwise([0, *ranks])
    ]

    binned_df = incoming.filter(is_finite("amount") & lit(ranks[-1] > 0)).select(
        trunc(to_date(INGESTED_AT), "week").alias("week_start"),
        sum((col("amount") > lit(edge)).cast("int") for edge in upper_edges[:-1]).alias(
            "bin"
        ),
    )

    def compute_psi_term(bin_index: int) -> Column:
        actual = (count_if(col("bin") == bin_index) + 1) / (count("*") + num_bins)
        return (actual - expected[bin_index]) * ln(actual / expected[bin_index])

    weekly_psi = binned_df.groupBy("week_start").agg(
        count("*").alias("row_count"),
        sum(map(compute_psi_term, range(num_bins))).alias("psi"),
    )
    return weekly_psi.withColumn("drifted", col("psi") > psi_threshold)


def _compute_weighted_stats(value_counts: DataFrame) -> DataFrame:
    """Compute the min, max, mean and standard deviation per `group`, weighted by `count`.

    Spark's variance is numerically stable but takes no weights, so it is computed over values of
    equal frequency and then pooled. A group of n rows has fewer than sqrt(2n) distinct frequencies.
    """
    group_columns = ["group", "rounds", "first_count"]
    stats_by_frequency = value_counts.groupBy(*group_columns, "count").agg(
        F.min("value").alias("least"),
        F.max("value").alias("most"),
        F.sum("count").alias("weight"),
        avg("value").alias("centre"),
        var_pop("value").alias("variance"),
    )
    weight = col("weight")
    subgroup_mean = col("centre")
    window = Window.partitionBy("group")
    sum_of_squares = weight * (col("variance") + (subgroup_mean - col("mean")) ** 2)
    return (
        stats_by_frequency.withColumn(
            "mean",
            F.sum(weight * subgroup_mean).over(window) / F.sum(weight).over(window),
        )
        .groupBy(*group_columns, "mean")
        .agg(
            F.min("least").alias("least"),
            F.max("most").alias("most"),
            F.sum(weight).alias("kept_count"),
            sqrt(F.sum(sum_of_squares) / F.sum(weight)).alias("deviation"),
        )
        .withColumn("first_count", coalesce("first_count", "kept_count"))
    )


def compute_trimmed_bounds(
    df: DataFrame, group_col: str, value_col: str, num_stddevs: float = 5
) -> DataFrame:
    """Compute per-group bounds of mean +/- `num_stddevs` standard deviations, with sigma clipping.

    Values outside the bounds are dropped and the bounds recomputed until no outliers remain.
    The table is scanned once, to count each distinct value. The retained values always form a
    contiguous range, so only one row of state per group is needed between iterations.
    """
    value, min_value, max_value, kept_count = map(
        col, ("value", "least", "most", "kept_count")
    )
    margin = num_stddevs * col("deviation")

    def is_outlier(candidate: Column) -> Column:
        return F.abs(candidate - col("mean")) > margin

    # Wrap the group in a struct to make the join key null-safe.
    value_counts = df.filter(is_finite(value_col)).groupBy(
        struct(group_col).alias("group"), col(value_col).alias("value")
    )
    value_counts = materialize(value_counts.count(), "value-counts")
    hot_keys = find_hot_keys(value_counts, "group")
    has_outliers = (min_value < max_value) & (
        is_outlier(min_value) | is_outlier(max_value)
    )
    initial_state = {"rounds": lit(0), "first_count": lit(None).cast("bigint")}

    bounds = materialize(
        _compute_weighted_stats(value_counts.withColumns(initial_state)), "value-bounds"
    )
    while not (unconverged_df := bounds.filter(has_outliers)).isEmpty():
        trimmed_df = (
            salted_left_join(
                value_counts, unconverged_df, "group", hot_keys, spread_by="value"
            )
            .filter(value.between(min_value, max_value) & ~is_outlier(value))
            .withColumn("rounds", col("rounds") + 1)
        )
        bounds = materialize(
            bounds.filter(~has_outliers).union(_compute_weighted_stats(trimmed_df)),
            "value-bounds",
        )
    return bounds.select(
        "group.*",
        "rounds",
        kept_count,
        (col("first_count") - kept_count).alias("outlier_count"),
        col("mean").alias(f"mean_{value_col}"),
        (col("mean") - margin).alias("lower_bound"),
        (col("mean") + margin).alias("upper_bound"),
    )


def dq_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the weekly drift of incoming amounts from the stored distribution."""
    stored_orders = load(spark, data_dir, "stored_orders")
    return compute_weekly_drift(stored_orders, load(spark, data_dir, "order_records"))


def dq_amount_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive range-check bounds per status, trimming outliers that would otherwise widen them."""
    return compute_trimmed_bounds(
        load(spark, data_dir, "stored_orders"), "status", "amount"
    )
