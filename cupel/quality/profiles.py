"""Column profiling: exact statistics, sketch-based approximations and frequent values."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    inline,
    lit,
    stddev_pop,
    struct,
)
from pyspark.sql.types import NumericType, StringType, StructField

from cupel.functions.values import distinct_estimate, finite
from cupel.operators.skew import limit_sketch_partitions, frequent_items
from cupel.sources.datasets import RECORD_TABLES, load


def _aggregate_per_column(
    df: DataFrame, build_aggregates: Callable[[StructField], Mapping[str, Column]]
) -> DataFrame:
    """Return one row of named aggregates per column, computed in a single scan."""
    column_stats = [
        struct(
            lit(column.name).alias("column_name"),
            *[
                agg_expr.alias(name)
                for name, agg_expr in build_aggregates(column).items()
            ],
        )
        for column in df.schema
    ]
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))


def _counts(column: StructField) -> dict[str, Column]:
    return {"row_count": count("*"), "null_count": count("*") - count(column.name)}


def compute_exact_profile(df: DataFrame) -> DataFrame:
    """Compute null and distinct counts, finite numeric statistics and string lengths per column.

    Distinct counts use a separate scan. In a combined aggregation, every distinct value would
    carry the aggregation buffers of all the other statistics through the shuffle.
    """

    def build_aggregates(column: StructField) -> dict[str, Column]:
        finite_value = finite(col(column.name).cast("double"))
        length = F.length(column.name)
        numeric_stats = {
            "min_value": F.min(finite_value),
            "max_value": F.max(finite_value),
            "mean_value": avg(finite_value),
            "stddev_value": stddev_pop(finite_value),
        }
        length_stats = {
            "min_length": F.min(length).cast("bigint"),
            "max_length": F.max(length).cast("bigint"),
        }
        if not isinstance(column.dataType, NumericType):
            numeric_stats = dict.fromkeys(numeric_stats, lit(None).cast("double"))
        if not isinstance(column.dataType, StringType):
            length_stats = dict.fromkeys(length_stats, lit(None).cast("bigint"))
        return _counts(column) | numeric_stats | length_stats

    stats = _aggregate_per_column(df, build_aggregates)
    distinct_counts = _aggregate_per_column(
        df, lambda column: {"distinct_count": count_distinct(column.name)}
    )
    return stats.join(distinct_counts, "column_name").select(
        *stats.columns[:3], "distinct_count", *stats.columns[3:]
    )


def compute_approx_profile(df: DataFrame) -> DataFrame:
    """Compute exact null and approximate distinct counts per column. Only sketches are shuffled."""

    def build_aggregates(column: StructField) -> dict[str, Column]:
        return _counts(column) | {"distinct_estimate": distinct_estimate(column.name)}

    return _aggregate_per_column(limit_sketch_partitions(df), build_aggregates)


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Find non-null values of string `columns` that occur in roughly `share` of rows or more."""

    def build_aggregates(column: StructField) -> dict[str, Column]:
        return {
            "top": frequent_items(col(column.name), share),
            "total_rows": count("*"),
        }

    frequent_values = _aggregate_per_column(
        limit_sketch_partitions(df.select(*columns)), build_aggregates
    )
    return frequent_values.select(
        "column_name", inline("top").alias("key_value", "estimated_rows"), "total_rows"
    )


def dq_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact statistical profile of every column of the order records."""
    return compute_exact_profile(load(spark, data_dir, "order_records"))


def approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all record tables cheaply, with approximate distinct counts."""
    profiles = [
        compute_approx_profile(load(spark, data_dir, name)).select(
            lit(name).alias("table_name"), "*"
        )
        for name in RECORD_TABLES
    ]
    return reduce(DataFrame.union, profiles)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys in the order feed, such as those from a stuck producer or a shared account.

    Keys in at least 1% of rows are always reported; keys in less than 0.5% never are.
    """
    orders = load(spark, data_dir, "order_records")
    return find_frequent_values(orders, ["order_id", "customer_id"], share=0.0075)
