"""Sales reports over the Silver orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
    row_number,
    trunc,
    try_divide,
    unix_date,
    when,
)

from cupel.functions.times import is_valid_epoch
from cupel.functions.values import finite, is_finite, sum_or_zero
from cupel.operators.ranks import median, compute_value_ranks
from cupel.operators.skew import limit_sketch_partitions
from cupel.plans.gold import order_day, aggregate_sales
from cupel.sources.datasets import load
from cupel.sources.scratch import materialize
from cupel.sources.table import write_scratch_table


def customer_sales(orders: DataFrame) -> DataFrame:
    """Return order counts and the sum, exact median and share of completed amounts per customer."""
    is_completed = col("status") == "COMPLETED"
    orders = orders.withColumn("earned", when(is_completed, finite("amount")))
    metrics = {
        "order_count": count("*"),
        "completed_orders": count_if(is_completed),
        "cancelled_orders": count_if(col("status") == "CANCELLED"),
        "revenue": sum_or_zero("earned"),
    }
    agg_exprs = [metric.alias(name) for name, metric in metrics.items()]
    ranked_amounts = compute_value_ranks(
        orders, ["customer_id"], "earned", *agg_exprs, small_groups=True
    )
    customers = ranked_amounts.groupBy("customer_id").agg(
        *[F.sum(name).alias(name) for name in metrics],
        median("earned").alias("median_amount"),
    )
    customers = materialize(customers, "customer-sales")
    total_revenue = customers.agg(F.sum("revenue")).scalar()
    return customers.withColumn("revenue_share", try_divide("revenue", total_revenue))


def rank_top_customers(orders: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` customers by completed revenue for each day.

    Ranking by rounded revenue prevents summation order from affecting ties. Spark limits each
    task to `top_n` rows per day before shuffling by day.
    """
    completed_orders = orders.filter(
        (col("status") == "COMPLETED")
        & col("customer_id").isNotNull()
        & is_finite("amount")
        & is_valid_epoch(col("created_at"))
    )
    totals = aggregate_sales(completed_orders, order_day(), "customer_id")
    rank_window = Window.partitionBy("day").orderBy(
        F.round("revenue", 4).desc(), "customer_id"
    )
    return (
        totals.withColumnRenamed("total_revenue", "revenue")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("day", "place", "customer_id", "revenue", "order_count")
    )


def compute_rolling_revenue(orders: DataFrame) -> DataFrame:
    """Compute trailing 7-day and month-to-date revenue per status from daily totals."""
    dated_orders = orders.filter(is_valid_epoch(col("created_at")))
    daily_totals = aggregate_sales(dated_orders, "status", order_day()).fillna(
        {"total_revenue": 0.0}
    )
    week_window = (
        Window.partitionBy("status").orderBy(unix_date("day")).rangeBetween(-6, 0)
    )
    month_window = Window.partitionBy("status", trunc("day", "month")).orderBy("day")
    return daily_totals.select(
        "status",
        "day",
        col("total_revenue").alias("day_revenue"),
        F.sum("total_revenue").over(week_window).alias("revenue_7d"),
        F.sum("total_revenue").over(month_window).alias("month_revenue"),
        F.sum("order_count").over(week_window).alias("orders_7d"),
    )


def estimate_amount_quantiles(
    orders: DataFrame, percentiles: Sequence[int], rank_error: float = 0.001
) -> DataFrame:
    """Estimate percentiles of finite amounts per status using a fixed-size, mergeable sketch."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = (
        limit_sketch_partitions(orders.filter(is_finite("amount")))
        .groupBy("status")
        .agg(
            count("*").alias("value_count"),
            percentile_approx("amount", probabilities, round(1 / rank_error)).alias(
                "amounts"
            ),
        )
    )
    pairs = explode(map_from_arrays(lit([*percentiles]), "amounts"))
    return quantiles.select("*", pairs.alias("percentile", "amount")).select(
        "status", "percentile", "value_count", "amount"
    )


def gold_customer_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Gold summary per customer: orders, cancellations, revenue and revenue share."""
    return write_scratch_table(
        customer_sales(load(spark, data_dir, "stored_orders")), "customer-sales"
    )


def gold_top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top ten customers by completed revenue for each day."""
    return rank_top_customers(load(spark, data_dir, "stored_orders"))


def gold_rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily, trailing 7-day and month-to-date revenue by status."""
    return compute_rolling_revenue(load(spark, data_dir, "stored_orders"))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order amount percentiles for each status."""
    return estimate_amount_quantiles(
        load(spark, data_dir, "stored_orders"), (1, 25, 50, 75, 95, 99)
    )
