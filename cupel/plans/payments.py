"""Reports that join payments to orders, using only the latest version of each record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide

from cupel.functions.times import epoch_to_date
from cupel.functions.values import finite, first_matching_label, sum_or_zero
from cupel.operators.latest import latest
from cupel.sources.datasets import load
from cupel.sources.table import write_scratch_table


def _count_outcomes_per_order(
    payments: DataFrame, *group_columns: Column | str
) -> DataFrame:
    """Count payment outcomes before joining, so orders with many attempts cannot skew the join."""
    return payments.groupBy("order_id", *group_columns).agg(
        count("*").alias("attempts"),
        count_if(col("status") == "SUCCESS").alias("successes"),
        count_if(col("status") == "FAILED").alias("failures"),
    )


def reconcile_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return payment outcomes and a reconciliation finding for every order ID in either input."""
    latest_orders = latest(orders, "order_id", "status", "amount").select(
        "order_id",
        col("status").alias("order_status"),
        "amount",
        lit(True).alias("placed"),
    )
    latest_payments = latest(payments, "payment_id", "order_id", "status")
    outcome_counts = _count_outcomes_per_order(
        latest_payments.filter(col("order_id").isNotNull())
    )
    status = col("order_status")
    successes = col("successes")
    finding = first_matching_label(
        {
            "no_order": col("placed").isNull(),
            "paid_twice": successes > 1,
            "paid_cancelled": (status == "CANCELLED") & (successes == 1),
            "unpaid_completed": (status == "COMPLETED") & (successes == 0),
        },
        otherwise="ok",
    )
    return (
        latest_orders.join(outcome_counts, "order_id", "full")
        .fillna(0, ["successes", "failures"])
        .withColumn("finding", finding)
        .select(
            "order_id", "order_status", "amount", "successes", "failures", "finding"
        )
    )


def payment_methods(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Return attempts, failure rate and charged amount per day and payment method."""
    day = epoch_to_date(col("processed_at")).alias("day")
    successes = F.sum("successes")
    failures = F.sum("failures")
    return (
        _count_outcomes_per_order(latest(payments, "payment_id"), day, "method")
        .join(latest(orders, "order_id", "amount"), "order_id", "left")
        .groupBy("day", "method")
        .agg(
            F.sum("attempts").alias("attempts"),
            successes.alias("successes"),
            failures.alias("failures"),
            try_divide(failures, successes + failures).alias("failure_rate"),
            sum_or_zero(col("successes") * finite("amount")).alias("charged_amount"),
        )
    )


def order_payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate charges, paid cancellations, unpaid completed orders and orphaned payments."""
    orders = load(spark, data_dir, "order_records")
    return reconcile_payments(orders, load(spark, data_dir, "payment_records"))


def gold_payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily Gold report of attempts, failure rate and charged amount by payment method."""
    orders = load(spark, data_dir, "order_records")
    payments = load(spark, data_dir, "payment_records")
    return write_scratch_table(payment_methods(orders, payments), "payment-methods")
