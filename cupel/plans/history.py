"""Snapshots and change history built from order and customer versions that Silver doesn't retain."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    struct,
    when,
)

from cupel.functions.times import timestamp_literal, seconds_between
from cupel.operators.latest import get_version_columns
from cupel.operators.sequences import compute_state_runs
from cupel.schemas import INGESTED_AT
from cupel.sources.datasets import load
from cupel.sources.table import write_scratch_table

AUDIT_TIMESTAMPS = (datetime(2024, 3, 15), datetime(2024, 4, 1), datetime(2024, 5, 1))


def build_snapshots(
    records: DataFrame, key: str, timestamps: Sequence[datetime]
) -> DataFrame:
    """Return the latest record per key ingested strictly before each `as_of` timestamp.

    All snapshots share one scan and one shuffle, which carries the latest record per key for each
    period between timestamps. Periods without a record are forward-filled from the previous one.
    """
    version = struct(*get_version_columns(records, key))
    ingested_at = col(INGESTED_AT)
    cutoffs = [timestamp_literal(ts) for ts in sorted(timestamps)]
    periods = [
        ingested_at < cutoffs[0],
        *[
            (ingested_at >= start) & (ingested_at < end)
            for start, end in pairwise(cutoffs)
        ],
    ]
    latest_per_period = [F.max(when(period, version)) for period in periods]
    forward_filled = accumulate(
        latest_per_period, lambda prev, curr: coalesce(curr, prev)
    )
    snapshots = [
        struct(end.alias("as_of"), row.alias("_row"))
        for end, row in zip(cutoffs, forward_filled)
    ]
    columns = [
        name if name == key else col("_row")[name].alias(name)
        for name in records.columns
    ]
    return (
        records.filter(col(key).isNotNull() & (ingested_at < cutoffs[-1]))
        .groupBy(key)
        .agg(array(*snapshots).alias("_known"))
        .select(key, inline("_known"))
        .filter(col("_row").isNotNull())
        .select("as_of", *columns)
    )


def build_scd2_history(
    records: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 table with one row per period of unchanged tracked columns."""
    versions = compute_state_runs(
        records.filter(col(key).isNotNull()),
        keys=[key],
        order=[INGESTED_AT],
        values={"details": F.max(struct(*tracked_columns))},
        state=col("details"),
    )
    return versions.select(
        key,
        col("number").alias("version"),
        "first.details.*",
        col("first")[INGESTED_AT].alias("valid_from"),
        col("following")[INGESTED_AT].alias("valid_to"),
        col("following").isNull().alias("is_current"),
    )


def summarize_status_transitions(orders: DataFrame) -> DataFrame:
    """Return counts and time spent in the source status for each order status transition."""
    status_runs = compute_state_runs(
        orders.dropna(subset=["order_id", "status"]),
        keys=["order_id"],
        order=[INGESTED_AT],
        values={"status": F.max("status")},
        state=col("status"),
    )
    seconds = seconds_between(col("first")[INGESTED_AT], col("following")[INGESTED_AT])
    transitions = status_runs.filter(col("following").isNotNull()).select(
        "order_id",
        col("first.status").alias("from_status"),
        col("following.status").alias("to_status"),
        seconds.cast("double").alias("seconds"),
    )
    return transitions.groupBy("from_status", "to_status").agg(
        count("*").alias("transitions"),
        count_distinct("order_id").alias("order_count"),
        avg("seconds").alias("mean_seconds"),
        F.max("seconds").alias("max_seconds"),
    )


def silver_orders_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time snapshots of Silver orders to reproduce or audit earlier reports."""
    records = load(spark, data_dir, "stored_orders").union(
        load(spark, data_dir, "order_records")
    )
    return build_snapshots(records, "order_id", AUDIT_TIMESTAMPS)


def silver_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each customer's details with its validity period."""
    records = load(spark, data_dir, "customer_records")
    history = build_scd2_history(records, "customer_id", ["name", "email", "address"])
    return write_scratch_table(history, "customer-history")


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and duration of order status transitions."""
    return summarize_status_transitions(load(spark, data_dir, "order_records"))
