"""Backfill the history that Gold overwrites: daily closing totals and status transitions."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from cupel.functions.values import finite, first_matching_label, sum_or_zero
from cupel.schemas import INGESTED_AT
from cupel.sources.datasets import load
from cupel.sources.scratch import scratch_folder
from cupel.sources.table import Table


def compute_closing_totals(
    versions: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute end-of-day order totals and transitions per day and status over an inclusive date range.

    Orders are deduplicated to one version per day, so even a hot key adds few rows to the window.
    Versions with the same validity interval are aggregated before it is exploded into days.
    """
    baseline_date = start_date - timedelta(days=1)
    version = struct(INGESTED_AT, "customer_id", "amount", "status")
    daily_versions = (
        versions.filter(isnotnull("order_id") & (to_date(INGESTED_AT) <= end_date))
        .groupBy(
            "order_id",
            greatest(to_date(INGESTED_AT), lit(baseline_date)).alias("since"),
        )
        .agg(F.max(version).alias("version"))
        .select("order_id", "since", "version.amount", "version.status")
    )
    window = Window.partitionBy("order_id").orderBy("since")
    status = col("status")
    transition_conditions = {
        "new": lag("since").over(window).isNull(),
        "moved": ~status.eqNullSafe(lag(status).over(window)),
    }
    intervals = daily_versions.withColumns(
        {
            "until": coalesce(
                lead("since").over(window), lit(end_date + timedelta(days=1))
            ),
            "arrival": first_matching_label(transition_conditions),
            "leaves": ~status.eqNullSafe(lead(status).over(window)),
        }
    )
    intervals = intervals.groupBy("status", "since", "until", "arrival", "leaves").agg(
        F.sum(finite("amount")).alias("revenue"), count("*").alias("orders")
    )
    day = col("day")
    is_active = day < col("until")
    is_first_day = day == col("since")

    def count_orders(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("orders")))

    return (
        intervals.withColumn("day", explode(sequence("since", "until")))
        .filter(day.between(start_date, end_date) & (is_active | col("leaves")))
        .groupBy("day", "status")
        .agg(
            F.sum(when(is_active, col("revenue"))).alias("total_revenue"),
            count_orders(is_active).alias("order_count"),
            count_orders(is_first_day & (col("arrival") == "new")).alias("new_orders"),
            count_orders(is_first_day & (col("arrival") == "moved")).alias("moved_in"),
            count_orders(~is_active).alias("moved_out"),
        )
    )


def backfill_history(
    versions: DataFrame, history_path: str, start_date: date, end_date: date
) -> Table:
    """Overwrite the date range's closing totals in the table at `history_path`, preserving other days."""
    table = Table(versions.sparkSession, history_path)
    totals = compute_closing_totals(versions, start_date, end_date)
    if table.exists:
        totals = (
            table.read()
            .filter(~col("day").between(start_date, end_date))
            .unionByName(totals)
        )
    return table.replace(totals)


def gold_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill daily closing totals and transitions by status for March and April 2024."""
    stored_orders, order_records = (
        load(spark, data_dir, name) for name in ("stored_orders", "order_records")
    )
    history_path = scratch_folder(spark, "history")
    date_range = (date(2024, 3, 1), date(2024, 4, 30))
    return backfill_history(
        stored_orders.union(order_records), history_path, *date_range
    ).read()
