"""Silver to Gold: revenue and order counts, by status and by day."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, lit, some

from cupel.functions.times import epoch_to_date, timestamp_literal, utc_now
from cupel.functions.values import finite, first_matching_label, sum_or_zero
from cupel.logs import log_event
from cupel.sources.datasets import load, location, read_table
from cupel.sources.lake import summary_table, create_scratch_lake
from cupel.sources.scratch import scratch_folder
from cupel.sources.table import Table

# The built-in jobs use a fixed timestamp so that their results are comparable across runs.
RUN_TIME = datetime(2024, 6, 1)


def order_day() -> Column:
    return epoch_to_date(col("created_at")).alias("day")


def aggregate_sales(orders: DataFrame, *group_by: Column | str) -> DataFrame:
    """Sum the finite amounts (null if there are none) and count all orders per group."""
    return orders.groupBy(*group_by).agg(
        F.sum(finite("amount")).alias("total_revenue"), count("*").alias("order_count")
    )


def aggregate(
    spark: SparkSession,
    silver: str,
    gold: str,
    run_time: datetime | None = None,
    full_refresh: bool = False,
) -> int:
    """Upsert Silver's totals by status into Gold, creating it if needed. Return Silver's row count.

    A status no longer in Silver keeps its previous totals, unless `full_refresh` deletes it.
    """
    observation = Observation()
    totals = (
        aggregate_sales(read_table(spark, silver), "status")
        .withColumn("updated_at", timestamp_literal(run_time or utc_now()))
        .observe(observation, sum_or_zero("order_count").alias("loaded"))
    )
    summary = summary_table(spark, gold)
    if full_refresh:
        summary.replace(totals)
    else:
        summary.upsert(totals, grouped=True)
    row_count = observation.get["loaded"]
    log_event("rows_loaded", layer="silver_to_gold", row_count=row_count)
    return row_count


def upsert_daily_sales(orders: DataFrame, gold: str) -> Table:
    """Upsert totals by order date and status into the daily table, creating it if needed."""
    daily_table = Table(orders.sparkSession, gold, key=["day", "status"])
    return daily_table.upsert(
        aggregate_sales(orders, order_day(), "status"), grouped=True
    )


def diff_summaries(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each status in either summary as inserted, updated or deleted, with its new totals."""
    versions = after.withColumn("kept", lit(True)).unionByName(
        before.select("status", lit(False).alias("kept")), allowMissingColumns=True
    )
    action = first_matching_label(
        {"inserted": every("kept"), "updated": some("kept")}, "deleted"
    )
    return versions.groupBy("status").agg(
        action.alias("action"),
        F.max("total_revenue").alias("total_revenue"),
        F.max("order_count").alias("order_count"),
    )


def gold_sales_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the Gold summary of revenue and orders by status."""
    lake = create_scratch_lake(spark, data_dir)
    aggregate(spark, location(data_dir, "stored_orders"), lake.gold, RUN_TIME)
    return read_table(spark, lake.gold)


def gold_sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the totals by status and upsert them into the stored Gold summary."""
    lake = create_scratch_lake(spark, data_dir, "stored_summary")
    aggregate(spark, location(data_dir, "stored_orders"), lake.gold, RUN_TIME)
    return read_table(spark, lake.gold)


def gold_full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully refresh Gold from Silver, and list the statuses inserted, updated and deleted."""
    lake = create_scratch_lake(spark, data_dir, "stored_summary")
    before = load(spark, data_dir, "stored_summary")
    aggregate(
        spark,
        location(data_dir, "stored_orders"),
        lake.gold,
        RUN_TIME,
        full_refresh=True,
    )
    return diff_summaries(before, read_table(spark, lake.gold))


def gold_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily reporting table: revenue and orders by order date and status."""
    orders = load(spark, data_dir, "stored_orders")
    return upsert_daily_sales(orders, scratch_folder(spark, "daily-sales")).read()
