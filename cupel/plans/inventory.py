"""Stock reports from the history of inventory readings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    explode,
    greatest,
    inline,
    lead,
    lit,
    sequence,
    struct,
    to_date,
    when,
)

from cupel.operators.sequences import compute_state_runs
from cupel.schemas import INGESTED_AT
from cupel.sources.datasets import load
from cupel.sources.table import write_scratch_table

REPORTING_PERIOD = (date(2024, 3, 1), date(2024, 4, 30))


def filter_valid_readings(records: DataFrame) -> DataFrame:
    return records.filter(col("item_id").isNotNull() & (col("quantity") >= 0))


def daily_stock(records: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Return end-of-day stock by location, forward-filling each item's latest reading.

    To avoid a row per item per day, each reading becomes a positive delta at its location and a
    later negative one. Running sums give the stock levels, and only those are exploded by day.
    """
    day = greatest(to_date(INGESTED_AT), lit(start_date)).alias("day")
    closing_readings = (
        filter_valid_readings(records)
        .filter(to_date(INGESTED_AT) <= end_date)
        .groupBy("item_id", day)
        .agg(F.max(struct(INGESTED_AT, "quantity", "location")).alias("reading"))
        .withColumn(
            "next_day", lead("day").over(Window.partitionBy("item_id").orderBy("day"))
        )
    )

    def build_delta(date_column: str, sign: int) -> Column:
        return struct(col(date_column).alias("day"), lit(sign).alias("sign"))

    deltas = closing_readings.select(
        "reading.*", inline(array(build_delta("day", 1), build_delta("next_day", -1)))
    )
    sign = col("sign")
    metrics = {
        "item_count": sign,
        "total_quantity": sign * col("quantity"),
        "empty_items": when(col("quantity") == 0, sign).otherwise(0),
    }
    net_changes = (
        deltas.dropna(subset=["day"])
        .groupBy("location", "day")
        .agg(*[F.sum(change).alias(name) for name, change in metrics.items()])
    )
    location_window = Window.partitionBy("location").orderBy("day")
    stock_levels = net_changes.withColumns(
        {
            "until": coalesce(
                date_sub(lead("day").over(location_window), 1), lit(end_date)
            ),
            **{name: F.sum(name).over(location_window) for name in metrics},
        }
    )
    return stock_levels.filter(col("item_count") > 0).select(
        explode(sequence("day", "until")).alias("day"), "location", *metrics
    )


def find_stockouts(records: DataFrame) -> DataFrame:
    """Return each run of consecutive zero-quantity readings per item, with its restock, if any."""
    stock_runs = compute_state_runs(
        filter_valid_readings(records),
        keys=["item_id"],
        order=[INGESTED_AT],
        values={"quantity": F.min("quantity")},
        state=col("quantity") == 0,
    )
    return stock_runs.filter(col("first.quantity") == 0).select(
        "item_id",
        col("first")[INGESTED_AT].alias("out_from"),
        col("length").alias("readings"),
        col("following")[INGESTED_AT].alias("restocked_at"),
        col("following.quantity").alias("restocked_quantity"),
    )


def inventory_daily_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write end-of-day stock by location, forward-filling days without a reading."""
    records = load(spark, data_dir, "inventory_records")
    return write_scratch_table(daily_stock(records, *REPORTING_PERIOD), "daily-stock")


def inventory_stockouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every period during which an item was out of stock."""
    return find_stockouts(load(spark, data_dir, "inventory_records"))
