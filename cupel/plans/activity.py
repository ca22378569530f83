"""Active-customer estimates from one small HyperLogLog sketch per day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
    to_date,
    when,
)

from cupel.functions.values import distinct_sketch
from cupel.operators.skew import limit_sketch_partitions
from cupel.schemas import INGESTED_AT
from cupel.sources.datasets import load
from cupel.sources.scratch import scratch_folder
from cupel.sources.table import Batch, Table


def append_activity_sketches(
    sketch_table: Table, orders: DataFrame, batch: Batch | None = None
) -> Table:
    """Append one customer sketch per day in `orders`. Late records add another sketch for their day."""
    daily_sketches = (
        limit_sketch_partitions(orders.filter(col("customer_id").isNotNull()))
        .groupBy(to_date(INGESTED_AT).alias("day"))
        .agg(
            count("*").alias("records"),
            distinct_sketch("customer_id").alias("customers"),
        )
    )
    return sketch_table.append(daily_sketches, batch)


def active_customers(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct customers over trailing windows ending on each day that has records."""
    age = col("age")
    exploded_df = sketches.withColumn(
        "age", explode(sequence(lit(0), lit(max(window_days) - 1)))
    )
    estimates = [
        hll_sketch_estimate(
            hll_union_agg(when(age < days, col("customers")), True)
        ).alias(f"customers_{days}d")
        for days in window_days
    ]
    return (
        exploded_df.groupBy(date_add("day", age).alias("day"))
        .agg(F.sum(when(age == 0, col("records"))).alias("record_count"), *estimates)
        .filter(col("record_count").isNotNull())
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a customer sketch per day, and estimate daily, weekly and monthly active customers."""
    sketch_table = Table(spark, scratch_folder(spark, "customer-sketches"))
    return active_customers(
        append_activity_sketches(
            sketch_table, load(spark, data_dir, "order_records")
        ).read()
    )
