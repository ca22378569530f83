"""Row count reconciliation between Bronze and Silver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    isnull,
    lit,
    to_date,
    when,
)

from cupel.functions.values import percent, sum_or_zero
from cupel.quality.checks import ERROR, WARN
from cupel.quality.consistency import MAX_LOSS_PCT, union_tables
from cupel.schemas import INGESTED_AT

_ROW_COUNT_COLUMNS = ("source_rows", "delivered_rows", "superseded_rows", "lost_rows")


def message_fates(records: DataFrame, silver: DataFrame, key: str) -> DataFrame:
    """Count delivered, superseded and lost messages per day.

    `records` must have one row per message, with a null key if the message is unusable. The latest
    message for a key is delivered if `silver` has that key with the same ingestion time. The key's
    other messages are superseded, and all remaining messages are lost.
    """
    day = to_date(INGESTED_AT).alias("day")
    source_counts = records.groupBy(day).agg(
        count("*").alias("sent"), count(key).alias("usable")
    )
    latest = (
        records.filter(isnotnull(key))
        .groupBy(key)
        .agg(F.max(INGESTED_AT).alias(INGESTED_AT))
    )
    silver_keys = silver.select(key, col(INGESTED_AT).alias("stored_at"))
    is_delivered = col("stored_at") == col(INGESTED_AT)
    latest_by_day = latest.join(silver_keys, key, "left").groupBy(day)
    latest_by_day = latest_by_day.agg(
        count("*").alias("chosen"), count_if(is_delivered).alias("delivered")
    )
    counts = union_tables(source_counts, latest_by_day).groupBy("day")
    return counts.agg(
        sum_or_zero("sent").alias("source_rows"),
        sum_or_zero("delivered").alias("delivered_rows"),
        (sum_or_zero("usable") - sum_or_zero("chosen")).alias("superseded_rows"),
    ).withColumn("lost_rows", expr("source_rows - delivered_rows - superseded_rows"))


def check_row_loss(
    daily_counts: DataFrame, max_loss_pct: float = MAX_LOSS_PCT
) -> DataFrame:
    """Check row loss per day (warning only) and for the whole feed (reported with a null day)."""
    totals = daily_counts.agg(
        *[sum_or_zero(name).alias(name) for name in _ROW_COUNT_COLUMNS]
    )
    loss_pct = percent(col("lost_rows"), col("source_rows"))
    is_blocking = isnull("day") & (col("source_rows") > 0)
    return union_tables(daily_counts.filter(isnotnull("day")), totals).withColumns(
        {
            "metric_value": loss_pct,
            "threshold": lit(float(max_loss_pct)),
            "passed": loss_pct <= max_loss_pct,
            "severity": when(is_blocking, ERROR).otherwise(WARN),
        }
    )
