"""Ingestion monitoring: offset gaps, redeliveries, freshness, daily volume and late events."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    lead,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    to_date,
    unhex,
    when,
)

from cupel.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    epoch_seconds,
    is_valid_epoch,
    seconds_between,
)
from cupel.functions.values import sum_or_zero
from cupel.operators.ranks import quantile, compute_value_ranks
from cupel.operators.sequences import with_history
from cupel.schemas import INGESTED_AT, TOPICS
from cupel.sources.datasets import load
from cupel.sources.scratch import materialize


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges per partition, with the timestamps of the adjacent messages."""
    offset = col("msg_offset")
    previous = get("history", 0)
    gaps = with_history(
        messages,
        keys=["topic", "partition_id"],
        order=["msg_offset"],
        values={"timestamp": F.min("timestamp")},
        remember=struct("msg_offset", "timestamp"),
        keep=previous["msg_offset"] + 1 < offset,
    )
    return gaps.select(
        "topic",
        "partition_id",
        (previous["msg_offset"] + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - 1 - previous["msg_offset"]).alias("missing_count"),
        previous["timestamp"].alias("timestamp_before"),
        col("timestamp").alias("timestamp_after"),
    )


def summarize_redeliveries(messages: DataFrame) -> DataFrame:
    """Summarise redelivery counts and time spans by topic and the day each payload was first sent.

    Payloads are grouped by their SHA-256 digest to avoid shuffling the full payloads.
    """
    payloads = (
        messages.filter(col("value").isNotNull())
        .groupBy("topic", unhex(sha2("value", 256)))
        .agg(
            count("*").alias("copies"),
            F.min("timestamp").alias("first_sent"),
            F.max("timestamp").alias("last_sent"),
        )
    )
    delivery_count = col("copies")
    span_seconds = seconds_between(col("first_sent"), col("last_sent"))
    return payloads.groupBy("topic", to_date("first_sent").alias("day")).agg(
        count("*").alias("payloads"),
        count_if(delivery_count > 1).alias("resent_payloads"),
        F.sum(delivery_count - 1).alias("surplus_messages"),
        F.max(delivery_count).alias("max_copies"),
        F.max(span_seconds).cast("double").alias("max_span_seconds"),
    )


def find_freshness_gaps(
    messages: DataFrame, max_gap_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Find message gaps longer than `max_gap_seconds` per topic, up to the table's last message.

    Such a gap cannot fit inside a time bucket of `max_gap_seconds`, so the scan only needs to
    keep each bucket's first and last timestamp.
    """
    epoch_second = floor(epoch_seconds(col("timestamp"))).cast("bigint")
    buckets = messages.groupBy(
        "topic", (epoch_second - pmod(epoch_second, max_gap_seconds)).alias("slot")
    ).agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("silent_from"))
    buckets = materialize(buckets, "time-slots")
    next_timestamp = lead("first").over(Window.partitionBy("topic").orderBy("slot"))
    gaps = buckets.withColumn("resumed", next_timestamp).withColumn(
        "silent_until", coalesce("resumed", buckets.agg(F.max("silent_from")).scalar())
    )
    gap_seconds = seconds_between(col("silent_from"), col("silent_until"))
    return gaps.filter(gap_seconds > max_gap_seconds).select(
        "topic",
        "silent_from",
        "silent_until",
        gap_seconds.cast("double").alias("silent_seconds"),
        col("resumed").isNull().alias("ongoing"),
    )


def check_daily_volume(
    messages: DataFrame, topics: Iterable[str], min_ratio: float = 0.5
) -> DataFrame:
    """Compare each topic's daily message count to its prior 7-day average, including empty days."""
    topics = [*topics]
    counts = (
        messages.filter(col("topic").isin(topics))
        .groupBy("topic", to_date("timestamp").alias("day"))
        .count()
    )
    counts = materialize(counts, "daily-counts")
    date_spine = (
        counts.agg(sequence(F.min("day"), F.max("day")).alias("span"))
        .select(explode("span").alias("day"))
        .select(explode(lit(topics)).alias("topic"), "day", lit(0).alias("count"))
    )
    daily_counts = (
        counts.union(date_spine)
        .groupBy("topic", "day")
        .agg(F.sum("count").alias("row_count"))
    )
    previous_week = Window.partitionBy("topic").orderBy("day").rowsBetween(-7, -1)
    return daily_counts.withColumn(
        "prior_mean", avg("row_count").over(previous_week)
    ).withColumn(
        "passed", col("row_count") >= greatest(col("prior_mean") * min_ratio, lit(1))
    )


def compute_arrival_delays(
    records: DataFrame, topic: str, event_time_col: str
) -> DataFrame:
    """Compute whole seconds from event time to broker arrival, skipping invalid epoch seconds."""
    arrival_time = floor(epoch_seconds(col(INGESTED_AT))).cast("bigint")
    return records.filter(is_valid_epoch(col(event_time_col))).select(
        lit(topic).alias("topic"),
        to_date(INGESTED_AT).alias("day"),
        (arrival_time - col(event_time_col)).alias("delay"),
    )


def compute_delay_percentiles(
    delays: DataFrame,
    percentiles: Sequence[int] = (50, 95, 99),
    late_threshold_seconds: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Compute exact delay percentiles and early and late row counts per topic and day.

    `delays` is the output of `compute_arrival_delays`.
    """
    delay, frequency = col("delay"), col("copies")
    return (
        compute_value_ranks(delays, ["topic", "day"], "delay")
        .groupBy("topic", "day")
        .agg(
            F.sum(frequency).alias("row_count"),
            sum_or_zero(when(delay < 0, frequency)).alias("early_rows"),
            sum_or_zero(when(delay > late_threshold_seconds, frequency)).alias(
                "late_rows"
            ),
            *[quantile("delay", p, 100).alias(f"p{p}_seconds") for p in percentiles],
            F.max(delay).alias("max_seconds"),
        )
    )


def broker_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing broker offset ranges, which indicate lost messages."""
    return find_offset_gaps(load(spark, data_dir, "topic_messages"))


def broker_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often producers resend a payload, to spot retry storms and size deduplication."""
    return summarize_redeliveries(load(spark, data_dir, "topic_messages"))


def dq_topic_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every period of more than an hour in which a topic received no messages."""
    return find_freshness_gaps(load(spark, data_dir, "bronze_events"))


def dq_daily_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a topic had no messages, or less than half of its trailing average."""
    return check_daily_volume(load(spark, data_dir, "bronze_events"), TOPICS)


def dq_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late events reach the broker each day, to help choose streaming watermarks."""
    payment_delays = compute_arrival_delays(
        load(spark, data_dir, "payment_records"), "payments", "processed_at"
    )
    inventory_delays = compute_arrival_delays(
        load(spark, data_dir, "inventory_records"), "inventory", "updated_at"
    )
    return compute_delay_percentiles(payment_delays.union(inventory_delays))
