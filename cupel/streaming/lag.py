"""Monitor consumer lag between the broker and the ingest job.

The monitor is a separate stream over the broker and Bronze, so it also detects a failed ingest job.
It reads two narrow columns from each new file and keeps one row per partition between snapshots.
Kafka does not support column pruning, so `kafka_backlog` compares offsets instead.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnull,
    lit,
    try_divide,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from cupel.functions.times import timestamp_literal, seconds_between, utc_now
from cupel.logs import log_event
from cupel.schemas import BRONZE_WITH_OFFSETS_SCHEMA, TOPICS
from cupel.sources.broker import Broker, Kafka
from cupel.sources.bronze import Bronze
from cupel.sources.files import Folder
from cupel.sources.scratch import cached, scratch_folder
from cupel.sources.table import Batch, Table
from cupel.streaming.running import await_queries, for_each_batch

MAX_LAG_SECONDS = 900


def update_lag_metrics(
    batch_df: DataFrame,
    previous_df: DataFrame | None,
    now: datetime,
    max_lag_seconds: float,
) -> DataFrame:
    """Update each partition's previous lag metrics with the new messages in `batch_df`.

    `produced` and `landed` are cumulative message counts, and `backlog` is their difference.
    `landed_per_second` is the throughput since the previous snapshot. `lag_seconds` is how far the
    latest ingested message lags the latest produced one, and `behind` is the alert flag.
    """
    in_bronze = col("in_bronze")
    timestamp = col("timestamp")
    partials_df = batch_df.select(
        "topic",
        "partition_id",
        (~in_bronze).cast("bigint").alias("produced"),
        in_bronze.cast("bigint").alias("landed"),
        when(~in_bronze, timestamp).alias("newest_produced"),
        when(in_bronze, timestamp).alias("newest_landed"),
        lit(None).cast("timestamp_ntz").alias("read_at"),
    )
    if previous_df is not None:
        partials_df = partials_df.union(previous_df.select(*partials_df.columns))

    newly_ingested = F.sum(when(isnull("read_at"), col("landed")).otherwise(0))
    elapsed = seconds_between(F.max("read_at"), timestamp_literal(now)).cast("double")
    totals_df = partials_df.groupBy("topic", "partition_id").agg(
        timestamp_literal(now).alias("read_at"),
        F.sum("produced").alias("produced"),
        F.sum("landed").alias("landed"),
        try_divide(newly_ingested, elapsed).alias("landed_per_second"),
        F.max("newest_produced").alias("newest_produced"),
        F.max("newest_landed").alias("newest_landed"),
    )
    # The two streams are not read at the same instant, so Bronze can appear slightly ahead.
    backlog = greatest(col("produced") - col("landed"), lit(0))
    raw_lag = seconds_between(col("newest_landed"), col("newest_produced")).cast(
        "double"
    )
    lag = when(backlog > 0, raw_lag).otherwise(0.0)
    is_lagging = coalesce(lag > max_lag_seconds, lit(True))
    return totals_df.withColumns(
        {"backlog": backlog, "lag_seconds": lag, "behind": is_lagging}
    )


def start_lag_monitor(
    spark: SparkSession,
    broker: Broker,
    bronze: str,
    readings: str,
    checkpoint: str,
    topics: Iterable[str] = tuple(TOPICS),
    max_lag_seconds: float = MAX_LAG_SECONDS,
    every: str | None = None,
) -> StreamingQuery:
    """Append numbered snapshots of lag metrics to `readings`, and warn if any partition is lagging.

    The ingest job must retain offsets so that Bronze records each message's partition.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        table = Table(batch_df.sparkSession, readings)
        if table.has(batch):
            return
        is_previous = col("reading") == batch.number - 1
        previous_df = table.read().filter(is_previous) if batch.number else None
        metrics_df = update_lag_metrics(
            batch_df, previous_df, utc_now(), max_lag_seconds
        )
        batch_id = lit(batch.number).cast("bigint").alias("reading")
        with cached(metrics_df.select(batch_id, "*")) as snapshot_df:
            table.append(snapshot_df, batch)
            lagging_count, backlog = snapshot_df.agg(
                count_if("behind"), F.sum("backlog")
            ).collect()[0]
        level = logging.WARNING if lagging_count else logging.INFO
        log_event(
            "consumer_lag", level, partitions_behind=lagging_count, backlog=backlog
        )

    def tag_source(df: DataFrame, in_bronze: bool) -> DataFrame:
        source_flag = lit(in_bronze).alias("in_bronze")
        return df.select("topic", "partition_id", "timestamp", source_flag)

    produced_df = tag_source(broker.subscribe(spark, topics), False)
    ingested_df = tag_source(
        Bronze(spark, bronze, BRONZE_WITH_OFFSETS_SCHEMA).stream(), True
    )
    return for_each_batch(
        produced_df.union(ingested_df), process_batch, checkpoint, every
    )


def committed_offsets(spark: SparkSession, checkpoint: str) -> dict[str, int]:
    """Return the end offsets of a Kafka query's last committed batch, by `topic/partition`."""
    folder = Folder(spark, checkpoint)
    committed_batch_ids = [
        int(name) for name in folder.visible_names("commits") if name.isdigit()
    ]
    if not committed_batch_ids:
        return {}
    offsets = json.loads(
        folder.read(f"offsets/{max(committed_batch_ids)}").splitlines()[-1]
    )
    return {
        f"{topic}/{partition}": end
        for topic, topic_offsets in offsets.items()
        for partition, end in topic_offsets.items()
    }


def kafka_backlog(
    spark: SparkSession,
    kafka: Kafka,
    checkpoint: str,
    topics: Iterable[str] = tuple(TOPICS),
) -> dict[str, int]:
    """Return the offset lag of the query at `checkpoint`, by `topic/partition`.

    No messages are fetched: a probe query starts at the latest offsets and checkpoints them.
    """
    latest_source = replace(
        kafka, options={**kafka.options, "startingOffsets": "latest"}
    )
    probe_path = scratch_folder(spark, "end-offsets")
    await_queries(
        for_each_batch(
            latest_source.subscribe(spark, topics), lambda *_: None, probe_path
        )
    )
    end_offsets = committed_offsets(spark, probe_path)
    committed = committed_offsets(spark, checkpoint)
    return {
        partition: max(end - committed.get(partition, 0), 0)
        for partition, end in end_offsets.items()
    }
