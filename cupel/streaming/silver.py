"""Stream Bronze to Silver, so that each message is parsed once instead of every day.

The latest versions are stored in the Silver table rather than in streaming state, so no message
is dropped as late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cupel.operators.merge import greater, merge
from cupel.operators.payloads import (
    get_accepted_records,
    build_format_checks,
    parse,
    rejected_messages,
    triage,
)
from cupel.plans.running_totals import apply_increment
from cupel.quality.suites import ORDER_ROW_CHECKS
from cupel.schemas import ORDERS, Topic
from cupel.sources.bronze import Bronze
from cupel.sources.datasets import location
from cupel.sources.lake import Lake, silver_table
from cupel.sources.scratch import cached, scratch_folders
from cupel.sources.table import Batch, Table
from cupel.streaming.running import await_queries, for_each_batch


def start_silver(
    messages: DataFrame,
    silver_path: str,
    checkpoint: str,
    topic: Topic = ORDERS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert the latest version of each id into Silver, skipping unusable messages."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        merge(
            silver_table(batch_df.sparkSession, silver_path, topic),
            batch_df,
            greater,
            batch,
        )

    return for_each_batch(
        parse(messages, topic), process_batch, checkpoint, trigger_interval
    )


def start_quarantine(
    messages: DataFrame,
    accepted_path: str,
    quarantine_path: str,
    checkpoint: str,
    topic: Topic = ORDERS,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Parse and append well-formed messages, and quarantine the rest with a rejection reason."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(batch_df):
            Table(batch_df.sparkSession, quarantine_path).append(
                rejected_messages(batch_df), batch
            )
            Table(batch_df.sparkSession, accepted_path).append(
                get_accepted_records(batch_df), batch
            )

    return for_each_batch(
        triage(messages, topic, build_format_checks(topic)),
        process_batch,
        checkpoint,
        trigger_interval,
    )


def get_order_rejection_rules() -> dict[str, Column]:
    """Return the rules that reject orders from Silver: amount format and row-level checks."""
    failure_conditions = {check.name: check.is_broken() for check in ORDER_ROW_CHECKS}
    return build_format_checks(ORDERS, "amount") | failure_conditions


def start_validated_silver(
    messages: DataFrame, lake: Lake, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert each order's latest valid version into Silver, and quarantine invalid messages.

    Also updates the lake's running totals by status, which can be promoted to Gold once Silver
    is validated.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        spark = batch_df.sparkSession
        with cached(batch_df):
            Table(spark, lake.rejected_messages).append(
                rejected_messages(batch_df), batch
            )
            silver = silver_table(spark, lake.silver)
            totals = lake.running_totals(spark)
            apply_increment(silver, totals, get_accepted_records(batch_df), batch)

    classified_messages = triage(messages, ORDERS, get_order_rejection_rules())
    return for_each_batch(
        classified_messages, process_batch, lake.checkpoint("silver"), trigger_interval
    )


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed Bronze order messages and return them with their rejection reasons."""
    accepted_path, quarantine_path, checkpoint = scratch_folders(
        spark, "accepted", "rejected", "checkpoint"
    )
    messages = Bronze(spark, location(data_dir, "bronze_events")).stream()
    await_queries(
        start_quarantine(messages, accepted_path, quarantine_path, checkpoint)
    )
    return Table(spark, quarantine_path).read()
