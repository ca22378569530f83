"""Live sales totals computed from the order stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cupel.plans.running_totals import apply_increment
from cupel.sources.lake import silver_table
from cupel.sources.table import Batch, Table
from cupel.streaming.running import for_each_batch


def start_live_totals(
    orders: DataFrame,
    silver_path: str,
    gold_path: str,
    checkpoint: str,
    by_day: bool = False,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Incrementally update the Gold totals by status, or by day and status, as orders change.

    A streaming aggregation would count every version of an order. Silver stores the version that
    a record replaces, so that version can be retracted from its total.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        spark = batch_df.sparkSession
        totals = Table(
            spark, gold_path, key=["day", "status"] if by_day else ["status"]
        )
        apply_increment(silver_table(spark, silver_path), totals, batch_df, batch)

    return for_each_batch(orders, process_batch, checkpoint, trigger_interval)
