"""Streaming low-stock and restock alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, max_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from cupel.functions.values import holds
from cupel.operators.sequences import with_history
from cupel.operators.skew import find_hot_keys, salted_left_join
from cupel.plans.inventory import filter_valid_readings
from cupel.schemas import INGESTED_AT
from cupel.sources.scratch import cached, temporarily
from cupel.sources.table import STORED, Batch, Table
from cupel.streaming.running import for_each_batch

LOW_STOCK_THRESHOLD = 10


def _is_newer_than_stored(timestamp: Column) -> Column:
    return ~holds(timestamp <= col(STORED)[INGESTED_AT])


def _get_latest_readings(readings: DataFrame) -> DataFrame:
    ordering_key = struct(INGESTED_AT, -col("quantity"))
    return readings.groupBy("item_id").agg(
        F.max(INGESTED_AT).alias(INGESTED_AT),
        max_by("quantity", ordering_key).alias("quantity"),
    )


def _find_threshold_crossings(
    readings: DataFrame, stored_levels: DataFrame, hot_keys: list[int], threshold: int
) -> DataFrame:
    """Return the readings that cross the threshold, starting from each item's `_stored` reading."""
    history_df = with_history(
        readings,
        keys=["item_id"],
        order=[INGESTED_AT],
        values={"quantity": F.min("quantity")},
        remember=struct(INGESTED_AT, "quantity"),
    )
    history_df = salted_left_join(
        history_df, stored_levels, "item_id", hot_keys, spread_by=INGESTED_AT
    )
    previous_reading = get("history", 0)
    previous_quantity = coalesce(
        when(
            _is_newer_than_stored(previous_reading[INGESTED_AT]),
            previous_reading["quantity"],
        ),
        col(STORED)["quantity"],
    )
    is_low = col("quantity") < threshold
    was_low = holds(previous_quantity < threshold)
    return history_df.filter(
        _is_newer_than_stored(col(INGESTED_AT)) & (is_low != was_low)
    ).select(
        "item_id",
        col(INGESTED_AT).alias("alert_at"),
        when(is_low, "low").otherwise("restocked").alias("alert"),
        "quantity",
    )


def start_stock_alerts(
    records: DataFrame,
    alerts_path: str,
    levels_path: str,
    late_path: str,
    checkpoint: str,
    threshold: int = LOW_STOCK_THRESHOLD,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append an alert whenever an item's stock falls below the threshold or reaches it again.

    Each item's latest reading is stored in the table at `levels_path`. A reading that is no newer
    raises no alert and is appended to the table at `late_path`. Per-key streaming state would also
    work, but would send all readings of a hot item to a single task.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        spark = batch_df.sparkSession
        state_table = Table(spark, levels_path, key=["item_id"], period="month")
        if state_table.has(batch):
            return
        with (
            cached(batch_df),
            temporarily(
                state_table.with_stored(_get_latest_readings(batch_df)), "items"
            ) as latest_readings,
        ):
            stored_levels = latest_readings.select("item_id", STORED)
            hot_keys = find_hot_keys(batch_df, "item_id")
            is_newer = _is_newer_than_stored(col(INGESTED_AT))
            # Upsert the levels last, so a replay after a mid-batch crash still reads the old ones.
            Table(spark, alerts_path).append(
                _find_threshold_crossings(batch_df, stored_levels, hot_keys, threshold),
                batch,
            )
            late_readings = salted_left_join(
                batch_df, stored_levels, "item_id", hot_keys, INGESTED_AT
            ).filter(~is_newer)
            Table(spark, late_path).append(late_readings.drop(STORED), batch)
            state_table.upsert(latest_readings.filter(is_newer), batch, grouped=True)

    readings = filter_valid_readings(records).select("item_id", INGESTED_AT, "quantity")
    return for_each_batch(readings, process_batch, checkpoint, trigger_interval)
