"""Streaming deduplication of redelivered records with bounded state."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    lit,
    nanvl,
    timestamp_seconds,
    unix_millis,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType

from cupel.functions.times import to_instant
from cupel.functions.values import holds
from cupel.logs import log_event
from cupel.schemas import INGESTED_AT
from cupel.sources.datasets import create_small_dataframe
from cupel.sources.scratch import cached
from cupel.sources.table import Batch, Table
from cupel.streaming.running import for_each_batch

DEDUP_WINDOW = timedelta(days=1)


def _instant() -> Column:
    # A new stream's watermark starts at the epoch, so a zero timestamp would be late immediately.
    return greatest(to_instant(col(INGESTED_AT)), timestamp_seconds(lit(1)))


def _deduplicate_arrow_batches(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch, before any shuffle."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).cast(batch.schema).to_batches()

    return df.mapInArrow(deduplicate, df.schema)


def _deduplicate_within_watermark(df: DataFrame, dedup_window: timedelta) -> DataFrame:
    """Drop duplicate and late rows, using `dedup_window` as the watermark delay."""
    # The state store compares keys as bytes, so normalize NaN and signed zero in double columns.
    double_cols = [
        column.name for column in df.schema if isinstance(column.dataType, DoubleType)
    ]
    normalized_cols = {
        f"_{name}": nanvl(col(name) + 0.0, lit(float("nan"))) for name in double_cols
    }
    other_cols = [name for name in df.columns if name not in double_cols]
    return (
        df.withColumns({"_instant": _instant(), **normalized_cols})
        .withWatermark(
            "_instant", f"{dedup_window // timedelta(milliseconds=1)} milliseconds"
        )
        .dropDuplicates(["_instant", *other_cols, *normalized_cols])
        .drop("_instant", *normalized_cols)
    )


def start_dedup(
    stream_df: DataFrame,
    output_path: str,
    late_path: str,
    checkpoint: str,
    dedup_window: timedelta = DEDUP_WINDOW,
    thin_first: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Deduplicate a stream, appending the first occurrence of each record to `output_path`.

    State is evicted for rows that are `dedup_window` or more behind the latest timestamp of earlier
    batches. A row arriving that late may or may not be a duplicate, so it goes to `late_path`.

    Streaming deduplication has no map-side aggregation. If a stuck producer floods the topic with
    one row, `thin_first` avoids skew by deduplicating each Arrow batch before the shuffle, at the
    cost of a pass through Python.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        spark = batch_df.sparkSession
        ingested_ms = unix_millis(_instant())
        max_time_table = Table(spark, f"{checkpoint}/clock")
        max_time_ms = (
            max_time_table.read().first()[0] if max_time_table.exists else None
        )
        is_late = holds(
            ingested_ms <= lit(max_time_ms) - dedup_window // timedelta(milliseconds=1)
        )
        is_first = col("_first") & ~is_late
        is_late_input = ~col("_first") & is_late
        with cached(batch_df):
            # This reads every partition, which the state store needs even for a replayed batch.
            max_time_ms, late_count = batch_df.agg(
                greatest(F.max(ingested_ms), lit(max_time_ms)), count_if(is_late_input)
            ).first()
            Table(spark, output_path).append(
                batch_df.filter(is_first).drop("_first"), batch
            )
            if late_count:
                Table(spark, late_path).append(
                    batch_df.filter(is_late_input).drop("_first"), batch
                )
        max_time_table.replace(
            create_small_dataframe(spark, [(max_time_ms,)], "newest_millis long"), batch
        )
        log_event("copies_dropped", batch_id=batch.number, too_late=late_count)

    deduped_df = _deduplicate_within_watermark(
        _deduplicate_arrow_batches(stream_df) if thin_first else stream_df, dedup_window
    )
    # Stateful deduplication silently drops late rows, so union in the raw input to capture them.
    combined_df = deduped_df.selectExpr("*", "true AS _first").union(
        stream_df.selectExpr("*", "false")
    )
    return for_each_batch(combined_df, process_batch, checkpoint, every)
