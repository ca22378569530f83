"""Aggregate orders into hourly `created_at` windows, published on close without losing records.

A record is on time if it was ingested within the allowed lateness of its event time. Only on-time
records advance the maximum event time, so one bad timestamp cannot close windows early. A window
closes when that maximum reaches the window's end plus the allowed lateness. The few open windows
are stored in a table because Spark's built-in watermark would silently drop records that arrive
after their window closes.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    timestamp_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from cupel.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    epoch_seconds,
    from_instant,
)
from cupel.functions.values import finite, first_matching_label, holds, sum_or_zero
from cupel.logs import log_event
from cupel.schemas import INGESTED_AT
from cupel.sources.scratch import cached
from cupel.sources.table import Batch, Table
from cupel.streaming.running import for_each_batch

_GROUP_COLUMNS = ["window_start", "status"]


class HourlyTables(NamedTuple):
    """Table paths for closed windows, open windows and the records excluded from both."""

    published: str
    open_hours: str
    left_out: str


def _hour_window_start() -> Column:
    event_time = col("created_at")
    return from_instant(
        timestamp_seconds(event_time - pmod(event_time, SECONDS_PER_HOUR))
    )


def _is_window_closed(
    window_start: Column, max_event_time: int | None, lateness_seconds: int
) -> Column:
    return holds(
        epoch_seconds(window_start) + SECONDS_PER_HOUR + lateness_seconds
        <= lit(max_event_time)
    )


def _get_max_event_time(open_windows: Table) -> int | None:
    return (
        open_windows.read().agg(F.max("newest")).first()[0]
        if open_windows.exists
        else None
    )


def _to_partial_totals(df: DataFrame) -> DataFrame:
    """Convert each record to a partial aggregate for its hourly window."""
    return df.withColumns(
        {
            "window_start": _hour_window_start(),
            "record_count": lit(1),
            "total_amount": finite("amount"),
        }
    )


def _totals(partials_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("record_count", "total_amount")]
    return partials_df.groupBy(*_GROUP_COLUMNS).agg(*sums, *extra_aggs)


def _process_batch(
    df: DataFrame, tables: HourlyTables, lateness_seconds: int, batch: Batch
) -> None:
    published, open_windows, excluded = (
        Table(df.sparkSession, path) for path in tables
    )
    if open_windows.has(batch):
        return
    previous_max_time = _get_max_event_time(open_windows)
    ingest_time = epoch_seconds(col(INGESTED_AT))
    event_time = col("created_at")
    is_late = event_time < ingest_time - lateness_seconds
    is_valid = (
        isnotnull("order_id")
        & (event_time <= ingest_time)
        & ~(is_late & (event_time < 0))
    )
    reasons = {
        "unusable": ~holds(is_valid),
        "late": is_late,
        "missed_its_hour": _is_window_closed(
            _hour_window_start(), previous_max_time, lateness_seconds
        ),
    }
    is_included = isnull("reason")
    with cached(
        df.withColumn("reason", first_matching_label(reasons))
    ) as classified_df:
        max_time_expr = greatest(
            F.max(when(is_included, event_time)), lit(previous_max_time)
        )
        max_event_time, excluded_count = classified_df.agg(
            max_time_expr, count("reason")
        ).first()
        excluded.append(classified_df.filter(~is_included), batch)
        partials_df = _to_partial_totals(classified_df.filter(is_included)).withColumn(
            "newest", event_time
        )
        if open_windows.exists:
            partials_df = partials_df.unionByName(
                open_windows.read(), allowMissingColumns=True
            )
        is_closed = _is_window_closed(
            col("window_start"), max_event_time, lateness_seconds
        )
        # Write open windows last so a replay after a crash between writes still sees the old state.
        with cached(
            _totals(partials_df, F.max("newest").alias("newest")).hint("rebalance")
        ) as hourly_df:
            published.append(hourly_df.filter(is_closed).drop("newest"), batch)
            open_windows.replace(hourly_df.filter(~is_closed), batch)
    log_event("hourly_sales", batch_id=batch.number, left_out=excluded_count)


def start_hourly_sales(
    orders_df: DataFrame,
    tables: HourlyTables,
    checkpoint: str,
    lateness_seconds: int = SECONDS_PER_DAY,
    every: str | None = None,
) -> StreamingQuery:
    """Append each window's record count and sum of finite amounts by status when it closes.

    Published windows are never updated. Excluded records are appended to `tables.left_out` with a
    `reason`: `unusable` (missing ID or invalid timestamp), `late`, or `missed_its_hour` (on time
    according to its timestamps, but delivered after its window closed).
    """

    def process_batch(df: DataFrame, batch: Batch) -> None:
        _process_batch(df, tables, lateness_seconds, batch)

    return for_each_batch(orders_df, process_batch, checkpoint, every)


def correct_hours(
    spark: SparkSession,
    tables: HourlyTables,
    output_path: str,
    lateness_seconds: int = SECONDS_PER_DAY,
) -> Table:
    """Write closed-window totals that include valid excluded records, with `late` subtotals.

    Each run recomputes from the published totals, so reruns never double count.
    """
    published, open_windows, excluded = (Table(spark, path) for path in tables)
    is_closed = _is_window_closed(
        col("window_start"), _get_max_event_time(open_windows), lateness_seconds
    )
    corrections_df = _to_partial_totals(excluded.read().filter("reason != 'unusable'"))
    is_late = col("reason") == "late"
    hourly_df = _totals(
        published.read().unionByName(corrections_df, allowMissingColumns=True),
        sum_or_zero(when(is_late, col("record_count"))).alias("late_count"),
        F.sum(when(is_late, col("total_amount"))).alias("late_amount"),
    )
    return Table(spark, output_path).replace(hourly_df.filter(is_closed))
