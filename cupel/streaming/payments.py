"""Match streaming pending orders with successful payments.

Each micro-batch is combined with the few open events from earlier batches, which are stored in a
table. A stream-stream join would pass every event through the state store, at several times the
cost, and could not spread a frequently resent order (a hot key) across tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    every,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    sequence,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from cupel.functions.times import epoch_seconds
from cupel.functions.values import holds, integer_divide
from cupel.logs import log_event
from cupel.operators.constants import collect_as_literals
from cupel.schemas import INGESTED_AT
from cupel.sources.scratch import cached
from cupel.sources.table import Batch, Table
from cupel.streaming.running import for_each_batch

_EVENT_COLUMNS = ["order_id", "payment_id", INGESTED_AT]
_ORDER_COLUMNS = ["order_id", "ordered_at"]
_MATCH_COLUMNS = [*_ORDER_COLUMNS, "payment_id", "paid_at"]


@dataclass(frozen=True)
class MatchTimeBounds:
    """Time bounds for matching a payment: from `early` before its order to `deadline` after it.

    Records may arrive up to `lateness` out of order. A stream that lags the other by more than
    `idle` is treated as idle, and no longer prevents overdue orders from timing out.
    """

    early: timedelta = timedelta(minutes=10)
    deadline: timedelta = timedelta(minutes=60)
    lateness: timedelta = timedelta(minutes=10)
    idle: timedelta = timedelta(minutes=60)


class MatchTables(NamedTuple):
    """Table paths for the results, the open events that may still match, and the late events."""

    output: str
    open_events: str
    late: str


def _union_events(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Union both streams into one event stream, where a null `payment_id` marks an order.

    Records other than pending orders and successful payments have their ids cleared. They act as
    heartbeats that only advance the watermark.
    """
    pending_order_id = when(col("status") == "PENDING", col("order_id"))
    paid_order_id = when(
        (col("status") == "SUCCESS") & isnotnull("payment_id"), col("order_id")
    )
    payment_id = when(paid_order_id.isNotNull(), col("payment_id")).otherwise("")
    payments = payments.select(paid_order_id, payment_id, INGESTED_AT).toDF(
        *_EVENT_COLUMNS
    )
    return payments.union(orders.select(pending_order_id, lit(None), INGESTED_AT))


def _deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events, keeping only the latest stored and latest new heartbeat per stream."""
    is_heartbeat = isnull("order_id")
    event_time = col(INGESTED_AT)
    is_new = col("is_new")
    grouped = events.groupBy(
        *_EVENT_COLUMNS[:2], when(~is_heartbeat, event_time), is_heartbeat & is_new
    )
    deduplicated = grouped.agg(
        F.max(event_time).alias(INGESTED_AT), every(is_new).alias("is_new")
    )
    return deduplicated.select(*_EVENT_COLUMNS, "is_new")


def _select_orders(events: DataFrame) -> DataFrame:
    orders = events.filter(isnull("payment_id") & isnotnull("order_id"))
    return orders.select("order_id", col(INGESTED_AT).alias("ordered_at"), "is_new")


def _match_payments(events: DataFrame, time_bounds: MatchTimeBounds) -> DataFrame:
    """Join orders to all payments within their time bounds. A match `is_new` if either side is.

    The join key includes a time bucket, so a payment is only compared with order events close in
    time, and a hot order is spread across tasks. AQE splits any bucket that is still too large.
    """
    bucket_seconds = (time_bounds.early + time_bounds.deadline) // timedelta(seconds=1)

    def to_time_bucket(timestamp: Column) -> Column:
        return integer_divide(
            epoch_seconds(timestamp).cast("bigint"), max(bucket_seconds, 1)
        )

    ordered_at = col("ordered_at")
    paid_at = col("paid_at")
    lower_bound = paid_at - lit(time_bounds.deadline)
    upper_bound = paid_at + lit(time_bounds.early)
    payments = (
        events.filter(isnotnull("payment_id"))
        .withColumnsRenamed({INGESTED_AT: "paid_at", "is_new": "is_new_payment"})
        .withColumn(
            "slot",
            explode(sequence(to_time_bucket(lower_bound), to_time_bucket(upper_bound))),
        )
    )
    return (
        _select_orders(events)
        .withColumn("slot", to_time_bucket(ordered_at))
        .join(payments, ["order_id", "slot"])
        .filter(ordered_at.between(lower_bound, upper_bound))
        .select(
            *_MATCH_COLUMNS, (col("is_new") | col("is_new_payment")).alias("is_new")
        )
    )


def _find_unpaid_orders(events: DataFrame, matches: DataFrame) -> DataFrame:
    return (
        _select_orders(events)
        .select(*_ORDER_COLUMNS)
        .join(matches.select(*_ORDER_COLUMNS).distinct(), _ORDER_COLUMNS, "anti")
    )


def _joint_watermark(condition: Column, time_bounds: MatchTimeBounds) -> Column:
    """Build an aggregate for the watermark across both streams. Null until either has a record."""
    is_order = isnull("payment_id")
    event_time = col(INGESTED_AT)
    max_ordered_at, max_paid_at = (
        F.max(when(condition & side, event_time)) for side in (is_order, ~is_order)
    )
    lagging_time = when(max_ordered_at < max_paid_at, max_ordered_at).when(
        max_ordered_at >= max_paid_at, max_paid_at
    )
    idle_cutoff = greatest(max_ordered_at, max_paid_at) - lit(time_bounds.idle)
    return greatest(lagging_time, idle_cutoff) - lit(time_bounds.lateness)


def _process_batch(
    batch_df: DataFrame, tables: MatchTables, time_bounds: MatchTimeBounds, batch: Batch
) -> None:
    """Append new matches and timed-out orders, then store the events that may still match."""
    output_table, state_table, late_table = (
        Table(batch_df.sparkSession, path) for path in tables
    )
    if state_table.has(batch):
        return
    event_time = col(INGESTED_AT)
    is_new = col("is_new")
    events = batch_df.withColumn("is_new", lit(True))
    if state_table.exists:
        events = events.unionByName(state_table.read())

    with cached(_deduplicate_events(events)) as events:
        watermark_exprs = [
            _joint_watermark(condition, time_bounds)
            for condition in (~is_new, lit(True))
        ]
        previous_watermark, current_watermark = collect_as_literals(
            events, *watermark_exprs
        )
        is_late = holds(is_new & (event_time < previous_watermark))
        on_time_events = events.filter(~is_late)
        overdue_cutoff = current_watermark - lit(time_bounds.deadline)
        with cached(_match_payments(on_time_events, time_bounds)) as matches:
            unpaid_orders = _find_unpaid_orders(
                on_time_events.filter(event_time < overdue_cutoff), matches
            )
            new_matches = matches.filter(is_new).select(*_MATCH_COLUMNS)
            output_table.append(
                new_matches.unionByName(unpaid_orders, allowMissingColumns=True), batch
            )
        late_events = events.filter(is_late & isnotnull("order_id")).select(
            *_EVENT_COLUMNS
        )
        if late_count := late_events.count():
            late_table.append(late_events, batch)

        # Retain a payment for as long as it can show that an open order is paid.
        extra_retention = when(isnull("payment_id"), timedelta(0)).otherwise(
            time_bounds.early
        )
        is_closed = is_late | holds(event_time + extra_retention < overdue_cutoff)
        state_table.replace(
            events.filter(~is_closed).withColumn("is_new", lit(False)), batch
        )
    log_event("payment_matching", batch_id=batch.number, too_late=late_count)


def start_order_payments(
    orders: DataFrame,
    payments: DataFrame,
    tables: MatchTables,
    checkpoint: str,
    time_bounds: MatchTimeBounds = MatchTimeBounds(),
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that appends matches immediately and unpaid orders once they time out.

    Every record counts towards the watermark, so orders time out even if all payments fail or
    none arrive.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        _process_batch(batch_df, tables, time_bounds, batch)

    return for_each_batch(
        _union_events(orders, payments), process_batch, checkpoint, trigger_interval
    )


def get_awaiting_payment_orders(
    open_events: DataFrame, time_bounds: MatchTimeBounds = MatchTimeBounds()
) -> DataFrame:
    """Return the orders that are neither paid nor overdue yet."""
    return _find_unpaid_orders(open_events, _match_payments(open_events, time_bounds))
