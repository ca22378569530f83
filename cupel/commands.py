"""CLI command handlers. Their options are defined in `cupel.cli`."""

from __future__ import annotations

from argparse import Namespace
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cupel.functions.times import utc_now
from cupel.logs import log_event
from cupel.operators.payloads import parse
from cupel.plans.backfill import backfill_history
from cupel.plans.compaction import compact_bronze
from cupel.plans.gold import aggregate
from cupel.plans.pipeline import run_daily_batch, run_medallion, quarantine_invalid_rows
from cupel.plans.publish import publish_records
from cupel.plans.recovery import merge_recovered
from cupel.plans.retention import archive_expired
from cupel.plans.silver import transform
from cupel.quality.checks import get_row_checks
from cupel.quality.consistency import (
    compare_row_counts,
    log_check_results,
    union_tables,
)
from cupel.quality.gate import exit_code, validate
from cupel.quality.suites import GOLD_SUMMARY, SILVER_SUITES
from cupel.schemas import ORDERS, TOPICS
from cupel.sources.broker import Broker, Kafka, FileBroker
from cupel.sources.bronze import Bronze, get_active_segments
from cupel.sources.datasets import read_table
from cupel.sources.lake import Lake, init_layer_from, silver_table, summary_table
from cupel.sources.table import Table
from cupel.streaming.copies import start_dedup
from cupel.streaming.counters import start_violation_counter
from cupel.streaming.hourly import HourlyTables, correct_hours, start_hourly_sales
from cupel.streaming.ingest import start_ingest, start_validated_ingest
from cupel.streaming.lag import kafka_backlog, start_lag_monitor
from cupel.streaming.payments import MatchTables, MatchTimeBounds, start_order_payments
from cupel.streaming.running import await_queries
from cupel.streaming.sales import start_live_totals
from cupel.streaming.silver import start_quarantine, start_silver
from cupel.streaming.stock import start_stock_alerts

# Takes the parsed arguments and returns an exit code, or None if the exit code is always 0.
Action = Callable[[SparkSession, Namespace], int | None]


class Command(NamedTuple):
    action: Action
    required: list[str]
    optional: list[str]


COMMANDS: dict[str, Command] = {}


def command(
    name: str, required: str = "", optional: str = ""
) -> Callable[[Action], Action]:
    def register(action: Action) -> Action:
        COMMANDS[name] = Command(action, required.split(), optional.split())
        return action

    return register


def _build_broker(call: Namespace) -> Broker:
    options = dict(call.broker_option)
    if call.broker.startswith("kafka://"):
        return Kafka(call.broker.removeprefix("kafka://"), options)
    return FileBroker(call.broker, options)


def _build_lake(call: Namespace) -> Lake:
    return Lake(call.bronze, call.silver, call.gold, call.work)


def _read_record_stream(
    spark: SparkSession, call: Namespace, topic: str, in_order: bool = False
) -> DataFrame:
    return parse(Bronze(spark, call.bronze).stream(in_order), TOPICS[topic])


def _get_bronze_with_stored_schema(spark: SparkSession, call: Namespace) -> Bronze:
    return Bronze(spark, call.bronze, Bronze(spark, call.bronze).stored_schema())


@command("publish", "table broker", "topic broker-option")
def _publish(spark: SparkSession, call: Namespace) -> None:
    """Publish a table's typed records to their topic as JSON messages."""
    publish_records(
        _build_broker(call), [(read_table(spark, call.table), TOPICS[call.topic])]
    )


@command(
    "ingest",
    "broker bronze checkpoint",
    "broker-option topics keep-offsets format every",
)
def _ingest(spark: SparkSession, call: Namespace) -> None:
    """Append broker messages to Bronze."""
    io_args = _build_broker(call), call.bronze, call.checkpoint
    await_queries(
        start_ingest(
            spark, *io_args, call.topics, call.keep_offsets, call.format, call.every
        )
    )


@command(
    "screen", "broker bronze dead-letters checkpoint", "broker-option topics every"
)
def _screen(spark: SparkSession, call: Namespace) -> None:
    """Append valid broker messages to Bronze and route invalid ones to a dead-letter table."""
    io_args = _build_broker(call), call.bronze, call.dead_letters, call.checkpoint
    topics = [TOPICS[name] for name in call.topics]
    await_queries(*start_validated_ingest(spark, *io_args, topics, call.every))


@command(
    "lag",
    "broker bronze output checkpoint",
    "broker-option topics max-lag-seconds every",
)
def _lag(spark: SparkSession, call: Namespace) -> None:
    """Record the throughput and backlog of an ingestion stream that stores offsets."""
    io_args = _build_broker(call), call.bronze, call.output, call.checkpoint
    await_queries(
        start_lag_monitor(
            spark, *io_args, call.topics, call.max_lag_seconds, call.every
        )
    )


@command("backlog", "broker checkpoint max-backlog", "broker-option topics")
def _backlog(spark: SparkSession, call: Namespace) -> int:
    """Compare an ingestion checkpoint with Kafka's end offsets; fail if lag exceeds the limit."""
    if not isinstance(kafka := _build_broker(call), Kafka):
        raise ValueError("Only Kafka has end offsets; use the command lag for files")
    backlog = kafka_backlog(spark, kafka, call.checkpoint, call.topics)
    log_event("kafka_backlog", offsets_behind=backlog)
    return int(any(lag > call.max_backlog for lag in backlog.values()))


@command("compact", "bronze", "target-bytes")
def _compact(spark: SparkSession, call: Namespace) -> None:
    """Compact small Bronze files into larger ones."""
    compact_bronze(_get_bronze_with_stored_schema(spark, call), call.target_bytes)


@command("archive", "bronze output before")
def _archive(spark: SparkSession, call: Namespace) -> None:
    """Move expired Bronze messages that are superseded or invalid to an archive table."""
    archive_expired(
        _get_bronze_with_stored_schema(spark, call), call.output, call.before
    )


@command("covered", "bronze output")
def _covered(spark: SparkSession, call: Namespace) -> None:
    """List landed files that batch reads now skip, for cleanup once streams have consumed them."""
    bronze = Bronze(spark, call.bronze)
    bronze.covered_files(get_active_segments(bronze.history())).write.text(call.output)


@command("transform", "bronze silver", "topic")
def _transform(spark: SparkSession, call: Namespace) -> None:
    """Upsert the latest version of each record in a topic from Bronze into Silver."""
    transform(spark, call.bronze, call.silver, TOPICS[call.topic])


@command("refine", "bronze silver checkpoint", "topic every")
def _refine(spark: SparkSession, call: Namespace) -> None:
    """Incrementally merge messages received since the last checkpoint into Silver."""
    messages = Bronze(spark, call.bronze).stream()
    await_queries(
        start_silver(
            messages, call.silver, call.checkpoint, TOPICS[call.topic], call.every
        )
    )


@command("triage", "bronze output quarantine checkpoint", "topic every")
def _triage(spark: SparkSession, call: Namespace) -> None:
    """Parse a topic's messages, append the well-formed ones to a table and quarantine the rest."""
    paths = call.output, call.quarantine, call.checkpoint
    messages = Bronze(spark, call.bronze).stream()
    await_queries(start_quarantine(messages, *paths, TOPICS[call.topic], call.every))


@command("repair", "quarantine silver output", "topic")
def _repair(spark: SparkSession, call: Namespace) -> None:
    """Recover quarantined messages that only have formatting errors and merge them into Silver."""
    messages = read_table(spark, call.quarantine)
    merge_recovered(messages, call.silver, call.output, TOPICS[call.topic])


@command("aggregate", "silver gold", "run-time full-refresh")
def _aggregate(spark: SparkSession, call: Namespace) -> None:
    """Aggregate Silver by status and upsert the totals into Gold."""
    aggregate(spark, call.silver, call.gold, call.run_time, call.full_refresh)


@command("gate", optional="silver topic gold check-log")
def _gate(spark: SparkSession, call: Namespace) -> int:
    """Run data quality checks on a Silver table, Gold or both."""
    layers = (SILVER_SUITES[call.topic], call.silver), (GOLD_SUMMARY, call.gold)
    results = [validate(spark, suite, path) for suite, path in layers if path]
    if call.check_log:
        log_table = Table(spark, call.check_log)
        now = utc_now()
        run_id = log_table.version + 1
        for result in results:
            log_table.append(result.log_lines(spark, run_id, now))
    return exit_code(results)


@command("row-loss", "source target", "max-loss-pct")
def _row_loss(spark: SparkSession, call: Namespace) -> int:
    """Fail if row loss between the source and target tables exceeds the threshold."""
    source_df = read_table(spark, call.source)
    target_df = read_table(spark, call.target)
    results = compare_row_counts(call.max_loss_pct, source=source_df, target=target_df)
    return int(not log_check_results(results))


@command("daily", "bronze silver gold work run-id", "run-time max-loss-pct")
def _daily(spark: SparkSession, call: Namespace) -> int:
    """Build and validate Silver, then Gold. Reuse a run id to resume a halted run."""
    run = run_daily_batch(
        spark, _build_lake(call), call.run_id, call.run_time, call.max_loss_pct
    )
    return int(run.halted)


@command("set-aside", "silver output")
def _set_aside(spark: SparkSession, call: Namespace) -> None:
    """Move orders that fail the Silver quality gate to a quarantine table."""
    quarantine_invalid_rows(spark, call.silver, call.output)


@command("medallion", "broker bronze silver gold work", "broker-option run-time")
def _medallion(spark: SparkSession, call: Namespace) -> int:
    """Process new broker messages through all layers, quarantining invalid orders."""
    return int(
        run_medallion(
            spark, _build_broker(call), _build_lake(call), call.run_time
        ).halted
    )


@command("live-totals", "bronze silver gold checkpoint", "by-day every")
def _live_totals(spark: SparkSession, call: Namespace) -> None:
    """Merge new orders into Silver and incrementally update the Gold totals."""
    paths = call.silver, call.gold, call.checkpoint
    await_queries(
        start_live_totals(
            _read_record_stream(spark, call, "orders"), *paths, call.by_day, call.every
        )
    )


@command("hourly-sales", "bronze output state late checkpoint", "every")
def _hourly_sales(spark: SparkSession, call: Namespace) -> None:
    """Append hourly order aggregates, finalizing each window after one day."""
    orders = _read_record_stream(spark, call, "orders", in_order=True)
    tables = HourlyTables(call.output, call.state, call.late)
    await_queries(start_hourly_sales(orders, tables, call.checkpoint, every=call.every))


@command("correct-hours", "table state late output")
def _correct_hours(spark: SparkSession, call: Namespace) -> None:
    """Restate the published hourly aggregates to include late-arriving records."""
    correct_hours(spark, HourlyTables(call.table, call.state, call.late), call.output)


@command(
    "drop-copies",
    "bronze output late checkpoint",
    "topic remember-minutes thin-first every",
)
def _drop_copies(spark: SparkSession, call: Namespace) -> None:
    """Append a topic's records, deduplicating redelivered messages."""
    records = _read_record_stream(spark, call, call.topic, in_order=True)
    paths = call.output, call.late, call.checkpoint
    await_queries(
        start_dedup(records, *paths, call.remember_minutes, call.thin_first, call.every)
    )


@command("count-violations", "bronze output counters checkpoint", "topic every")
def _count_violations(spark: SparkSession, call: Namespace) -> None:
    """Pass a topic's records through and count Silver check violations per batch."""
    checks = get_row_checks(SILVER_SUITES[call.topic].checks)
    paths = call.output, call.counters, call.checkpoint
    await_queries(
        start_violation_counter(
            _read_record_stream(spark, call, call.topic), checks, *paths, call.every
        )
    )


@command(
    "match-payments",
    "bronze output state late checkpoint",
    "late-minutes idle-minutes every",
)
def _match_payments(spark: SparkSession, call: Namespace) -> None:
    """Append pending orders joined to payments, or unmatched if none arrives within an hour."""
    streams = [
        _read_record_stream(spark, call, topic, in_order=True)
        for topic in ("orders", "payments")
    ]
    tables = MatchTables(call.output, call.state, call.late)
    time_bounds = MatchTimeBounds(lateness=call.late_minutes, idle=call.idle_minutes)
    await_queries(
        start_order_payments(*streams, tables, call.checkpoint, time_bounds, call.every)
    )


@command("stock-alerts", "bronze output state late checkpoint", "low-below every")
def _stock_alerts(spark: SparkSession, call: Namespace) -> None:
    """Append an alert whenever an item runs low or is restocked."""
    inventory = _read_record_stream(spark, call, "inventory", in_order=True)
    paths = call.output, call.state, call.late, call.checkpoint
    await_queries(start_stock_alerts(inventory, *paths, call.low_below, call.every))


@command("backfill", "tables gold first-day last-day")
def _backfill(spark: SparkSession, call: Namespace) -> None:
    """Backfill end-of-day totals by status from tables of order versions."""
    versions = union_tables(
        *[read_table(spark, path, ORDERS.schema) for path in call.tables]
    )
    backfill_history(versions, call.gold, call.first_day, call.last_day)


@command("adopt-silver", "table silver", "topic")
def _adopt_silver(spark: SparkSession, call: Namespace) -> None:
    """Initialize a Silver table by copying an existing table."""
    init_layer_from(silver_table(spark, call.silver, TOPICS[call.topic]), call.table)


@command("adopt-gold", "table gold")
def _adopt_gold(spark: SparkSession, call: Namespace) -> None:
    """Initialize the Gold summary by copying an existing table."""
    init_layer_from(summary_table(spark, call.gold), call.table)
