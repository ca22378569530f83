"""Medallion pipeline orchestration, with quality gates that keep invalid data out of Gold."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from cupel.functions.times import timestamp_literal, utc_now
from cupel.logs import log_event
from cupel.operators.payloads import parse_all
from cupel.plans.gold import RUN_TIME, aggregate
from cupel.plans.running_totals import get_current_totals
from cupel.plans.silver import upsert_latest, transform
from cupel.quality.checks import violates_any_check, broken_checks
from cupel.quality.consistency import MAX_LOSS_PCT
from cupel.quality.gate import CheckResult, SuiteResult, validate
from cupel.quality.losses import check_row_loss, message_fates
from cupel.quality.suites import GOLD_SUMMARY, SILVER_ORDERS, SILVER_SUITES
from cupel.schemas import (
    CHECK_RESULT_SCHEMA,
    CUSTOMERS,
    INVENTORY,
    ORDERS,
    PAYMENTS,
    SALES_SUMMARY_SCHEMA,
)
from cupel.sources.broker import Broker, FileBroker
from cupel.sources.bronze import Bronze
from cupel.sources.datasets import location, read_table, create_small_dataframe
from cupel.sources.files import Journal
from cupel.sources.lake import Lake, silver_table, summary_table, create_scratch_lake
from cupel.sources.scratch import scratch_folder, temporarily
from cupel.sources.table import DELETED, STORED, Batch, Table
from cupel.streaming.ingest import start_ingest
from cupel.streaming.running import await_queries
from cupel.streaming.silver import start_validated_silver


class Step(NamedTuple):
    number: int
    task: str
    state: str
    failed_checks: int | None = None
    checked_rows: int | None = None

    @property
    def is_gate(self) -> bool:
        return self.failed_checks is not None


@dataclass(frozen=True)
class PipelineRun:
    """The final state of each step: success, failed, or skipped after an upstream failure."""

    steps: list[Step]

    @property
    def halted(self) -> bool:
        return any(step.state == "failed" for step in self.steps)


def _run_pending_tasks(
    tasks: Mapping[str, Callable[[], object]], journal: Journal | None = None
) -> PipelineRun:
    """Run the tasks that the journal doesn't list as completed, up to the first failed gate."""
    steps = [Step(**entry) for entry in journal.entries()] if journal else []
    recorded_count = len(steps)
    if 0 < recorded_count < len(tasks) and steps[-1].is_gate:
        # The table may have changed since it passed, so revalidate it before downstream tasks run.
        steps.pop()
    for number, (name, task) in list(enumerate(tasks.items(), start=1))[len(steps) :]:
        if PipelineRun(steps).halted:
            step = Step(number, name, "skipped")
        elif isinstance(result := task(), SuiteResult):
            state = "success" if result.passed else "failed"
            step = Step(number, name, state, result.failed_checks, result.row_count)
        else:
            step = Step(number, name, "success")
        if journal and step.state == "success" and number > recorded_count:
            journal.add(number, step._asdict())
        log_event(
            "task",
            logging.ERROR if step.state == "failed" else logging.INFO,
            **step._asdict(),
        )
        steps.append(step)
    return PipelineRun(steps)


def _transform_and_audit(spark: SparkSession, lake: Lake, run_id: str) -> None:
    """Upsert orders into Silver and record each message's outcome, scanning Bronze only once."""
    with temporarily(
        parse_all(Bronze(spark, lake.bronze).read(), ORDERS), "records"
    ) as records:
        upsert_latest(records, lake.silver)
        outcomes = message_fates(records, read_table(spark, lake.silver), ORDERS.key)
        Table(spark, lake.message_fates(run_id)).replace(outcomes)


def _validate_with_loss_check(
    spark: SparkSession, lake: Lake, run_id: str, max_loss_pct: float
) -> SuiteResult:
    suite_result = validate(spark, SILVER_ORDERS, lake.silver)
    losses = check_row_loss(
        read_table(spark, lake.message_fates(run_id)), max_loss_pct
    ).collect()
    for loss in losses:
        log_event(
            "message_loss",
            logging.INFO if loss.passed else logging.WARNING,
            **loss.asDict(),
        )
    (overall,) = (loss for loss in losses if loss.day is None)
    message = f"{overall.lost_rows} of {overall.source_rows} messages were lost"
    check_fields = (
        overall.passed,
        overall.metric_value,
        overall.threshold,
        message,
        overall.severity,
    )
    return replace(
        suite_result,
        results=[
            *suite_result.results,
            CheckResult("bronze_to_silver_loss", *check_fields),
        ],
    )


def run_daily_batch(
    spark: SparkSession,
    lake: Lake,
    run_id: str,
    run_time: datetime | None = None,
    max_loss_pct: float | None = MAX_LOSS_PCT,
) -> PipelineRun:
    """Build and validate Silver, then Gold. The result's `halted` flag indicates a failed gate.

    Unless `max_loss_pct` is None, the Silver gate also halts the run if the percentage of lost
    order messages exceeds it. Completed tasks are recorded under `run_id`, so rerunning with the
    same ID resumes at the task that failed or crashed.
    """
    build_silver = partial(transform, spark, lake.bronze, lake.silver)
    validate_silver = partial(validate, spark, SILVER_ORDERS, lake.silver)
    if max_loss_pct is not None:
        build_silver = partial(_transform_and_audit, spark, lake, run_id)
        validate_silver = partial(
            _validate_with_loss_check, spark, lake, run_id, max_loss_pct
        )
    tasks = {
        "bronze_to_silver_orders": build_silver,
        "silver_data_quality_check": validate_silver,
        "silver_to_gold_metrics": partial(
            aggregate, spark, lake.silver, lake.gold, run_time
        ),
        "gold_data_quality_check": partial(validate, spark, GOLD_SUMMARY, lake.gold),
    }
    return _run_pending_tasks(tasks, Journal(spark, lake.run_journal(run_id)))


def quarantine_invalid_rows(spark: SparkSession, silver: str, quarantine: str) -> None:
    """Move rows that fail a Silver quality check to a quarantine table, listing the failed checks.

    Rows are quarantined before they are deleted, and only once per Silver version, so this is
    safe to retry after a crash.
    """
    orders = silver_table(spark, silver)
    failed_checks = broken_checks(SILVER_ORDERS.checks, SILVER_ORDERS.prefix)
    invalid_rows = orders.read().filter(violates_any_check(SILVER_ORDERS.checks))
    tombstone_columns = {DELETED: lit(True), STORED: struct(*orders.schema.names)}
    with temporarily(
        invalid_rows.withColumn("broken_checks", failed_checks), "offenders"
    ) as invalid_rows:
        Table(spark, quarantine).append(invalid_rows, Batch("silver", orders.version))
        orders.upsert(
            invalid_rows.drop("broken_checks").withColumns(tombstone_columns),
            grouped=True,
        )


def run_medallion(
    spark: SparkSession, broker: Broker, lake: Lake, run_time: datetime | None = None
) -> PipelineRun:
    """Process new broker messages through Bronze and Silver into a validated Gold summary.

    Invalid order messages are quarantined. Streaming checkpoints track progress, so each message
    is read once across runs. Gold is updated incrementally from the changed orders, and only the
    quality gate scans all of Silver.
    """

    def ingest() -> None:
        await_queries(
            start_ingest(spark, broker, lake.bronze, lake.checkpoint("ingest"))
        )

    def build_silver() -> None:
        await_queries(start_validated_silver(Bronze(spark, lake.bronze).stream(), lake))

    def publish_totals() -> None:
        totals = get_current_totals(
            silver_table(spark, lake.silver), lake.running_totals(spark)
        )
        summary = totals.withColumn(
            "updated_at", timestamp_literal(run_time or utc_now())
        )
        summary_table(spark, lake.gold).replace(summary)

    tasks = {
        "broker_to_bronze": ingest,
        "bronze_to_silver_orders": build_silver,
        "silver_data_quality_check": partial(
            validate, spark, SILVER_ORDERS, lake.silver
        ),
        "silver_to_gold_metrics": publish_totals,
        "gold_data_quality_check": partial(validate, spark, GOLD_SUMMARY, lake.gold),
    }
    return _run_pending_tasks(tasks)


def _read_gold_totals(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the Gold totals, which are empty if no valid orders remained to pass the Silver gate."""
    gold = summary_table(spark, lake.gold)
    summary = (
        gold.read()
        if gold.exists
        else create_small_dataframe(spark, [], SALES_SUMMARY_SCHEMA)
    )
    return summary.drop("updated_at")


def daily_batch_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily batch on the stored layers and report each step with its table's row count."""
    lake = create_scratch_lake(
        spark, data_dir, "bronze_events", "stored_orders", "stored_summary"
    )
    steps = run_daily_batch(
        spark, lake, f"{RUN_TIME:%F}", RUN_TIME, max_loss_pct=None
    ).steps
    rows = []
    for path, (build, gate) in ((lake.silver, steps[:2]), (lake.gold, steps[2:])):
        row_count = (
            read_table(spark, path).count()
            if gate.checked_rows is None
            else gate.checked_rows
        )
        rows += [
            (s.number, s.task, s.state, row_count, s.failed_checks)
            for s in (build, gate)
        ]
    schema = (
        "step int, task string, state string, table_rows bigint, failed_checks bigint"
    )
    return create_small_dataframe(spark, rows, schema)


def daily_batch_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial daily batch; if the Silver gate fails, quarantine invalid rows and resume."""
    lake = create_scratch_lake(spark, data_dir, "bronze_events")
    run_batch = partial(
        run_daily_batch, spark, lake, f"{RUN_TIME:%F}", RUN_TIME, max_loss_pct=None
    )
    if run_batch().halted:
        quarantine_invalid_rows(spark, lake.silver, lake.rejected_rows)
        run_batch()
    return _read_gold_totals(spark, lake)


def daily_batch_loss_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily batch and report order message loss. The batch halts if loss is too high."""
    lake = create_scratch_lake(spark, data_dir, "bronze_events", "stored_orders")
    run_id = f"{RUN_TIME:%F}"
    run_daily_batch(spark, lake, run_id, RUN_TIME)
    return check_row_loss(read_table(spark, lake.message_fates(run_id)))


def medallion_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every layer from the broker to a validated Gold summary, quarantining invalid orders."""
    lake = create_scratch_lake(spark, data_dir)
    run_medallion(
        spark, FileBroker(location(data_dir, "topic_messages")), lake, RUN_TIME
    )
    return _read_gold_totals(spark, lake)


def silver_topics_gated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote customers, inventory and payments to Silver, and run each table's quality checks."""
    rows = []
    for topic in (CUSTOMERS, INVENTORY, PAYMENTS):
        silver_path = scratch_folder(spark, topic.name)
        transform(spark, location(data_dir, "bronze_events"), silver_path, topic)
        suite_result = validate(spark, SILVER_SUITES[topic.name], silver_path)
        rows += [(topic.name, *result) for result in suite_result.results]
    results = create_small_dataframe(
        spark, rows, f"table_name string, {CHECK_RESULT_SCHEMA}"
    )
    return results.drop("threshold", "message")


def layer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run Bronze to Gold without quality gates and report the row count at each stage."""
    lake = create_scratch_lake(spark, data_dir, "bronze_events", "stored_orders")
    counts = transform(spark, lake.bronze, lake.silver)
    loaded_count = aggregate(spark, lake.silver, lake.gold, RUN_TIME)
    rows = [
        ("bronze", "read", counts.read),
        ("bronze_to_silver", "parsed", counts.parsed),
        ("silver", "deduplicated", counts.deduplicated),
        ("silver_to_gold", "loaded", loaded_count),
    ]
    return create_small_dataframe(
        spark, rows, "layer string, stage string, row_count bigint"
    )
