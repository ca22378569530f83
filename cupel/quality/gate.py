"""Quality gate: runs a check suite on a stored table and tells the scheduler whether to halt."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, to_date, to_json, xxhash64

from cupel.logs import log_event
from cupel.quality.checks import (
    ERROR,
    Unique,
    violates_any_check,
    broken_checks,
    run_checks,
)
from cupel.quality.suites import GOLD_SUMMARY, ORDER_ROW_CHECKS, SILVER_ORDERS, Suite
from cupel.schemas import CHECK_LOG_SCHEMA, CHECK_RESULT_SCHEMA, INGESTED_AT
from cupel.sources.datasets import load, location, read_table, create_small_dataframe
from cupel.sources.table import write_scratch_table

_READ_ERRORS = (PySparkException, Py4JJavaError, ValueError)


class CheckResult(NamedTuple):
    check_name: str
    passed: bool
    metric_value: float
    threshold: float
    message: str
    severity: str


@dataclass(frozen=True)
class SuiteResult:
    """The results of a suite. `row_count` is None if the table could not be read."""

    suite: Suite
    results: Sequence[CheckResult]
    row_count: int | None = None

    @property
    def passed(self) -> bool:
        return not any(
            not result.passed and result.severity == ERROR for result in self.results
        )

    @property
    def failed_checks(self) -> int:
        return sum(not result.passed for result in self.results)

    def summary(self) -> dict:
        return {
            "layer": self.suite.layer,
            "table_name": self.suite.table_name,
            "total_checks": len(self.results),
            "passed_checks": len(self.results) - self.failed_checks,
            "failed_checks": self.failed_checks,
            "overall_status": "PASS" if self.passed else "FAIL",
        }

    def log_lines(
        self, spark: SparkSession, run_id: int, checked_at: datetime
    ) -> DataFrame:
        """Return the results as rows of the check log, which `cupel.quality.history` analyses."""
        metadata = (run_id, self.suite.layer, self.suite.table_name)
        return create_small_dataframe(
            spark, [(*metadata, *r, checked_at) for r in self.results], CHECK_LOG_SCHEMA
        )


def _build_unreadable_result(suite: Suite, path: str, error: Exception) -> SuiteResult:
    cause = (
        error.java_exception.toString()
        if isinstance(error, Py4JJavaError)
        else str(error)
    )
    message = f"{path} cannot be read: {cause.strip().partition(chr(10))[0]}"
    return SuiteResult(
        suite, [CheckResult(suite.readable_check, False, 0.0, 0.0, message, ERROR)]
    )


def _force_full_decode(df: DataFrame) -> DataFrame:
    """Add an always-true filter that forces even a count to decode every page of every column."""
    hashable_columns = [
        to_json(f"`{name}`") if "map<" in dtype else f"`{name}`"
        for name, dtype in df.dtypes
    ]
    return df.filter(xxhash64(*hashable_columns) >= -(2**63))


def _validate_if_readable(
    spark: SparkSession,
    suite: Suite,
    path: str,
    validator: Callable[[DataFrame], SuiteResult],
) -> SuiteResult:
    """Run `validator`, returning a failed result if the table or any of its files is unreadable.

    Any other error, such as a cluster failure, is not a data quality issue and is re-raised.
    """
    df = None
    try:
        df = read_table(spark, path)
        return validator(_force_full_decode(df))
    except _READ_ERRORS as error:
        if df is not None and "FAILED_READ_FILE" not in str(error):
            raise
        return _build_unreadable_result(suite, path, error)


def probe(spark: SparkSession, suite: Suite, path: str) -> SuiteResult:
    """Check that the whole table is readable, without running the suite's checks."""

    def check_readable(df: DataFrame) -> SuiteResult:
        row_count = df.count()
        result = CheckResult(
            suite.readable_check, True, 0.0, 0.0, f"Read {row_count} rows", ERROR
        )
        return SuiteResult(suite, [result], row_count)

    return _validate_if_readable(spark, suite, path, check_readable)


def validate(spark: SparkSession, suite: Suite, path: str) -> SuiteResult:
    """Run a suite in one scan and log it. A missing or corrupt table yields one failed check."""

    def run_suite(df: DataFrame) -> SuiteResult:
        rows = run_checks(df, suite.checks, suite.prefix).collect()
        return SuiteResult(
            suite, [CheckResult(*row[1:]) for row in rows], rows[0].row_count
        )

    suite_result = _validate_if_readable(spark, suite, path, run_suite)
    log_context = {"layer": suite.layer, "table_name": suite.table_name}
    for result in suite_result.results:
        failure_level = logging.ERROR if result.severity == ERROR else logging.WARNING
        log_event(
            "check",
            logging.INFO if result.passed else failure_level,
            **log_context,
            **result._asdict(),
        )
    log_event(
        "suite",
        logging.INFO if suite_result.passed else logging.ERROR,
        **suite_result.summary(),
    )
    return suite_result


def exit_code(suite_results: Iterable[SuiteResult]) -> int:
    """Return 0 if all suites passed, else 1. An empty suite or no suites counts as a failure."""
    outcomes = [
        bool(suite_result.results) and suite_result.passed
        for suite_result in suite_results
    ]
    return 0 if outcomes and all(outcomes) else 1


def find_failing_rows(df: DataFrame, suite: Suite) -> DataFrame:
    """Return each failing row once per row check it violates, with that `check_name`."""
    check_names = broken_checks(suite.checks, suite.prefix)
    return df.filter(violates_any_check(suite.checks)).withColumn(
        "check_name", explode(check_names)
    )


def dq_suite_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven-plus-two quality checks on the Silver orders table."""
    suite_result = validate(spark, SILVER_ORDERS, location(data_dir, "stored_orders"))
    return create_small_dataframe(spark, suite_result.results, CHECK_RESULT_SCHEMA)


def dq_suite_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the seven quality checks on the Gold sales summary."""
    suite_result = validate(spark, GOLD_SUMMARY, location(data_dir, "stored_summary"))
    return create_small_dataframe(spark, suite_result.results, CHECK_RESULT_SCHEMA)


def dq_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both suites and summarise each layer, with the exit code of `cupel gate`."""
    suite_results = [
        validate(spark, SILVER_ORDERS, location(data_dir, "stored_orders")),
        validate(spark, GOLD_SUMMARY, location(data_dir, "stored_summary")),
    ]
    return create_small_dataframe(
        spark,
        [
            (*result.summary().values(), exit_code(suite_results))
            for result in suite_results
        ],
        "layer string, table_name string, total_checks bigint, passed_checks bigint, "
        "failed_checks bigint, overall_status string, exit_code int",
    )


def dq_suite_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Silver checks on each day's incoming orders, to identify when bad data arrived."""
    results = run_checks(
        load(spark, data_dir, "order_records"),
        [*ORDER_ROW_CHECKS, Unique(["order_id"])],
        by=[to_date(INGESTED_AT).alias("day")],
    )
    return results.select("day", "check_name", "row_count", "metric_value", "passed")


def dq_failed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Silver rows that fail row checks to a table, with the checks that each violates."""
    failing_df = find_failing_rows(
        load(spark, data_dir, "stored_orders"), SILVER_ORDERS
    )
    columns = ("order_id", "check_name", "customer_id", "amount", "status", INGESTED_AT)
    return write_scratch_table(failing_df.select(*columns), "failed-rows")
