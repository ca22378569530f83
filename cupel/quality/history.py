"""Reports over the check log, which may contain duplicate entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, get, shiftright, size, sort_array, when

from cupel.functions.values import holds, is_finite
from cupel.operators.sequences import compute_state_runs, with_history
from cupel.quality.checks import ERROR
from cupel.sources.datasets import load

_CHECK_KEY = ("layer", "table_name", "check_name")
_TIME_ORDER_COLUMNS = ("checked_at", "run_id")


def summarize_runs(check_log: DataFrame) -> DataFrame:
    """Summarise results per run and table. WARN failures are counted, but only ERROR ones block."""
    failed = ~col("passed")
    blocking_count = count_if(failed & (col("severity") == ERROR))
    return (
        check_log.select(*_CHECK_KEY, *_TIME_ORDER_COLUMNS, "passed", "severity")
        .distinct()
        .groupBy("run_id", "layer", "table_name")
        .agg(
            F.count("*").alias("total_checks"),
            count_if("passed").alias("passed_checks"),
            count_if(failed).alias("failed_checks"),
            blocking_count.alias("blocking_checks"),
            when(blocking_count == 0, "PASS").otherwise("FAIL").alias("overall_status"),
            F.max("checked_at").alias("finished_at"),
        )
    )


def find_failure_streaks(check_log: DataFrame) -> DataFrame:
    """Find each streak of consecutive failures per check, with its recovery time."""
    streaks = compute_state_runs(
        check_log,
        _CHECK_KEY,
        _TIME_ORDER_COLUMNS,
        {"passed": F.min("passed")},
        state=col("passed"),
    )
    return streaks.filter(~col("first.passed")).select(
        *_CHECK_KEY,
        col("first.run_id").alias("first_run_id"),
        col("first.checked_at").alias("started_at"),
        col("last.checked_at").alias("last_failed_at"),
        col("length").alias("failed_runs"),
        col("following.checked_at").alias("recovered_at"),
    )


def detect_metric_anomalies(
    check_log: DataFrame,
    lookback_runs: int = 7,
    min_runs: int = 3,
    tolerance: float = 0.5,
) -> DataFrame:
    """Flag finite metrics that deviate from the median of the same check's previous results."""
    history_df = with_history(
        check_log.filter(is_finite("metric_value")),
        keys=_CHECK_KEY,
        order=_TIME_ORDER_COLUMNS,
        values={"metric_value": F.max("metric_value")},
        remember=col("metric_value"),
        depth=lookback_runs,
    )
    sorted_history = sort_array("history")
    count = size("history")
    median_low, median_high = (
        get(sorted_history, shiftright(n, 1)) for n in (count - 1, count)
    )
    exceeds_tolerance = (
        F.abs(col("metric_value") - col("baseline")) > F.abs("baseline") * tolerance
    )
    return (
        history_df.withColumn(
            "baseline", when(count >= min_runs, median_low / 2 + median_high / 2)
        )
        .withColumn("anomalous", holds(exceeds_tolerance))
        .select("run_id", *_CHECK_KEY, "metric_value", "baseline", "anomalous")
    )


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise logged check results into one overall status per run and table."""
    return summarize_runs(load(spark, data_dir, "check_log"))


def dq_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the check history into incidents: when a check began failing, and when it recovered."""
    return find_failure_streaks(load(spark, data_dir, "check_log"))


def dq_metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag runs whose row count deviates from recent history, regardless of the check's minimum."""
    check_log = load(spark, data_dir, "check_log")
    return detect_metric_anomalies(
        check_log.filter(col("check_name").endswith("_not_empty"))
    )
