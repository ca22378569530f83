"""Tests for data quality checks, check suites and the quality gate."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.errors import PySparkException

from cupel.quality.checks import (
    ERROR,
    WARN,
    HasColumns,
    HasDecimals,
    InRange,
    Matches,
    NotEmpty,
    NotNull,
    OneOf,
    Unique,
    run_checks,
)
from cupel.quality.consistency import compare_row_counts, dq_referential_integrity
from cupel.quality.gate import CheckResult, SuiteResult, exit_code, probe, validate
from cupel.quality.structure import compare_schemas, dq_schema_types
from cupel.quality.suites import GOLD_SUMMARY, SILVER_ORDERS, STOCK_CODE
from cupel.schemas import ORDERS
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    at,
    create_df,
    order,
    write_dataset,
    write_parquet,
)

SCHEMA = "id string, code string, amount double"
ROWS = [
    ("a", "0123456789012", 10.0),
    ("a", "0123456789012\n", 0.0),
    ("A", "", -1.005),
    (None, None, None),
    (None, None, NAN),
    ("", "٠" * 13, INF),
]
# (check, expected pass/fail, expected metric value) when run against ROWS.
CHECK_CASES = [
    (NotEmpty(), True, 6),
    (NotEmpty(min_rows=6), True, 6),
    (NotEmpty(min_rows=7), False, 6),
    (HasColumns(["amount", "id"]), True, 0),
    (HasColumns(["ID", "phone", "code"]), False, 2),
    (NotNull("amount"), False, 100 / 6),
    (Unique(["id"]), False, 2),
    (Unique(["amount"]), True, 0),
    (Unique(["id", "code"]), False, 1),
    (InRange("amount", minimum=0), False, 1),
    (InRange("amount", minimum=0, exclusive=True), False, 2),
    (InRange("amount", minimum=-2), True, 0),
    (InRange("amount", maximum=10), False, 2),
    (InRange("amount", 0, 10), False, 3),
    (OneOf("id", ["a"]), False, 2),
    (OneOf("id", ["a", "A", ""]), True, 0),
    (Matches("code", STOCK_CODE), False, 3),
    (HasDecimals("amount", 2), False, 3),
    (NotNull("phone"), False, 0),
    (InRange("phone", 0), False, 0),
    (Unique(["id", "phone"]), False, 0),
]


def test_each_check_reports_expected_status_and_metric(spark):
    results_df = run_checks(
        create_df(spark, ROWS, SCHEMA), [check for check, _, _ in CHECK_CASES], "t"
    )
    for (check, *expected), actual in zip(
        CHECK_CASES, results_df.collect(), strict=True
    ):
        assert [actual.passed, actual.metric_value] == expected, check


def test_empty_table_fails_only_not_empty_check(spark):
    results = run_checks(
        create_df(spark, [], ORDERS.schema), SILVER_ORDERS.checks
    ).collect()
    assert [result.check_name for result in results if not result.passed] == [
        "not_empty"
    ]
    assert [result.metric_value for result in results] == [0.0] * 9


def test_null_percentage_is_rounded_half_up(spark):
    df = create_df(spark, [(None,)] * 201 + [("x",)] * 19_799, "email string")
    (result,) = run_checks(df, [NotNull("email")]).collect()
    assert result.message == "Column 'email' has 201 nulls (1.01%)"


def test_row_loss_check_passes_at_threshold_or_on_growth_and_warns_on_empty_source(
    spark,
):
    row_counts = {"a": 100, "b": 95, "c": 190, "d": 0, "e": 4}
    results_df = compare_row_counts(
        **{name: spark.range(count) for name, count in row_counts.items()}
    )
    expected = [
        ("a_to_b_row_consistency", True, 5.0, ERROR),
        ("b_to_c_row_consistency", True, -100.0, ERROR),
        ("c_to_d_row_consistency", False, 100.0, ERROR),
        ("d_to_e_row_consistency", True, 0.0, WARN),
    ]
    assert_rows_equal(
        results_df.select("check_name", "passed", "metric_value", "severity"), expected
    )


def make_verdict(*outcomes: tuple[bool, str]) -> SuiteResult:
    results = [
        CheckResult("check", passed, 0.0, 0.0, "", severity)
        for passed, severity in outcomes
    ]
    return SuiteResult(GOLD_SUMMARY, results)


def test_gate_fails_only_on_error_severity_failures_or_when_no_checks_ran():
    warning_result = make_verdict((True, ERROR), (False, WARN))
    assert (
        warning_result.summary()["overall_status"],
        warning_result.failed_checks,
    ) == ("PASS", 1)
    assert exit_code([warning_result]) == 0
    assert exit_code([warning_result, make_verdict((True, ERROR), (False, ERROR))]) == 1
    assert exit_code([]) == exit_code([make_verdict()]) == 1


@pytest.mark.parametrize("examine", [validate, probe])
@pytest.mark.parametrize(
    "damage", ["no folder", "no files", "only garbage", "one bad file"]
)
def test_unreadable_table_returns_single_failed_check(spark, tmp_path, examine, damage):
    if damage == "one bad file":
        write_parquet(tmp_path / "a.parquet", [order("a")], ORDERS.schema)
    if damage in ("only garbage", "one bad file"):
        # Deliberately write a corrupt Parquet file.
        (tmp_path / "b.parquet").write_bytes(b"These bytes are not a Parquet file.")
    path = tmp_path / "absent" if damage == "no folder" else tmp_path
    suite_result = examine(spark, SILVER_ORDERS, str(path))
    ((name, passed, _, _, message, _),) = suite_result.results
    assert (name, passed, suite_result.row_count) == (
        "silver_orders_readable",
        False,
        None,
    )
    assert message.partition("cannot be read: ")[2]


def test_validate_propagates_non_read_errors(spark, tmp_path):
    write_parquet(tmp_path / "a.parquet", [order("a")], ORDERS.schema)
    with pytest.raises(PySparkException):
        validate(
            spark, replace(SILVER_ORDERS, checks=[InRange("status", 0)]), str(tmp_path)
        )


def test_column_names_and_types_are_compared_exactly(spark):
    df = create_df(spark, [], "Id string, amount float, at timestamp_ntz")
    actual_df = compare_schemas(
        spark, {"t": (df, "at timestamp, id string, amount double")}
    )
    expected = [
        ("t", "at", "timestamp", "timestamp", "ok", True),
        ("t", "id", "string", None, "missing", False),
        ("t", "Id", None, "string", "extra", True),
        ("t", "amount", "double", "float", "wrong_type", False),
    ]
    assert_rows_equal(actual_df, expected)


def test_schema_validation_runs_on_empty_tables(spark, data_sets):
    failed_df = dq_schema_types(spark, data_sets["empty"]).filter("NOT passed")
    expected = [("day", "missing"), ("processed_at", "wrong_type")]
    assert_rows_equal(failed_df.select("column_name", "finding"), expected)


def test_referential_integrity_reports_result_for_each_foreign_key(
    spark, tmp_path, reports
):
    payment = ("p", "a", "PAYPAL", "SUCCESS", 0, at())
    data_dir = write_dataset(
        tmp_path, order_records=[order("a")] * 2, payment_records=[payment]
    )
    assert_rows_equal(
        dq_referential_integrity(spark, data_dir), [("orders_customer", "c", 2, at())]
    )
    results = [(check["passed"], check["metric_value"]) for check in reports("check")]
    assert results == [(False, 2.0), (True, 0.0)]
