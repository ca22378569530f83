"""Tests that compare sketch-based approximate jobs with exact results computed in Python."""

from __future__ import annotations

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from uuid import UUID

import pytest

from cupel.plans.activity import (
    active_customers,
    append_activity_sketches,
    approx_active_customers,
)
from cupel.plans.sales import approx_amount_quantiles
from cupel.quality.checks import (
    ERROR,
    WARN,
    InRange,
    Matches,
    NotNull,
    OneOf,
    Unique,
    run_checks,
)
from cupel.quality.profiles import approx_hot_keys, approx_profile
from cupel.quality.suggestions import (
    dq_rule_suggestions,
    suggest_checks,
    build_suggestion_report,
)
from cupel.quality.suites import STOCK_CODE, UUID_V4
from cupel.schemas import INGESTED_AT, INVENTORY
from cupel.sources.datasets import RECORD_TABLES
from cupel.sources.table import Table
from tests.odd_data import generate_edge_case_tables
from tests.support import (
    assert_rows_equal,
    at,
    create_df,
    order,
    orders,
    collect_rows,
    write_dataset,
)


@pytest.fixture(scope="module")
def tables() -> dict[str, list[tuple]]:
    """Return the edge-case tables with enough extra orders to force every sketch to approximate."""
    rng = random.Random(4)
    tables = generate_edge_case_tables()
    extra_orders = [
        order(
            f"o{i}",
            amount=round(rng.lognormvariate(4, 1), 2),
            status=rng.choice(["PENDING", "PENDING", "COMPLETED", None]),
            minute=rng.randrange(40 * 1_440),
            customer=f"c{rng.randrange(50_000)}",
        )
        for i in range(60_000)
    ]
    duplicates = [order("just above")] * 625 + [order("just below", customer="")] * 300
    tables["order_records"] += rng.sample(
        extra_orders + duplicates, len(extra_orders + duplicates)
    )
    tables["stored_orders"] += extra_orders
    return tables


@pytest.fixture(scope="module")
def data_dir(spark, tables, tmp_path_factory) -> str:
    return write_dataset(tmp_path_factory.mktemp("many"), **tables)


def about(exact_count: int):
    return pytest.approx(exact_count, rel=0.05, abs=2)


def test_approx_distinct_counts_are_within_tolerance(spark, tables, data_dir):
    profiles = {
        row[:2]: row[2:] for row in collect_rows(approx_profile(spark, data_dir))
    }
    assert len(profiles) == 24
    for table, topic in RECORD_TABLES.items():
        for column, values in zip([*topic.fields, INGESTED_AT], zip(*tables[table])):
            distinct_count = len(set(values) - {None})
            assert profiles[table, column] == (
                len(values),
                values.count(None),
                about(distinct_count),
            )


def test_quantile_rank_error_is_within_half_percent(spark, tables, data_dir):
    amounts_by_status = defaultdict(list)
    for _, _, amount, status, _, _ in tables["stored_orders"]:
        if amount is not None and math.isfinite(amount):
            amounts_by_status[status].append(amount)
    quantiles = collect_rows(approx_amount_quantiles(spark, data_dir))
    assert len(quantiles) == 6 * len(amounts_by_status)
    for status, percentile, count, amount in quantiles:
        values = sorted(amounts_by_status[status])
        min_rank = bisect_left(values, amount) + 1
        max_rank = bisect_right(values, amount)
        tolerance = 0.005 * count + 1
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_hot_keys_include_ids_above_one_percent_and_exclude_ids_below_half_percent(
    spark, tables, data_dir
):
    records = tables["order_records"]
    hot_keys = collect_rows(approx_hot_keys(spark, data_dir))
    half_percent = len(records) / 200
    assert {row[3] for row in hot_keys} == {len(records)}
    for column, values in zip(["order_id", "customer_id"], zip(*records)):
        exact_counts = Counter(value for value in values if value is not None)
        estimates = {
            value: estimate for name, value, estimate, _ in hot_keys if name == column
        }
        assert {
            value for value, count in exact_counts.items() if count >= 2 * half_percent
        } <= {*estimates}
        for value, estimate in estimates.items():
            assert (
                exact_counts[value]
                >= half_percent
                >= abs(estimate - exact_counts[value])
            )
    assert "just above" in [row[1] for row in hot_keys]


def test_approx_active_customers_are_within_tolerance(spark, tables, data_dir):
    customers_by_day = defaultdict(list)
    for _, customer_id, _, _, _, ingested_at in tables["order_records"]:
        if customer_id is not None:
            customers_by_day[ingested_at.date()].append(customer_id)

    def count_active(end_day, window_days: int) -> int:
        return len(
            set().union(
                *[
                    ids
                    for day, ids in customers_by_day.items()
                    if 0 <= (end_day - day).days < window_days
                ]
            )
        )

    expected = [
        (
            day,
            len(customers_by_day[day]),
            *[about(count_active(day, window_days)) for window_days in (1, 7, 30)],
        )
        for day in sorted(customers_by_day)
    ]
    assert sorted(collect_rows(approx_active_customers(spark, data_dir))) == expected


def test_activity_sketches_accumulate_new_days_and_late_records(spark, tmp_path):
    sketch_table = append_activity_sketches(
        Table(spark, str(tmp_path)), orders(spark, order("a", customer="x"))
    )
    late_order = order("b", customer="")
    next_day_order = order("c", customer="x", minute=1_440)
    append_activity_sketches(sketch_table, orders(spark, late_order, next_day_order))
    expected = [(at().date(), 2, 2, 2, 2), (at(days=1).date(), 1, 1, 2, 2)]
    assert_rows_equal(active_customers(sketch_table.read()), expected)


def generate_inventory_readings(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    item_ids = [
        str(UUID(int=rng.getrandbits(128), version=4)) for _ in range(count // 5)
    ]
    return [
        (
            rng.choice(item_ids),
            f"{rng.randrange(200):013d}",
            rng.randrange(101),
            rng.choice(["Ash", "Birch", None]),
            1_709_251_200 + seed * 86_400 + i,
            at(i),
        )
        for i in range(count)
    ]


def test_suggested_checks_pass_on_holdout_data_and_flag_outliers(spark):
    outlier = ("not an id", "123", 99_999, "ash ", 0, at())
    dirty_df = create_df(
        spark,
        [*generate_inventory_readings(1, 2_000), *[outlier] * 10],
        INVENTORY.schema,
    )
    checks = suggest_checks(dirty_df, INGESTED_AT)
    expected_checks = (
        Matches("item_id", UUID_V4),
        Matches("sku", STOCK_CODE),
        NotNull("quantity"),
    )
    expected_checks += OneOf("location", ["Ash", "Birch"]), Unique(
        ["item_id", INGESTED_AT]
    )
    assert all(check in checks for check in expected_checks)
    assert NotNull("location") not in checks and Unique(["item_id"]) not in checks

    holdout_df = create_df(spark, generate_inventory_readings(2, 500), INVENTORY.schema)
    assert run_checks(holdout_df, checks).filter("NOT passed").isEmpty()
    report_df = build_suggestion_report(dirty_df, "stock", checks).filter(
        "columns = 'quantity'"
    )
    expected = [(NotNull.__name__, 0, ERROR), (InRange.__name__, 10, WARN)]
    assert_rows_equal(report_df.select("rule", "violations", "severity"), expected)


def test_no_range_check_is_suggested_when_values_span_full_type_range(spark):
    extremes = [(-(2**63), -1.7e308), (2**63 - 1, 1.7e308)]
    df = create_df(spark, extremes * 5, "quantity bigint, amount double")
    assert suggest_checks(df) == [NotNull("quantity"), NotNull("amount")]


def test_suggests_allowed_values_and_format_checks_for_sample_data(spark, data_sets):
    suggestions_df = dq_rule_suggestions(spark, data_sets["sample"]).select(
        "check_name", "definition"
    )
    definitions = dict(collect_rows(suggestions_df))
    assert (
        "['FAILED', 'SUCCESS']" in definitions["payment_records_status_allowed_values"]
    )
    assert UUID_V4 in definitions["customer_records_customer_id_format"]


@pytest.mark.parametrize(
    "job",
    [
        approx_active_customers,
        approx_amount_quantiles,
        approx_hot_keys,
        dq_rule_suggestions,
    ],
)
def test_empty_input_returns_no_rows(spark, data_sets, job):
    assert collect_rows(job(spark, data_sets["empty"])) == []


def test_empty_column_has_no_distinct_values(spark, data_sets):
    assert {
        row[2:] for row in collect_rows(approx_profile(spark, data_sets["empty"]))
    } == {(0, 0, 0)}
