"""Edge case tests for reports and monitors, using handcrafted rows."""

from __future__ import annotations

import statistics
from datetime import date

from cupel.plans.customers import resolve_identity_groups
from cupel.plans.history import build_scd2_history
from cupel.plans.inventory import daily_stock
from cupel.plans.silver import diff_snapshots
from cupel.quality.amounts import compute_trimmed_bounds
from cupel.quality.delivery import summarize_redeliveries, find_freshness_gaps
from cupel.schemas import BROKER_MESSAGE_SCHEMA, BRONZE_SCHEMA, CUSTOMERS, INVENTORY
from tests.support import INF, NAN, assert_rows_equal, at, create_df, order, orders


def compute_sigma_clipped_stats(values: list[float]) -> tuple:
    retained, iterations = values, 0
    while True:
        mean, margin = statistics.mean(retained), 5 * statistics.pstdev(retained)
        inliers = [value for value in retained if abs(value - mean) <= margin]
        if inliers == retained:
            return (
                iterations,
                len(retained),
                len(values) - len(retained),
                mean,
                mean - margin,
                mean + margin,
            )
        retained, iterations = inliers, iterations + 1


def test_outliers_masked_by_larger_outliers_are_trimmed_iteratively(spark):
    groups = {
        "nested": [float(n * n % 7) for n in range(200)] + [1e15, -1e6, -1e6, 90.0],
        "far from zero": [1e12 + n * n % 5 / 4 for n in range(200)] + [1e12 + 50],
        "all equal": [0.1] * 3,
        None: [-2.5],
    }
    rows = [(group, value) for group, values in groups.items() for value in values]
    rows += [("nested", NAN), ("nothing finite", INF), (None, None)]
    bounds_df = compute_trimmed_bounds(
        create_df(spark, rows, "status string, amount double"), "status", "amount"
    )
    assert compute_sigma_clipped_stats(groups["nested"])[0] == 3
    assert_rows_equal(
        bounds_df,
        [
            (group, *compute_sigma_clipped_stats(values))
            for group, values in groups.items()
        ],
    )


def test_freshness_gaps_are_reported_only_above_threshold(spark):
    minutes = {
        "busy": [0, 0, 60, 120.5, 180.5],
        "stopped": [120],
        "just in time": [120.5],
    }
    rows = [
        (topic, None, None, at(minute))
        for topic, times in minutes.items()
        for minute in times
    ]
    expected = [
        ("busy", at(60), at(120.5), 3630.0, False),
        ("stopped", at(120), at(180.5), 3630.0, True),
    ]
    assert_rows_equal(
        find_freshness_gaps(create_df(spark, rows, BRONZE_SCHEMA)), expected
    )


def test_redeliveries_are_attributed_to_first_delivery_date(spark):
    messages = [
        (b"a", 1_439),
        (b"a", 1_439),
        (b"a", 1_441),
        (b"", 0),
        (None, 0),
        (None, 0),
    ]
    rows = [
        ("orders", 0, n, None, value, at(minute))
        for n, (value, minute) in enumerate(messages)
    ]
    expected = [("orders", at().date(), 2, 1, 2, 3, 120.0)]
    assert_rows_equal(
        summarize_redeliveries(create_df(spark, rows, BROKER_MESSAGE_SCHEMA)), expected
    )


def test_daily_stock_forward_fills_readings_with_one_location_per_item(spark):
    readings = [
        (-400, 7, "Ash"),
        (1, -1, "Ash"),
        (2, 9, "Ash"),
        (2.5, 0, None),
        (4, 5, "Ash"),
    ]
    rows = [
        ("i", None, quantity, town, 0, at(days=day)) for day, quantity, town in readings
    ]
    stock_df = daily_stock(
        create_df(spark, rows, INVENTORY.schema), date(2024, 3, 1), date(2024, 3, 4)
    )
    expected = [("Ash", 1, 7, 0)] * 2 + [(None, 1, 0, 1)] * 2
    assert_rows_equal(
        stock_df,
        [(at(days=day).date(), *metrics) for day, metrics in enumerate(expected)],
    )


def test_reverting_to_previous_values_creates_new_scd2_version(spark):
    names = ["A", "A", None, None, "A"]
    rows = [("c", name, None, None, 0, at(minute)) for minute, name in enumerate(names)]
    expected = [
        ("c", 1, "A", at(0), at(2), False),
        ("c", 2, None, at(2), at(4), False),
        ("c", 3, "A", at(4), None, True),
    ]
    customers_df = create_df(spark, rows, CUSTOMERS.schema)
    assert_rows_equal(
        build_scd2_history(customers_df, "customer_id", ["name"]), expected
    )


def test_identity_resolution_links_accounts_transitively_and_ignores_placeholders(
    spark,
):
    # Synthetic contact details.
    contacts = [
        ("b", " ÉVA@example.com", None),
        ("c", "éva@example.com", "1 Elm Road"),
        ("a", "none@example.invalid", "1 ELM ROAD "),
        ("d", "none@example.invalid", " "),
        ("e", "unknown", ""),
        ("f", "unknown", "éva@example.com"),
    ]
    rows = [
        (account, None, email, address, 0, at()) for account, email, address in contacts
    ]
    expected = [(linked, "a", 3) for linked in "abc"] + [
        (unlinked, unlinked, 1) for unlinked in "def"
    ]
    assert_rows_equal(
        resolve_identity_groups(create_df(spark, rows, CUSTOMERS.schema)), expected
    )


def test_diff_snapshots_classifies_every_change_type(spark):
    unchanged = order("same", NAN, None)
    before_df = orders(
        spark,
        unchanged,
        order("deleted"),
        order("updated"),
        order("set_back", minute=1),
    )
    after_df = orders(
        spark, unchanged, order("inserted"), order("updated", None), order("set_back")
    )
    changes_df = diff_snapshots(before_df, after_df, "order_id").select(
        "order_id", "change"
    )
    assert_rows_equal(
        changes_df,
        [(kind, kind) for kind in ("deleted", "inserted", "updated", "set_back")],
    )
