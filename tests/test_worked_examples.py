"""Test jobs against hand-computed results on small inputs covering boundaries, ties and nulls."""

from __future__ import annotations

import math
from datetime import date

import pytest

from cupel.catalog import discover_jobs
from cupel.schemas import CUSTOMERS, INVENTORY
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    at,
    epoch,
    landed,
    order,
    write_dataset,
)

MINUTES_PER_DAY = 1_440
DONE = "COMPLETED"


def day(offset: int) -> date:
    return at(days=offset).date()


def payment(
    payment_id, order_id, status="SUCCESS", minute=0, method="PAYPAL", delay=0
) -> tuple:
    return payment_id, order_id, method, status, epoch(at(minute)) - delay, at(minute)


def customer(customer_id, name="Jo", minute=0, signed_up=0) -> tuple:
    return customer_id, name, None, None, epoch(at(days=signed_up)), at(minute)


def reading(item_id, quantity, minute) -> tuple:
    return item_id, None, quantity, None, None, at(minute)


def make_check_log_row(
    run_id, passed=True, metric=0.0, check="t_not_empty", minute=None
) -> tuple:
    checked_at = at(run_id if minute is None else minute)
    return run_id, "silver", "t", check, passed, metric, 0.0, None, "ERROR", checked_at


def replace_created_at(record: tuple, created_at: int | None) -> tuple:
    return *record[:4], created_at, record[5]


@pytest.fixture
def run(request, spark, tmp_path):
    """Return a function that runs the job matching the test's name on the given tables."""
    job = discover_jobs()[request.node.name.removeprefix("test_")]
    return lambda **tables: job(spark, write_dataset(tmp_path, **tables))


def test_broker_offset_audit(run):
    positions = [(0, 5, 9), (0, 6, 8), (0, 8, 7), (0, 12, 1), (1, 100, 0)]
    messages = [
        ("any", partition, offset, None, None, at(minute))
        for partition, offset, minute in positions
    ]
    expected_gaps = [
        ("any", 0, 7, 7, 1, at(8), at(7)),
        ("any", 0, 9, 11, 3, at(7), at(1)),
    ]
    assert_rows_equal(run(topic_messages=messages), expected_gaps)


def test_orders_enriched(run):
    latest_orders = [
        order("a", NAN),
        order("b", customer=None),
        order("c", customer="C"),
    ]
    customers = [
        customer("c", "Zed"),
        customer("c", None, 1),
        customer("c", "Al", 1),
        customer(None),
    ]
    result_df = run(
        order_records=[order("a", INF), order(None), *latest_orders],
        customer_records=customers,
    )
    unmatched_fields = None, None, None, False
    assert_rows_equal(
        result_df,
        [
            (*latest_orders[0], "Al", None, None, True),
            *[(*o, *unmatched_fields) for o in latest_orders[1:]],
        ],
    )


def test_order_payment_reconciliation(run):
    statuses = {
        "twice": "CANCELLED",
        "cancelled": "CANCELLED",
        "unpaid": DONE,
        "odd": None,
    }
    payments = [
        *(payment(payment_id, "twice") for payment_id in "12"),
        *[payment("3", "cancelled")] * 2,
        *(payment("4", "unpaid"), payment("4", "unpaid", "FAILED", minute=1)),
        *(payment("5", "ghost", "success"), payment(None, "odd"), payment("6", None)),
    ]
    orders = [order(order_id, status=status) for order_id, status in statuses.items()]
    assert_rows_equal(
        run(order_records=orders, payment_records=payments),
        [
            ("twice", "CANCELLED", 10.0, 2, 0, "paid_twice"),
            ("cancelled", "CANCELLED", 10.0, 1, 0, "paid_cancelled"),
            ("unpaid", DONE, 10.0, 0, 1, "unpaid_completed"),
            ("odd", None, 10.0, 0, 0, "ok"),
            ("ghost", None, None, 0, 0, "no_order"),
        ],
    )


def test_gold_payment_methods(run):
    payments = [
        *(
            payment(payment_id, order_id)
            for payment_id, order_id in zip("1234", ["a", "a", "nan", "ghost"])
        ),
        payment("5", "a", "FAILED", minute=MINUTES_PER_DAY - 0.01),
        replace_created_at(payment("6", "a", "lost", method=None), -1),
    ]
    result_df = run(
        order_records=[order("a", 2.5), order("nan", NAN)], payment_records=payments
    )
    assert_rows_equal(
        result_df,
        [(day(0), "PAYPAL", 5, 4, 1, 0.2, 5.0), (None, None, 1, 0, 0, None, 0.0)],
    )


def test_gold_customer_sales(run):
    stored_orders = [
        *(
            order(f"o{n}", amount, DONE)
            for n, amount in enumerate([1.0, 1.0, 4.0, 9.0, INF])
        ),
        order("refund", -5.0, DONE, customer=None),
        order("never", 7.0, "CANCELLED", customer="d"),
    ]
    expected = [("c", 5, 5, 0, 15.0, 2.5, 1.5), (None, 1, 1, 0, -5.0, -5.0, -0.5)]
    assert_rows_equal(
        run(stored_orders=stored_orders), [*expected, ("d", 1, 0, 1, 0.0, None, 0.0)]
    )


def test_gold_customer_cohorts(run):
    customers = [
        customer("c"),
        customer("idle", signed_up=30),
        replace_created_at(customer("x"), None),
    ]
    orders = [
        order("1", day=-1),
        order("2"),
        order("3", day=30),
        order("4", customer="x"),
    ]
    result_df = run(
        customer_records=customers,
        order_records=[*orders, replace_created_at(order("5"), 10**12)],
    )
    assert_rows_equal(
        result_df, [(day(0), day(-29), 2, 1, 1, 0.5), (day(0), day(0), 2, 1, 2, 0.5)]
    )


def test_order_status_transitions(run):
    status_updates = [
        ("A", 0),
        ("A", 1),
        (None, 1.5),
        ("A", 2),
        ("B", 2),
        ("A", 3),
        ("B", 3.5),
        ("B", 3.5),
    ]
    result_df = run(
        order_records=[order("o", 1.0, *update) for update in status_updates]
        + [order(None)]
    )
    assert_rows_equal(
        result_df, [("A", "B", 2, 1, 75.0, 120.0), ("B", "A", 1, 1, 60.0, 60.0)]
    )


def test_inventory_stockouts(run):
    stock_updates = [
        (0, 0),
        (0, 1),
        (50, 1),
        (-1, 2),
        (None, 2),
        (8, 3),
        (7, 3),
        (0, 4),
        (0, 4),
    ]
    result_df = run(
        inventory_records=[reading("i", *update) for update in stock_updates]
        + [reading(None, 0, 0)]
    )
    assert_rows_equal(
        result_df, [("i", at(0), 2, at(3), 7), ("i", at(4), 1, None, None)]
    )


def test_dq_failure_streaks(run):
    log_rows = [
        make_check_log_row(1, False),
        *[make_check_log_row(3, False)] * 2,
        make_check_log_row(4),
        make_check_log_row(5, False, minute=4),
    ]
    result_df = run(check_log=[*log_rows, make_check_log_row(2, check="other")]).drop(
        "layer", "table_name"
    )
    expected_streaks = [(1, at(1), at(3), 2, at(4)), (5, at(4), at(4), 1, None)]
    assert_rows_equal(
        result_df, [("t_not_empty", *streak) for streak in expected_streaks]
    )


def test_dq_metric_anomalies(run):
    metrics = [90.0, 10.0, 20.0, 30.0, NAN, 37.6, 1.0, 2.0, 3.0, 10.0]
    log_rows = [
        make_check_log_row(run_id, metric=metric)
        for run_id, metric in enumerate(metrics)
    ]
    result_df = run(
        check_log=[*log_rows, log_rows[1], make_check_log_row(1, check="t_NOT_EMPTY")]
    )
    baselines = {
        0: None,
        1: None,
        2: None,
        3: 20.0,
        5: 25.0,
        6: 30.0,
        7: 25.0,
        8: 20.0,
        9: 10.0,
    }
    expected = [
        (run_id, median, 5 <= run_id <= 8) for run_id, median in baselines.items()
    ]
    assert_rows_equal(result_df.select("run_id", "baseline", "anomalous"), expected)


def test_dq_arrival_delay(run):
    delays = [-1, *[0] * 9, *[5] * 8, 86_400, 86_401]
    payments = [payment(None, None, minute=0.015, delay=delay) for delay in delays]
    result_df = run(payment_records=payments, inventory_records=[reading("i", 1, 0)])
    assert_rows_equal(
        result_df, [("payments", day(0), 20, 1, 1, 0, 86_400, 86_401, 86_401)]
    )


def test_dq_distribution_drift(run):
    baseline_orders = [order(f"o{n}", float(n)) for n in range(1, 11)]
    sunday_orders = [
        order("a", float(n), minute=3 * MINUTES_PER_DAY - 1) for n in range(1, 11)
    ]
    monday_orders = [
        order("a", amount, minute=3 * MINUTES_PER_DAY)
        for amount in [1.0] * 10 + [NAN, None]
    ]
    psi = 0.45 * math.log(5.5) + 9 * 0.05 * math.log(2)
    result_df = run(
        stored_orders=[*baseline_orders, order("x", INF)],
        order_records=sunday_orders + monday_orders,
    )
    assert_rows_equal(result_df, [(day(-4), 10, 0.0, False), (day(3), 10, psi, True)])


def test_silver_orders_as_of(run):
    original = order("a", 1.0)
    updated = order("a", NAN, minute=14 * MINUTES_PER_DAY)
    records = [
        updated,
        order("a", 9.0, minute=14 * MINUTES_PER_DAY),
        order("b", minute=61 * MINUTES_PER_DAY),
        order(None),
    ]
    expected = [
        (at(days=14), *original),
        (at(days=31), *updated),
        (at(days=61), *updated),
    ]
    assert_rows_equal(run(stored_orders=[original], order_records=records), expected)


def test_dq_daily_volume(run):
    messages = [
        ("orders", None, None, at(days=offset)) for offset in [0, 0, 0, 0, 1, 1, 2, 4]
    ]
    result_df = run(bronze_events=[*messages, ("Orders", None, None, at(days=9))])
    order_stats = [
        (4, None, True),
        (2, 4.0, True),
        (1, 3.0, False),
        (0, 7 / 3, False),
        (1, 1.75, True),
    ]
    empty_topic_stats = [(0, None, False), *[(0, 0.0, False)] * 4]
    stats_by_topic = {
        "orders": order_stats,
        "customers": empty_topic_stats,
        "inventory": empty_topic_stats,
        "payments": empty_topic_stats,
    }
    expected = [
        (topic, day(n), *stats[n])
        for topic, stats in stats_by_topic.items()
        for n in range(5)
    ]
    assert_rows_equal(result_df, expected)


def test_dq_profile(run):
    rows = [("", 0.0), ("😀 ", -0.0), ("a", 6.0), ("a", NAN), (None, NAN), (None, None)]
    result_df = run(
        order_records=[
            (order_id, None, amount, "X", 2, at()) for order_id, amount in rows
        ]
    )
    null_numeric_stats = [None] * 4
    null_length_stats = [None] * 2
    assert_rows_equal(
        result_df,
        [
            ("order_id", 6, 2, 3, *null_numeric_stats, 0, 2),
            ("customer_id", 6, 6, 0, *null_numeric_stats, *null_length_stats),
            ("amount", 6, 1, 3, 0.0, 6.0, 2.0, math.sqrt(8), *null_length_stats),
            ("status", 6, 0, 1, *null_numeric_stats, 1, 1),
            ("created_at", 6, 0, 1, 2.0, 2.0, 2.0, 0.0, *null_length_stats),
            ("ingested_at", 6, 0, 1, *null_numeric_stats, *null_length_stats),
        ],
    )


def test_dq_gold_reconciliation(run):
    stored_orders = [
        order(str(status), 10.0, status) for status in ("ok", "off", None, "new")
    ]
    gold_rows = [
        ("ok", 10.009),
        ("off", 10.011),
        (None, 10.0),
        (None, NAN),
        ("old", None),
    ]
    assert_rows_equal(
        run(
            stored_orders=stored_orders,
            stored_summary=[(*row, 1, at()) for row in gold_rows],
        ),
        [
            ("ok", 1, 10.0, 1, 1, 10.009, "ok"),
            ("off", 1, 10.0, 1, 1, 10.011, "different"),
            (None, 1, 10.0, 2, 2, 10.0, "repeated"),
            ("new", 1, 10.0, 0, 0, 0.0, "missing_in_gold"),
            ("old", 0, 0.0, 1, 1, 0.0, "missing_in_silver"),
        ],
    )


def test_dq_suite_by_day(run):
    first_day_orders = [
        order(None, -0.01),
        order(None, None),
        order("a", NAN, ""),
        order("a", 0.0, None),
    ]
    result_df = run(
        order_records=[*first_day_orders, order("a", minute=MINUTES_PER_DAY)]
    )
    metrics = {
        "order_id_no_nulls": 50.0,
        "customer_id_no_nulls": 0.0,
        "amount_no_nulls": 25.0,
        "status_no_nulls": 25.0,
        "no_duplicates_on_order_id": 2.0,
        "amount_in_range": 1.0,
        "status_allowed_values": 1.0,
    }
    expected = [
        (day(0), name, 4, metric, metric == 0) for name, metric in metrics.items()
    ]
    assert_rows_equal(
        result_df, expected + [(day(1), name, 1, 0.0, True) for name in metrics]
    )


def test_dq_failed_rows(run):
    valid_orders = [order("zero", 0.0, customer=""), order("nan", NAN)]
    invalid_orders = [
        order("a", -INF, "PENDING "),
        order("b", None, None, customer=None),
    ]
    expected_failures = [("a", "amount_in_range"), ("a", "status_allowed_values")]
    expected_failures += [
        ("b", f"{column}_no_nulls") for column in ("customer_id", "amount", "status")
    ]
    result_df = run(stored_orders=valid_orders + invalid_orders).select(
        "order_id", "check_name"
    )
    assert_rows_equal(
        result_df,
        [(order_id, f"silver_orders_{check}") for order_id, check in expected_failures],
    )


def test_dq_allowed_values(run):
    orders = [order("a", status="pending", minute=n) for n in (3, 1, 1)] + [
        order("b", status=None)
    ]
    assert_rows_equal(
        run(
            order_records=orders,
            payment_records=[payment("p", "a", "PENDING", method="")],
        ),
        [
            ("order_records", "status", "pending", 3, at(1), at(3)),
            ("payment_records", "status", "PENDING", 1, at(), at()),
            ("payment_records", "method", "", 1, at(), at()),
        ],
    )


def test_gold_top_customers(run):
    tied_orders = [
        order(customer_id, 5 + n * 1e-6, DONE, customer=customer_id)
        for n, customer_id in enumerate("ABCDEFGHIJK")
    ]
    top_customer_orders = [
        order("1", 9.0, DONE, customer="z"),
        order("2", -1.0, DONE, customer="z"),
    ]
    excluded_orders = [
        order("3", INF, DONE),
        order("4", 99.0),
        order("5", 99.0, DONE, customer=None),
    ]
    expected = [
        (day(0), n + 2, customer_id, 5 + n * 1e-6, 1)
        for n, customer_id in enumerate("ABCDEFGHI")
    ]
    assert_rows_equal(
        run(stored_orders=tied_orders + top_customer_orders + excluded_orders),
        [(day(0), 1, "z", 8.0, 2), *expected],
    )


def test_gold_rolling_revenue(run):
    amounts_by_day = {-1: 1.0, 0: 2.0, 5: NAN, 6: -4.0}
    stored_orders = [
        order(str(offset), amount, None, day=offset)
        for offset, amount in amounts_by_day.items()
    ]
    assert_rows_equal(
        run(stored_orders=[*stored_orders, replace_created_at(order("x"), None)]),
        [
            (None, day(-1), 1.0, 1.0, 1.0, 1),
            (None, day(0), 2.0, 3.0, 2.0, 2),
            (None, day(5), 0.0, 3.0, 2.0, 3),
            (None, day(6), -4.0, -2.0, -2.0, 3),
        ],
    )


def test_gold_daily_sales(run):
    timestamps = [0, 86_399, 86_400, -1, None, 253_402_300_799, 253_402_300_800]
    amounts = [1.0, -3.0, NAN, 1.0, None, 1.0, 1.0]
    stored_orders = [
        replace_created_at(order(str(ts), amount), ts)
        for ts, amount in zip(timestamps, amounts)
    ]
    daily_totals = [
        (date(1970, 1, 1), -2.0, 2),
        (date(1970, 1, 2), None, 1),
        (date.max, 1.0, 1),
    ]
    assert_rows_equal(
        run(stored_orders=stored_orders).drop("status"), [*daily_totals, (None, 2.0, 3)]
    )


def test_silver_merge_changes(run):
    stored_orders = [order("same", NAN), order("stale", minute=1), order("tie")]
    updates = [
        order("same", NAN, minute=5),
        order("stale", 1.0),
        order("tie", None, DONE, day=1),
    ]
    assert_rows_equal(
        run(
            stored_orders=stored_orders,
            order_records=[*updates, order("new"), order(None)],
        ),
        [
            ("same", "unchanged", None, "PENDING", "PENDING", NAN, NAN),
            ("stale", "stale", None, "PENDING", "PENDING", 10.0, 10.0),
            ("tie", "update", "amount,status,created_at", "PENDING", DONE, 10.0, None),
            ("new", "insert", None, None, "PENDING", None, 10.0),
        ],
    )


def test_silver_topics_gated(run):
    inventory_records = [
        reading("i", -1, 0),
        reading("i", 0, 1),
        ("j", "12", None, None, None, at()),
    ]
    messages = landed(customer("c"), topic=CUSTOMERS) + landed(
        *inventory_records, topic=INVENTORY
    )
    assert_rows_equal(
        run(bronze_events=messages).filter("NOT passed").drop("table_name", "passed"),
        [
            ("silver_customers_email_no_nulls", 100.0, "WARN"),
            ("silver_inventory_quantity_no_nulls", 50.0, "ERROR"),
            ("silver_inventory_sku_format", 1.0, "WARN"),
            ("silver_payments_not_empty", 0.0, "ERROR"),
        ],
    )
