"""Data quality suites for the Silver tables and the Gold summary."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from cupel.quality.checks import (
    WARN,
    Check,
    HasColumns,
    InRange,
    Matches,
    NotEmpty,
    NotNull,
    OneOf,
    RowCheck,
    Unique,
)
from cupel.schemas import (
    CUSTOMERS,
    INGESTED_AT,
    INVENTORY,
    ORDER_STATUSES,
    ORDERS,
    PAYMENT_METHODS,
    PAYMENT_STATUSES,
    PAYMENTS,
    Topic,
)

# Formats required by the producers' data contract, as regex patterns for `Matches`.
UUID_V4 = "[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}"
STOCK_CODE = "[0-9]{13}"
EMAIL = "[^@]*@.*"
NOT_EMPTY = ".+"


@dataclass(frozen=True)
class Suite:
    """The data quality checks for one table. Check names start with `prefix`."""

    layer: str
    table_name: str
    prefix: str
    readable_check: str
    checks: Sequence[Check]


def _build_silver_suite(topic: Topic, *row_checks: RowCheck) -> Suite:
    prefix = f"silver_{topic.name}"
    table_checks = (
        HasColumns((*topic.fields, INGESTED_AT)),
        NotEmpty(),
        Unique([topic.key]),
    )
    return Suite(
        "silver", topic.name, prefix, f"{prefix}_readable", (*table_checks, *row_checks)
    )


ORDER_ROW_CHECKS: tuple[RowCheck, ...] = (
    *map(NotNull, ("order_id", "customer_id", "amount", "status")),
    InRange("amount", minimum=0),
    OneOf("status", ORDER_STATUSES),
)
SILVER_ORDERS = _build_silver_suite(ORDERS, *ORDER_ROW_CHECKS)
# Violations that do not affect any reported metric are only warnings.
SILVER_CUSTOMERS = _build_silver_suite(
    CUSTOMERS,
    NotNull("name", severity=WARN),
    NotNull("email", severity=WARN),
    Matches("email", EMAIL, severity=WARN),
)
SILVER_INVENTORY = _build_silver_suite(
    INVENTORY,
    NotNull("quantity"),
    InRange("quantity", minimum=0),
    Matches("sku", STOCK_CODE, severity=WARN),
)
SILVER_PAYMENTS = _build_silver_suite(
    PAYMENTS,
    NotNull("order_id"),
    NotNull("status"),
    OneOf("status", PAYMENT_STATUSES),
    OneOf("method", PAYMENT_METHODS),
)
SILVER_SUITES = {
    suite.table_name: suite
    for suite in (SILVER_ORDERS, SILVER_CUSTOMERS, SILVER_INVENTORY, SILVER_PAYMENTS)
}

_SUMMARY_COLUMNS = ("status", "total_revenue", "order_count")
GOLD_SUMMARY = Suite(
    layer="gold",
    table_name="daily_sales_summary",
    prefix="gold_sales_summary",
    readable_check="gold_sales_readable",
    checks=(
        HasColumns(_SUMMARY_COLUMNS),
        NotEmpty(),
        *map(NotNull, _SUMMARY_COLUMNS),
        InRange("total_revenue", minimum=0),
        InRange("order_count", minimum=1),
    ),
)
