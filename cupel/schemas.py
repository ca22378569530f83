"""Topic definitions and table schemas for the retail feed."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

INGESTED_AT = "ingested_at"

# Values allowed by the producers' data contract.
ORDER_STATUSES = ("PENDING", "COMPLETED", "CANCELLED")
PAYMENT_METHODS = ("CREDIT_CARD", "PAYPAL", "BITCOIN")
PAYMENT_STATUSES = ("SUCCESS", "FAILED")


class FieldType(Enum):
    """The data type of a payload field. Fractional epoch seconds are truncated."""

    TEXT = "text"
    NUMBER = "number"
    INTEGER = "integer"
    EPOCH = "epoch"

    @property
    def sql_type(self) -> str:
        return {FieldType.TEXT: "string", FieldType.NUMBER: "double"}.get(
            self, "bigint"
        )


@dataclass(frozen=True)
class Topic:
    """A topic and the fields of its JSON payload. The first field is the entity key."""

    name: str
    fields: dict[str, FieldType]

    @property
    def key(self) -> str:
        return next(iter(self.fields))

    @property
    def schema(self) -> str:
        """The DDL schema of the topic's typed records: payload fields, then message timestamp."""
        payload_ddl = ", ".join(
            f"{name} {field_type.sql_type}" for name, field_type in self.fields.items()
        )
        return f"{payload_ddl}, {INGESTED_AT} timestamp_ntz"

    def with_fields(self, **extra_fields: FieldType) -> Topic:
        return Topic(self.name, {**self.fields, **extra_fields})


ORDERS = Topic(
    "orders",
    {
        "order_id": FieldType.TEXT,
        "customer_id": FieldType.TEXT,
        "amount": FieldType.NUMBER,
        "status": FieldType.TEXT,
        "created_at": FieldType.EPOCH,
    },
)
CUSTOMERS = Topic(
    "customers",
    {
        "customer_id": FieldType.TEXT,
        "name": FieldType.TEXT,
        "email": FieldType.TEXT,
        "address": FieldType.TEXT,
        "created_at": FieldType.EPOCH,
    },
)
INVENTORY = Topic(
    "inventory",
    {
        "item_id": FieldType.TEXT,
        "sku": FieldType.TEXT,
        "quantity": FieldType.INTEGER,
        "location": FieldType.TEXT,
        "updated_at": FieldType.EPOCH,
    },
)
PAYMENTS = Topic(
    "payments",
    {
        "payment_id": FieldType.TEXT,
        "order_id": FieldType.TEXT,
        "method": FieldType.TEXT,
        "status": FieldType.TEXT,
        "processed_at": FieldType.EPOCH,
    },
)
TOPICS = {topic.name: topic for topic in (ORDERS, CUSTOMERS, INVENTORY, PAYMENTS)}

BROKER_MESSAGE_SCHEMA = (
    "topic string, partition_id bigint, msg_offset bigint, key binary, value binary, "
    "timestamp timestamp_ntz"
)
BRONZE_SCHEMA = "topic string, key string, value string, timestamp timestamp_ntz"
BRONZE_WITH_OFFSETS_SCHEMA = (
    "topic string, partition_id bigint, msg_offset bigint, key string, value string, "
    "timestamp timestamp_ntz"
)
SALES_SUMMARY_SCHEMA = (
    "status string, total_revenue double, order_count bigint, updated_at timestamp_ntz"
)
CHECK_RESULT_SCHEMA = (
    "check_name string, passed boolean, metric_value double, threshold double, message string, "
    "severity string"
)
CHECK_LOG_SCHEMA = f"run_id bigint, layer string, table_name string, {CHECK_RESULT_SCHEMA}, checked_at timestamp_ntz"
