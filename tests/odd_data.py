"""Generate a small synthetic dataset with a high rate of edge cases and malformed records.

Keys are skewed: one ID accounts for a third of each table. Timestamps are coarse-grained, so ties
and exact boundary values are common. All names, addresses and corrupt payloads are synthetic.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime, timedelta
from random import Random
from uuid import UUID

from cupel.schemas import ORDER_STATUSES, PAYMENT_METHODS, PAYMENT_STATUSES, Topic
from cupel.sources.datasets import RECORD_TABLES
from tests.support import INF, NAN, at, epoch

EDGE_CASE_TEXTS = (None, "", " ", "é", "é", "😀", "￿", 'a "b"\\\n')
EDGE_CASE_AMOUNTS = (None, NAN, INF, -INF, 0.0, -0.0, -25.5, 12.345, 1e-9, 1e12)
EDGE_CASE_TIMESTAMPS = (
    datetime(1970, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 5),
    datetime(9999, 12, 30),
)
EDGE_CASE_EPOCHS = (
    None,
    0,
    -1,
    1_709_251_200_000,
    253_402_300_799,
    253_402_300_800,
    2**63 - 1,
    -(2**63),
)


def _maybe_inject_edge_case(
    chance: Random, default: object, edge_cases: Sequence
) -> object:
    return chance.choice(edge_cases) if chance.random() < 0.15 else default


def _text(chance: Random, default: str) -> str | None:
    return _maybe_inject_edge_case(
        chance,
        default,
        (*EDGE_CASE_TEXTS, None, default.swapcase(), f" {default}", f"{default}\n"),
    )


def _generate_id(chance: Random, entity: str, cardinality: int) -> str | None:
    index = 0 if chance.random() < 0.4 else chance.randrange(cardinality)
    return _text(
        chance, str(UUID(int=Random(f"{entity}{index}").getrandbits(128), version=4))
    )


def _generate_timestamps(chance: Random) -> tuple[int | None, datetime]:
    """Return an event time in epoch seconds and the corresponding message timestamp."""
    day = chance.choice((-9, 0, 1, 2, 9, 14, 15, 30, 31, 45, 46, 60, 61))
    sent_at = at(chance.choice((0, 10, 20, 60, 70, 130, 150, 1_430)), days=day)
    delay = chance.choice((0, 0, 5, 3_600, 86_400, 86_401, -7_200))
    jitter = timedelta(
        microseconds=_maybe_inject_edge_case(chance, 0, (1, -1, 500_000))
    )
    return (
        _maybe_inject_edge_case(chance, epoch(sent_at) - delay, EDGE_CASE_EPOCHS),
        sent_at + jitter,
    )


def _generate_order(chance: Random) -> tuple:
    amount = _maybe_inject_edge_case(
        chance, chance.randrange(40, 2_001) / 4, EDGE_CASE_AMOUNTS
    )
    status = _text(chance, chance.choice(ORDER_STATUSES))
    return (
        _generate_id(chance, "order", 400),
        _generate_id(chance, "customer", 90),
        amount,
        status,
        *_generate_timestamps(chance),
    )


def _generate_customer(chance: Random) -> tuple:
    email = f"user{chance.randrange(300)}@example." + _maybe_inject_edge_case(
        chance, "com", ["invalid"]
    )
    details = (
        f"Name {chance.randrange(2)}",
        email,
        f"{chance.randrange(300)} Émile Road\nTown",
    )
    if chance.random() < 0.3:
        details = "Guest", "guest@example.com", "No address"
    return (
        _generate_id(chance, "customer", 80),
        *[_text(chance, text) for text in details],
        *_generate_timestamps(chance),
    )


def _generate_inventory_reading(chance: Random) -> tuple:
    quantity = _maybe_inject_edge_case(
        chance, chance.choice((0, 0, 9, 10, 55, 100)), (None, -1, 101, 10**12)
    )
    sku = f"{chance.randrange(9):013d}"
    town = chance.choice(("Ash", "Ash", "Birch", "Cedar"))
    item_id = _generate_id(chance, "item", 25)
    return (
        item_id,
        _text(chance, sku),
        quantity,
        _text(chance, town),
        *_generate_timestamps(chance),
    )


def _generate_payment(chance: Random) -> tuple:
    method_and_status = [
        _text(chance, chance.choice(values))
        for values in (PAYMENT_METHODS, PAYMENT_STATUSES)
    ]
    return (
        _generate_id(chance, "payment", 300),
        _generate_id(chance, "order", 450),
        *method_and_status,
        *_generate_timestamps(chance),
    )


def _generate_payload(chance: Random, topic: Topic, record: tuple) -> str | None:
    fields = dict(zip(topic.fields, record))
    payload = json.dumps(fields)
    time_field = [*fields][-1]
    variants = (
        {name.upper(): value for name, value in fields.items()},
        {name: str(value) for name, value in fields.items()},
        dict([*fields.items()][:2]),
        fields | {"currency": "EUR", "extra": {topic.key: "inner", "list": [1, "}"]}},
        fields | {topic.key: chance.randrange(3)},
        fields
        | {
            time_field: chance.choice(
                (1_709_251_200.75, 1e30, "2024-03-01T12:30:00Z", True)
            )
        },
    )
    duplicate_key_json = (
        f'{payload[:-1]}, "{topic.key}": {chance.choice(("null", "7"))}}}'
    )
    malformed = (
        None,
        "",
        " \t\n",
        "{}",
        "null",
        "words",
        payload[:-9],
        f"[{payload}]",
        f"{payload} x",
    )
    edge_cases = (
        *map(json.dumps, variants),
        *malformed,
        duplicate_key_json,
        json.dumps(fields, indent=1),
    )
    return chance.choice(edge_cases) if chance.random() < 0.4 else payload


def _generate_broker_messages(chance: Random, bronze_rows: list[tuple]) -> list[tuple]:
    messages, last_offsets = [], {}
    for topic, key, value, sent_at in bronze_rows:
        partition = topic, chance.choice((0, 0, 1, 7))
        offset = last_offsets.get(partition, chance.choice((-5, 2**60)))
        last_offsets[partition] = offset = offset + _maybe_inject_edge_case(
            chance, 1, (2, 1_000)
        )
        payload = None if value is None else value.encode()
        payload = _maybe_inject_edge_case(
            chance,
            payload,
            (payload, b'{"order_id": "\xff"}', b"\xe2\x82", b"\xc0\x80 "),
        )
        messages.append(
            (*partition, offset, key.encode() if key else None, payload, sent_at)
        )
    return messages


def _generate_check_log(chance: Random) -> list[tuple]:
    rows = []
    for run_id in range(150):
        table = chance.choice(
            (("silver", "north"), ("silver", "North"), ("gold", "north"))
        )
        for check in chance.sample(("t_not_empty", "t_NOT_EMPTY", "t_no_nulls"), 2):
            metric = _maybe_inject_edge_case(
                chance, 100.0 + chance.randrange(9), (NAN, INF, 0.0, 150.0, -400.0)
            )
            severity = _maybe_inject_edge_case(chance, "ERROR", ("WARN", "error"))
            outcome = (
                chance.random() < 0.5,
                metric,
                1.0,
                _text(chance, "made up"),
                severity,
            )
            rows.append(
                (run_id, *table, check, *outcome, _generate_timestamps(chance)[1])
            )
    return rows


def _add_duplicates(chance: Random, rows: list[tuple]) -> list[tuple]:
    rows = rows + chance.choices(rows, k=len(rows) // 10) + rows[:1] * 30
    return chance.sample(rows, len(rows))


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = Random(seed)
    generators = zip(
        RECORD_TABLES,
        (
            _generate_order,
            _generate_customer,
            _generate_inventory_reading,
            _generate_payment,
        ),
    )
    tables = {
        name: [generate(rng) for _ in range(500)] for name, generate in generators
    }
    tables["bronze_events"] = [
        (
            _maybe_inject_edge_case(
                rng, topic.name, (topic.name, topic.name, "Orders", "heartbeats")
            ),
            _maybe_inject_edge_case(rng, None, (record[0],)),
            _generate_payload(rng, topic, record),
            record[-1],
        )
        for name, topic in RECORD_TABLES.items()
        for record in tables[name]
    ]
    for name in RECORD_TABLES:
        tables[name] += [
            (*row[:4], 0, timestamp)
            for row, timestamp in zip(tables[name], EDGE_CASE_TIMESTAMPS * 3)
        ]
    tables["check_log"] = _generate_check_log(rng)
    tables = {name: _add_duplicates(rng, rows) for name, rows in tables.items()}

    orders_by_id = {row[0]: row for row in [_generate_order(rng) for _ in range(700)]}
    orders_by_id |= {row[0]: row for row in tables["order_records"][:40]}
    summary_rows = [
        ("PENDING", 1.5, 1),
        ("PENDING", NAN, 0),
        (None, None, 2),
        (None, -3.0, 2),
    ]
    return tables | {
        "topic_messages": _generate_broker_messages(rng, tables["bronze_events"]),
        "stored_orders": [
            row for order_id, row in orders_by_id.items() if order_id is not None
        ],
        "stored_summary": [
            (*row, at(days=-30)) for row in summary_rows + [("RETIRED", 9.0, 3)] * 2
        ],
    }
