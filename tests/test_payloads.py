"""Tests that compare JSON parsing with Python's parser. All payloads, valid or malformed, are synthetic."""

from __future__ import annotations

import json
import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from cupel.functions.values import decode_utf8
from cupel.operators.payloads import (
    get_accepted_records,
    to_messages,
    build_format_checks,
    parse,
    rejected_messages,
    triage,
)
from cupel.plans.publish import event_envelope
from cupel.plans.recovery import recover_records
from cupel.quality.structure import discover_payload_fields, count_contract_violations
from cupel.schemas import BRONZE_SCHEMA, INVENTORY, ORDERS
from cupel.sources.datasets import RECORD_TABLES
from tests.odd_data import generate_edge_case_tables
from tests.support import INF, NAN, assert_rows_equal, at, create_df, collect_rows

JSON_KEYS = [
    '"order_id"',
    '"order\\u005fid"',
    '"ORDER_ID"',
    '"customer_id"',
    '"amount"',
    '"status"',
]
JSON_KEYS += [
    '"created_at"',
    '"a\\"b"',
    '":"',
    '""',
    '"x12"',
    '"closing"',
    '"_corrupt"',
]
JSON_STRINGS = [
    '"a"',
    '""',
    '" "',
    '"12.5"',
    '"NaN"',
    '"INF"',
    '"+Infinity"',
    '"}"',
    '":"',
    '"é😀"',
]
JSON_STRINGS += [
    '"q\\"r\\" s"',
    '"\\\\"',
    '"\\\\u0022"',
    '"\\u0022"',
    '"\\u00e9\\n"',
    '"x\\": \\"y"',
]
JSON_SCALARS = [
    "0",
    "7",
    "-12",
    "10.5",
    "-0.25",
    "1709251200.75",
    "null",
    "true",
    "NaN",
    "-Infinity",
]
JSON_SCALARS += ["9007199254740993", "9223372036854775807", "9223372036854775808"]
JSON_NESTED_VALUES = ['{"order_id":"inner"}', '[":","b"]', "{}", "[]"]
NOISE_TOKENS = [
    '"',
    "\\",
    "}",
    "{",
    "]",
    ",",
    ":",
    "'",
    "\n",
    "\x01",
    "0",
    "x",
    "+",
    " ",
    "INF",
    "{}",
]


def generate_payloads(count: int) -> list[str]:
    rng = random.Random(7)
    payloads = []
    for _ in range(count):
        colon, comma = rng.choice([(":", ","), (": ", ", "), (" :\t", " ,\n")])
        keys = ['"order_id"', *rng.choices(JSON_KEYS, k=rng.randrange(6))]
        values = rng.choices(
            JSON_STRINGS + JSON_SCALARS + JSON_NESTED_VALUES, k=len(keys)
        )
        text = "{" + comma.join(map(colon.join, zip(keys, values))) + "}"
        offset = rng.randrange(len(text) + 1)
        mutations = [
            text[:offset],
            text[:offset] + rng.choice(NOISE_TOKENS) + text[offset:],
            f"[{text}]",
        ]
        mutations += [text + rng.choice(NOISE_TOKENS), f" {text}\r\n", f"{text},{text}"]
        payloads.append(rng.choice(mutations) if rng.random() < 0.4 else text)
    return payloads


def decoded(text: str | None) -> dict | None:
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def as_string(value: object) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def as_double(value: object) -> float | None:
    return float(value) if type(value) in (int, float) else None


def as_long(value: object) -> int | None:
    fits_in_long = as_double(value) is not None and -(2**63) <= value < 2**63
    return int(value) if fits_in_long else None


def messages(spark, payloads, topic="orders"):
    return create_df(
        spark,
        [(topic, None, text, at(i)) for i, text in enumerate(payloads)],
        BRONZE_SCHEMA,
    )


@pytest.fixture(scope="module")
def payloads():
    return [None, "", " \t\n", "null", "7", '"text"', "{}", *generate_payloads(6_000)]


def test_parsed_records_match_python_parser(spark, payloads):
    string_fields = ("order_id", "customer_id", "status")
    expected = [
        (
            *[as_string(fields.get(name)) for name in string_fields],
            as_double(fields.get("amount")),
            as_long(fields.get("created_at")),
            at(i),
        )
        for i, fields in enumerate(map(decoded, payloads))
        if fields and fields.get("order_id") is not None
    ]
    actual = [
        (order_id, customer_id, status, amount, created_at, ingested_at)
        for order_id, customer_id, amount, status, created_at, ingested_at in collect_rows(
            parse(messages(spark, payloads), ORDERS)
        )
    ]
    assert len(expected) > 3_000
    assert_rows_equal(actual, expected)


def test_float_literals_in_string_fields_are_preserved_verbatim(spark):
    id_literals = [
        "1.10",
        "1.1",
        "12345678.5",
        "-0.0",
        "1e3",
        "1E+3",
        "2.50e-2",
        "1e400",
        "-1e400",
    ]
    id_literals += ["0." + "3" * 40, "[1.10,NaN,7]", '{"a":2.50,"b":"2.50, \\"1.0]"}']
    templates = [
        '{"order_id":%s,"amount":2.50}',
        ' { "amount" : 25e-1 , "order_id" : %s\n} ',
    ]
    messages_df = messages(
        spark, [template % literal for literal in id_literals for template in templates]
    )
    actual_df = parse(messages_df, ORDERS).select("order_id", "amount")
    assert_rows_equal(
        actual_df, [(literal, 2.5) for literal in id_literals for _ in templates]
    )


def test_malformed_float_literals_invalidate_payload(spark):
    malformed_literals = [
        "01.5",
        "1.",
        ".5",
        "1.e3",
        "1.5e",
        "1.5.5",
        "--1.5",
        "+1.5",
        '"a"1.5',
        '"a",1.5:2',
    ]
    messages_df = messages(
        spark, ['{"order_id":%s}' % literal for literal in malformed_literals]
    )
    assert_rows_equal(parse(messages_df, ORDERS), [])


def test_float_literal_is_preserved_at_end_of_large_payload(spark):
    padding = json.dumps({"notes": ['a "b" 1.0,'] * 20_000, "counts": [7] * 50_000})
    messages_df = messages(spark, ['{"extra":%s,"order_id":1.10}' % padding])
    assert_rows_equal(parse(messages_df, ORDERS).select("order_id"), [("1.10",)])


def get_rejection_reason(text: str | None) -> str | None:
    fields = decoded(text)
    if not text or not text.strip(" \t\n\v\f\r"):
        return "empty_payload"
    if fields is None:
        return "unparseable"
    if fields.get("order_id") is None:
        return "missing_key"
    numeric_values = fields.get("amount"), fields.get("created_at")
    if any(value is not None and as_double(value) is None for value in numeric_values):
        return "type_mismatch"
    return None if math.isfinite(numeric_values[0] or 0) else "non_finite"


def test_every_message_is_accepted_or_rejected_by_first_failed_check(spark, payloads):
    triaged_df = triage(messages(spark, payloads), ORDERS, build_format_checks(ORDERS))
    expected = [
        (None, text, at(i), get_rejection_reason(text))
        for i, text in enumerate(payloads)
    ]
    expected = [row for row in expected if row[-1]]
    assert len({row[-1] for row in expected}) == 5
    assert_rows_equal(rejected_messages(triaged_df), expected)
    assert get_accepted_records(triaged_df).count() == len(payloads) - len(expected)


def test_discovered_fields_match_python_parser(spark, payloads):
    type_names = {
        str: "string",
        int: "integer",
        float: "float",
        bool: "boolean",
        dict: "object",
    }
    type_names |= {list: "array", type(None): "null"}
    timestamps_by_field = {}
    for i, fields in enumerate(map(decoded, payloads)):
        for name, value in (fields or {}).items():
            timestamps_by_field.setdefault(
                ("orders", name, type_names[type(value)]), []
            ).append(at(i))
    expected = [
        (*key, len(times), min(times), max(times))
        for key, times in timestamps_by_field.items()
    ]
    assert_rows_equal(discover_payload_fields(messages(spark, payloads)), expected)


def test_contract_violations_match_python_parser(spark, payloads):
    violations = Counter()
    for fields in map(decoded, payloads):
        if fields is None:
            violations["not_an_object", None] += 1
        else:
            violations.update(
                ("missing", name) for name in ORDERS.fields.keys() - fields.keys()
            )
            violations.update(
                ("unexpected", name) for name in fields.keys() - ORDERS.fields.keys()
            )
    expected = [
        ("orders", *violation, count) for violation, count in violations.items()
    ]
    assert_rows_equal(
        count_contract_violations(messages(spark, payloads), [ORDERS]), expected
    )


@pytest.mark.parametrize(
    "text",
    [
        "{'order_id': 'a'}",
        '{order_id: "a"}',
        '{"order_id": "a",}',
        '{"order_id": "a"} and more',
        '{"order_id": "a"}{"order_id": "b"}',
        '{"order_id": "a"},{"closing":""}]}',
        '{"order_id": "a", "amount": 012}',
        '{"order_id": "a", "amount": +INF}',
        '{"order_id": "a", "amount": +Infinity}',
        '{"nested": {"order_id": "a"}}',
    ],
)
def test_almost_valid_payloads_produce_no_records(spark, text):
    assert parse(messages(spark, [text]), ORDERS).isEmpty()


def test_large_payload_is_fully_parsed_and_truncated_payload_is_dropped(spark):
    status = 'say "hi" \\ ' * 20_000
    text = json.dumps({"order_id": "a", "status": status, "amount": "1"})
    messages_df = messages(spark, [text, text[:-30]])
    assert [row.status for row in parse(messages_df, ORDERS).collect()] == [status]
    assert [row.amount for row in recover_records(messages_df, ORDERS).collect()] == [
        1.0
    ]
    assert discover_payload_fields(messages_df).count() == 3


def test_quantity_requires_integer_literal(spark):
    expected_by_literal = {
        "5": 5,
        "-3": -3,
        "5.0": None,
        "5e0": None,
        '"5"': None,
        "1" * 20: None,
    }
    raw_payloads = [
        f'{{"item_id": "i", "sku": "007", "quantity": {literal}}}'
        for literal in expected_by_literal
    ]
    actual_df = parse(messages(spark, raw_payloads, "inventory"), INVENTORY).select(
        "sku", "quantity"
    )
    assert_rows_equal(
        actual_df, [("007", quantity) for quantity in expected_by_literal.values()]
    )


def test_other_topics_are_not_parsed(spark):
    assert parse(messages(spark, ['{"order_id": "a"}'], "Orders"), ORDERS).isEmpty()


def test_recovers_only_messages_changed_by_repair(spark):
    raw_payloads = [
        '[{"order_id": "wrapped", "amount": 1}]',
        '{"ORDER_ID": "Upper", "Status": "Pending"}',
        '{"order_id": "quoted", "amount": "-10.50"}',
        '{"order_id": "iso", "created_at":"2024-03-01T12:30:00Z"}',
        '{"order_id": "first", "Order_Id": "last", "amount": "ten"}',
        '{"order_id": "escaped", "\\u0041mount": 2}',
        '{"order_id": "tidy", "amount": 1.5, "note": "UPPER"}',
        '{"order_id": "words", "amount": "1e3", "created_at": "2024-02-30T00:00:00Z"}',
        '[{"order_id": "one"}, {"order_id": "two"}]',
        '[[{"order_id": "deep"}]]',
        '{"ORDER_ID": null}',
        None,
    ]
    expected = [
        ("wrapped", None, 1.0, None, None, at(0)),
        ("Upper", None, None, "Pending", None, at(1)),
        ("quoted", None, -10.5, None, None, at(2)),
        ("iso", None, None, None, 1_709_296_200, at(3)),
        ("last", None, None, None, None, at(4)),
        ("escaped", None, 2.0, None, None, at(5)),
    ]
    assert_rows_equal(recover_records(messages(spark, raw_payloads), ORDERS), expected)


def test_message_serialization_round_trip_is_lossless(spark):
    records = [
        ('a "quoted"\\', "two\nlines\x00", 0.1 + 0.2, "é😀", 2**63 - 1, at(0)),
        ("", None, 5e-324, " ", -(2**63), at(1)),
        ("large", "c", 1.7976931348623157e308, None, None, at(2)),
    ]
    assert (
        collect_rows(
            parse(to_messages(create_df(spark, records, ORDERS.schema), ORDERS), ORDERS)
        )
        == records
    )


def test_serialized_payload_is_strict_json_with_all_fields(spark):
    records = [
        (None, None, amount, None, None, at()) for amount in (NAN, INF, -INF, None)
    ]
    for topic, key, value, _ in collect_rows(
        to_messages(create_df(spark, records, ORDERS.schema), ORDERS)
    ):
        assert (topic, key, json.loads(value)) == (
            "orders",
            None,
            dict.fromkeys(ORDERS.fields),
        )


def test_event_envelope_serializes_every_record_to_its_topic(spark, data_sets):
    def nullify_non_finite(value: object) -> object:
        return None if isinstance(value, float) and not math.isfinite(value) else value

    tables = generate_edge_case_tables()
    expected = Counter(
        (
            topic.name,
            record[0],
            tuple(zip(topic.fields, map(nullify_non_finite, record))),
            record[-1],
        )
        for name, topic in RECORD_TABLES.items()
        for record in tables[name]
    )
    actual = Counter(
        (topic, key, tuple(json.loads(value).items()), timestamp)
        for topic, key, value, timestamp in collect_rows(
            event_envelope(spark, data_sets["odd"])
        )
    )
    assert actual == expected
    assert event_envelope(spark, data_sets["empty"]).isEmpty()


def test_invalid_utf8_replacement_matches_python(spark):
    rng = random.Random(3)
    alphabet = b"a\x00\x80\x90\xa0\xbf\xc0\xc3\xe0\xe2\xed\xf0\xf4\xf5\xff"
    samples = [bytes(rng.choices(alphabet, k=rng.randrange(7))) for _ in range(5_000)]
    decoded_df = create_df(spark, zip(samples), "data binary").select(
        decode_utf8(col("data"))
    )
    assert collect_rows(decoded_df) == [
        (data.decode(errors="replace"),) for data in samples
    ]
