"""Streaming tests for restarts, replayed batches and late data. Corrupt messages are synthetic."""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import timedelta, timezone
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import unhex

from cupel.quality.checks import InRange, NotNull
from cupel.schemas import (
    BROKER_MESSAGE_SCHEMA,
    BRONZE_SCHEMA,
    INVENTORY,
    ORDERS,
    PAYMENTS,
)
from cupel.session import settings
from cupel.sources.broker import Kafka, FileBroker, from_kafka_columns, get_offset_lag
from cupel.sources.bronze import Bronze
from cupel.sources.datasets import read_table
from cupel.sources.table import Table
from cupel.streaming import lag
from cupel.streaming.copies import start_dedup
from cupel.streaming.counters import aggregate_counters, start_violation_counter
from cupel.streaming.hourly import HourlyTables, correct_hours, start_hourly_sales
from cupel.streaming.ingest import start_ingest, start_validated_ingest
from cupel.streaming.lag import committed_offsets, kafka_backlog, start_lag_monitor
from cupel.streaming.payments import (
    MatchTables,
    MatchTimeBounds,
    start_order_payments,
    get_awaiting_payment_orders,
)
from cupel.streaming.running import await_queries, for_each_batch
from cupel.streaming.sales import start_live_totals
from cupel.streaming.settings import stream_settings
from cupel.streaming.silver import start_quarantine, start_silver
from cupel.streaming.stock import start_stock_alerts
from tests.support import (
    NAN,
    ParquetStreamSource,
    assert_rows_equal,
    at,
    crash,
    create_df,
    landed,
    order,
    collect_rows,
)


@pytest.fixture
def feed(spark, tmp_path) -> Callable[..., ParquetStreamSource]:
    return lambda schema, name="feed": ParquetStreamSource(
        spark, tmp_path / name, schema
    )


@pytest.fixture
def checkpoint(tmp_path) -> str:
    return str(tmp_path / "checkpoint")


@pytest.fixture
def late(tmp_path) -> str:
    return str(tmp_path / "late")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


def simulate_crash_before_last_commit(checkpoint: str) -> None:
    """Delete the latest commit log entry, simulating a crash after the last batch was written."""
    for commits_dir in Path(checkpoint).rglob("commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def test_ingest_is_exactly_once_and_hides_uncommitted_files(
    spark, feed, output, checkpoint
):
    broker = feed(BROKER_MESSAGE_SCHEMA)

    def run_ingest() -> None:
        await_queries(start_ingest(spark, FileBroker(broker.path), output, checkpoint))

    broker.add(
        ("orders", 0, 1, b"", b"\xff{", at()), ("heartbeats", 0, 1, None, b"{}", at())
    )
    run_ingest()
    (committed_file,) = Path(output, "topic=orders").glob("*.parquet")
    committed_file.with_name("part-unfinished.parquet").write_bytes(
        committed_file.read_bytes()
    )
    simulate_crash_before_last_commit(checkpoint)
    broker.add(
        ("orders", 0, 2, b"", b"\xff{", at()), ("payments", 0, 1, None, None, at(-9))
    )
    run_ingest()
    run_ingest()
    expected = [*[("orders", "", "�{", at())] * 2, ("payments", None, None, at(-9))]
    assert_rows_equal(Bronze(spark, output).read(), expected)


def test_file_with_old_modification_time_is_ingested(spark, feed, output, checkpoint):
    broker = feed(BROKER_MESSAGE_SCHEMA)
    for offset in (1, 2):
        broker.add(("orders", 0, offset, None, b"{}", at()))
        if offset == 2:
            os.utime(Path(broker.path, "2.parquet"), (1, 1))
        await_queries(start_ingest(spark, FileBroker(broker.path), output, checkpoint))
    assert Bronze(spark, output).read().count() == 2


def test_ingest_with_trigger_interval_runs_until_stopped(
    spark, feed, output, checkpoint
):
    broker = feed(BROKER_MESSAGE_SCHEMA)
    query = start_ingest(
        spark, FileBroker(broker.path), output, checkpoint, every="0.1 seconds"
    )
    try:
        for offset in (1, 2):
            broker.add(("orders", 0, offset, None, b"{}", at()))
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert Bronze(spark, output).read().count() == 2


def test_batch_failure_propagates_to_caller(feed, checkpoint):
    def fail(*_):
        raise ConnectionError("made-up failure")

    with pytest.raises(StreamingQueryException, match="made-up failure"):
        await_queries(
            for_each_batch(
                feed(ORDERS.schema).add(order("a")).stream(), fail, checkpoint
            )
        )


def test_stream_settings_respect_session_overrides_and_restore_conf(spark):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    original_conf = spark.conf.getAll
    with stream_settings(spark, keeps_running=True):
        assert "RocksDB" in spark.conf.get(provider_key)
    with settings(spark, {provider_key: "their.Store"}), stream_settings(spark, True):
        assert spark.conf.get(provider_key) == "their.Store"
    assert spark.conf.getAll == original_conf


def test_each_message_is_either_ingested_or_dead_lettered(
    spark, feed, lake, output, checkpoint
):
    reasons = {
        b'{"item_id": 7, "quantity": NaN}': None,
        None: "empty_payload",
        b" \r\n": "empty_payload",
        b'{"item_id": "\xff"}': "bad_encoding",
        b'[{"item_id": "i"}]': "unparseable",
        b'{"order_id": "o"}': "missing_key",
        b'{"item_id": "i", "item_id": null}': "missing_key",
    }
    messages = [
        ("inventory", 0, n, None, value, at()) for n, value in enumerate(reasons)
    ]
    broker = FileBroker(feed(BROKER_MESSAGE_SCHEMA).add(*messages).path)
    for _ in range(2):
        await_queries(
            *start_validated_ingest(spark, broker, lake.bronze, output, checkpoint)
        )
        simulate_crash_before_last_commit(checkpoint)
    assert_rows_equal(read_table(spark, lake.bronze).select("msg_offset"), [(0,)])
    dead_letters_df = read_table(spark, output).select(unhex("value_hex"), "reason")
    assert_rows_equal(dead_letters_df, [*reasons.items()][1:])


def test_stale_message_does_not_overwrite_newer_row(spark, feed, output, checkpoint):
    bronze = feed(BRONZE_SCHEMA)
    latest = [order("a", 2.0, minute=5), order("b", 4.0, minute=5)]
    for batch in (
        [latest[0], order("b", 3.0, minute=5)],
        [order("a", 9.0), latest[1]],
        [],
    ):
        await_queries(
            start_silver(bronze.add(*landed(*batch)).stream(), output, checkpoint)
        )
        simulate_crash_before_last_commit(checkpoint)
    assert_rows_equal(read_table(spark, output), latest)


def test_quarantine_is_idempotent_on_replay(spark, feed, lake, output, checkpoint):
    stream_df = (
        feed(BRONZE_SCHEMA).add(*landed(order("a"), order("b", NAN)) * 2).stream()
    )
    for _ in range(2):
        await_queries(
            start_quarantine(stream_df, output, lake.rejected_messages, checkpoint)
        )
        simulate_crash_before_last_commit(checkpoint)
    assert_rows_equal(read_table(spark, output), [order("a")] * 2)
    assert_rows_equal(
        read_table(spark, lake.rejected_messages).select("reason"),
        [("non_finite",)] * 2,
    )


@pytest.mark.parametrize("thin_first", [False, True])
def test_dedup_drops_duplicates_across_restarts_and_evicts_expired_state(
    spark, feed, output, late, checkpoint, reports, thin_first
):
    source = feed(ORDERS.schema)
    first = [order("a", NAN), order("a", 0.0), order(None, None, None)]
    later = [order("a", NAN, minute=1), order("b", minute=3_000)]
    too_late = order("c", minute=1_560)
    on_time = order("c", minute=1_560.001)
    duplicates = [*first, order("a", -0.0), order("a", -NAN)]
    for batch in (first * 2, duplicates + later, [later[1], too_late, on_time]):
        stream_df = source.add(*batch).stream()
        await_queries(
            start_dedup(stream_df, output, late, checkpoint, thin_first=thin_first)
        )
        simulate_crash_before_last_commit(checkpoint)
    assert_rows_equal(read_table(spark, output), [*first, *later, on_time])
    assert_rows_equal(read_table(spark, late), [too_late])
    assert reports("stream_batch")[-1]["state_rows"] == 2


def test_state_is_preserved_across_trigger_modes(spark, feed, output, late, checkpoint):
    source, delivered = feed(ORDERS.schema), []
    for order_id, interval in (("a", None), ("b", "0.1 seconds"), ("c", None)):
        delivered.append(order(order_id))
        query = start_dedup(
            source.add(*delivered).stream(), output, late, checkpoint, every=interval
        )
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    assert_rows_equal(read_table(spark, output), delivered)


def test_hourly_window_is_emitted_once_and_corrected_with_late_data(
    spark, feed, lake, output, late, checkpoint, reports
):
    source = feed(ORDERS.schema)
    tables = HourlyTables(output, lake.work, late)

    def process_batch(*batch: tuple) -> list[tuple]:
        await_queries(
            start_hourly_sales(source.add(*batch).stream(), tables, checkpoint)
        )
        simulate_crash_before_last_commit(checkpoint)
        return collect_rows(read_table(spark, output))

    assert process_batch(order("a", 1.0), order("wrong clock", day=400)) == []
    on_time = order("b", 2.0, minute=1_440)
    too_late = order("c", 4.0, minute=1_440.001)
    window_closing_order = order("d", minute=2 * 1_440, day=2)
    assert process_batch(on_time, too_late, window_closing_order) == [
        (at(), "PENDING", 2, 3.0)
    ]
    assert process_batch(order("straggler", 8.0)) == [(at(), "PENDING", 2, 3.0)]
    assert [report["left_out"] for report in reports("hourly_sales")] == [1, 1, 1]
    reasons = {"wrong clock": "unusable", "c": "late", "straggler": "missed_its_hour"}
    assert_rows_equal(
        read_table(spark, late).select("order_id", "reason"), reasons.items()
    )
    for _ in range(2):
        corrected = correct_hours(spark, tables, lake.gold)
        assert_rows_equal(corrected.read(), [(at(), "PENDING", 4, 15.0, 1, 4.0)])


def test_replayed_batch_is_not_double_counted(spark, feed, lake, output, checkpoint):
    source = feed(ORDERS.schema)
    checks = [NotNull("status"), InRange("amount", 0)]
    batch = [order("a", -1.0), order("b", NAN)]
    for _ in range(2):
        simulate_crash_before_last_commit(checkpoint)
        stream_df = source.add(*batch).stream()
        await_queries(
            start_violation_counter(stream_df, checks, output, lake.work, checkpoint)
        )
    assert_rows_equal(read_table(spark, output), batch * 2)
    expected = [
        ("status_no_nulls", 4, 0, 0.0, True),
        ("amount_in_range", 4, 2, 50.0, False),
    ]
    assert_rows_equal(aggregate_counters(read_table(spark, lake.work)), expected)


def test_updated_order_is_retracted_from_previous_total(spark, feed, lake, checkpoint):
    source = feed(ORDERS.schema)
    changes = [
        order("a", 4.0, "COMPLETED", minute=1),
        order("b", 8.0, "LATE", minute=-1),
    ]
    for batch in ([order("a", 1.0), order("b", NAN, None)], changes, []):
        stream_df = source.add(*batch).stream()
        await_queries(start_live_totals(stream_df, lake.silver, lake.gold, checkpoint))
        simulate_crash_before_last_commit(checkpoint)
    totals_df = read_table(spark, lake.gold).select(
        "status", "total_revenue", "order_count"
    )
    assert_rows_equal(totals_df, [("COMPLETED", 4.0, 1), (None, None, 1)])


@pytest.fixture
def match(feed, lake, output, late, checkpoint):
    """Return a function that adds orders and payments (order ID and minute) and matches them."""
    order_source = feed(ORDERS.schema, "orders")
    payment_source = feed(PAYMENTS.schema, "payments")
    tables = MatchTables(output, lake.work, late)
    bounds = MatchTimeBounds(lateness=timedelta(minutes=1))

    def process_batch(
        new_orders: dict[str, float], *payments: tuple, status: str = "SUCCESS"
    ) -> None:
        order_source.add(
            *[order(order_id, minute=minute) for order_id, minute in new_orders.items()]
            * 2
        )
        payment_source.add(
            *[
                ("p", order_id, "PAYPAL", status, 0, at(minute))
                for order_id, minute in payments
            ]
        )
        await_queries(
            start_order_payments(
                order_source.stream(),
                payment_source.stream(),
                tables,
                checkpoint,
                bounds,
            )
        )

    return process_batch


@pytest.mark.parametrize(
    "failures, minute", [(1, 62), (0, 122)], ids=["failing", "silent"]
)
def test_orders_time_out_without_successful_payments(
    spark, match, lake, output, failures, minute
):
    for order_id, now in (("a", 0), ("b", minute - 2), ("c", minute)):
        match({order_id: now}, *[(order_id, now)] * failures, status="FAILED")
        assert_rows_equal(
            read_table(spark, output), [("a", at(0), None, None)] * (order_id == "c")
        )
    assert_rows_equal(
        read_table(spark, lake.work).select("order_id").dropna(), [("b",), ("c",)]
    )


def test_orders_are_matched_timed_out_or_pending(
    spark, match, lake, output, late, reports
):
    match({"a": 0, "unpaid": 0}, ("a", -10.001), ("a", -10), ("a", -10))
    match({"waiting": 200, "b": 200}, ("a", 60), ("a", 60.001), ("b", 200))
    expected = [
        ("a", at(0), "p", at(-10)),
        ("a", at(0), "p", at(60)),
        ("b", at(200), "p", at(200)),
        ("unpaid", at(0), None, None),
    ]
    assert_rows_equal(read_table(spark, output), expected)
    open_events_df = read_table(spark, lake.work)
    assert_rows_equal(
        open_events_df.select("order_id").dropna(), [("waiting",), ("b",), ("b",)]
    )
    assert_rows_equal(
        get_awaiting_payment_orders(open_events_df), [("waiting", at(200))]
    )

    match({"a": 0, "b": 200}, ("b", 200), ("waiting", 260))
    assert_rows_equal(
        read_table(spark, output), [*expected, ("waiting", at(200), "p", at(260))]
    )
    assert [report["too_late"] for report in reports("payment_matching")] == [0, 0, 1]
    assert_rows_equal(read_table(spark, late), [("a", None, at(0))])


def test_prepaid_order_is_not_marked_unpaid_after_crash(spark, match, output):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Table, "replace", crash)
        match({"early": 0, "b": 61}, ("early", -10), ("b", 61))
    match({"c": 500}, ("c", 500))
    expected = [("early", at(-10)), ("b", at(61)), ("c", at(500))]
    assert_rows_equal(read_table(spark, output).select("order_id", "paid_at"), expected)


def test_stock_alerts_alternate_across_restarts(
    spark, feed, lake, output, late, checkpoint
):
    source = feed(INVENTORY.schema)
    too_late = (5, 80)
    for batch in (
        [(0, 50), (10, 9), (10, 70)],
        [too_late, (20, 0), (30, 10)],
        [(99_999, 9)],
    ):
        simulate_crash_before_last_commit(checkpoint)
        source.add(
            *[("i", None, quantity, None, 0, at(minute)) for minute, quantity in batch]
        )
        await_queries(
            start_stock_alerts(source.stream(), output, lake.work, late, checkpoint)
        )
    expected = [(at(10), "low", 9), (at(30), "restocked", 10), (at(99_999), "low", 9)]
    assert_rows_equal(read_table(spark, output).drop("item_id"), expected)
    assert_rows_equal(read_table(spark, late), [("i", at(5), 80)])


def test_lag_monitor_alerts_on_lagging_partitions(
    spark, feed, lake, output, checkpoint, reports
):
    minutes = {
        ("orders", 0): [0, 1, 2, 30, 62],
        ("payments", 3): [3, 4],
        ("inventory", 1): [70],
    }
    messages = [
        (*partition, n, None, None, at(n))
        for partition, times in minutes.items()
        for n in times
    ]
    source = feed(BROKER_MESSAGE_SCHEMA)
    common_args = spark, FileBroker(source.path), lake.bronze
    for is_second_batch in (False, True):
        source.add(
            *[
                message
                for message in messages
                if (message[-1] > at(3)) == is_second_batch
            ]
        )
        if is_second_batch:
            await_queries(start_lag_monitor(*common_args, output, checkpoint))
        await_queries(
            start_ingest(*common_args, lake.checkpoint("ingest"), keep_offsets=True)
        )
        await_queries(start_lag_monitor(*common_args, output, checkpoint))

    readings_df = read_table(spark, output)
    backlog_df = readings_df.filter("reading = 1").select(
        "topic", "backlog", "lag_seconds", "behind"
    )
    expected = [("orders", 2, 3600.0, True), ("payments", 1, 60.0, False)]
    assert_rows_equal(backlog_df, [*expected, ("inventory", 1, None, True)])
    caught_up_df = readings_df.filter("reading = 2 AND landed_per_second > 0").select(
        "topic", "landed"
    )
    assert_rows_equal(
        caught_up_df, [(topic, len(times)) for (topic, _), times in minutes.items()]
    )
    assert [report["partitions_behind"] for report in reports("consumer_lag")] == [
        0,
        2,
        0,
    ]


def test_kafka_records_are_mapped_to_broker_message_schema(spark):
    record = (b"k", b"v", "orders", 2, 7, at(5).replace(tzinfo=timezone.utc), 0)
    schema = (
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int"
    )
    messages_df = from_kafka_columns(create_df(spark, [record], schema))
    assert messages_df.dtypes == create_df(spark, [], BROKER_MESSAGE_SCHEMA).dtypes
    assert_rows_equal(messages_df, [("orders", 2, 7, b"k", b"v", at(5))])
    assert Kafka("broker:9092", {"maxOffsetsPerTrigger": "5"}).reader_options(
        ["a", "b"]
    ) == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "5",
    }


def test_offset_lag_is_computed_from_kafka_source_progress():
    kafka_progress = {
        "description": "KafkaV2[Subscribe[orders]]",
        "endOffset": {"orders": {"0": 40, "1": 7}},
        "latestOffset": {"orders": {"0": 100, "1": 7, "2": 3}},
    }
    file_progress = {
        "description": "FileStreamSource[lake]",
        "endOffset": {"logOffset": 1},
    }
    assert get_offset_lag([kafka_progress, file_progress]) == {
        "orders/0": 60,
        "orders/1": 0,
        "orders/2": 3,
    }


def test_committed_offsets_exclude_uncommitted_batches(spark, checkpoint):
    assert committed_offsets(spark, checkpoint) == {}
    # Synthetic checkpoint for a Kafka query, with batch 11 not yet committed.
    files = {
        f"offsets/{n}": f'v1\n{{}}\n{{"orders":{{"0":{n},"1":7}}}}' for n in (9, 10, 11)
    }
    for name, content in (files | {"commits/9": "", "commits/10": ""}).items():
        Path(checkpoint, name).parent.mkdir(parents=True, exist_ok=True)
        Path(checkpoint, name).write_text(content)
    assert committed_offsets(spark, checkpoint) == {"orders/0": 10, "orders/1": 7}


def test_kafka_backlog_is_end_offsets_minus_committed_offsets(
    spark, tmp_path, checkpoint, monkeypatch
):
    # Stub the Kafka topics with an empty directory and use synthetic offsets.
    def fake_subscribe(kafka, spark, topics):
        assert kafka.reader_options(topics)["startingOffsets"] == "latest"
        return FileBroker(str(tmp_path)).subscribe(spark, topics)

    committed = {"orders/0": 10, "orders/1": 7}
    latest = {"orders/0": 25, "orders/1": 7, "orders/2": 3}
    monkeypatch.setattr(Kafka, "subscribe", fake_subscribe)
    monkeypatch.setattr(
        lag,
        "committed_offsets",
        lambda _, path: committed if path == checkpoint else latest,
    )
    backlog = kafka_backlog(spark, Kafka("broker:9092"), checkpoint)
    assert backlog == {"orders/0": 15, "orders/1": 0, "orders/2": 3}
