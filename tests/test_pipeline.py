"""Tests for batch steps, individually and end to end: reruns, halts, crashes and corrections."""

from __future__ import annotations

import math
import random
import shutil
from datetime import date
from pathlib import Path
from urllib.parse import unquote

import pytest

from cupel.plans import pipeline
from cupel.plans.backfill import backfill_history
from cupel.plans.compaction import RowCountMismatchError, compact_bronze
from cupel.plans.gold import aggregate, order_day, aggregate_sales
from cupel.plans.pipeline import run_daily_batch, run_medallion, quarantine_invalid_rows
from cupel.plans.recovery import merge_recovered
from cupel.plans.retention import archive_expired
from cupel.plans.running_totals import apply_increment, read_totals
from cupel.plans.silver import transform
from cupel.quality.gate import probe, validate
from cupel.quality.losses import message_fates
from cupel.quality.suites import SILVER_ORDERS
from cupel.schemas import BROKER_MESSAGE_SCHEMA, BRONZE_SCHEMA
from cupel.sources.broker import FileBroker
from cupel.sources.bronze import Bronze, get_active_segments
from cupel.sources.datasets import load, location, read_table
from cupel.sources.lake import silver_table
from cupel.sources.table import Table
from cupel.streaming.ingest import start_ingest
from cupel.streaming.running import append_to_files, await_queries
from tests.support import (
    INF,
    NAN,
    ParquetStreamSource,
    assert_rows_equal,
    at,
    crash,
    list_data_files,
    create_df,
    landed,
    order,
    orders,
    collect_rows,
    sent,
)


@pytest.fixture
def bronze(spark, lake) -> ParquetStreamSource:
    return ParquetStreamSource(spark, lake.bronze, BRONZE_SCHEMA)


def get_step_states(run) -> list[str]:
    return [step.state for step in run.steps]


def totals(spark, lake) -> list[tuple]:
    return collect_rows(read_table(spark, lake.gold).drop("updated_at"))


def test_transform_reports_row_counts_and_is_idempotent(spark, lake, bronze, reports):
    latest = [order("a", None, "COMPLETED", minute=5), order("b")]
    bronze.add(
        *landed(order("a"), order("b"), order(None), *latest),
        ("orders", None, "{", at()),
    )
    for _ in range(2):
        assert transform(spark, lake.bronze, lake.silver) == (6, 4, 2)
        assert_rows_equal(read_table(spark, lake.silver), latest)
    assert [report["row_count"] for report in reports("rows_parsed")] == [4, 4]
    assert [report["row_count"] for report in reports("rows_deduplicated")] == [2, 2]


def test_stale_status_remains_in_gold_until_full_refresh(spark, lake):
    silver = silver_table(spark, lake.silver)
    silver.upsert(
        orders(spark, order("a", 1.0), order("b", NAN, None), order("c", 2.0, "GONE"))
    )
    assert aggregate(spark, lake.silver, lake.gold, at(1)) == 3
    silver.upsert(orders(spark, order("c", INF)))

    current = [("PENDING", 1.0, 2, at(2)), (None, None, 1, at(2))]
    for _ in range(2):
        aggregate(spark, lake.silver, lake.gold, at(2))
    assert_rows_equal(read_table(spark, lake.gold), [*current, ("GONE", 2.0, 1, at(1))])
    aggregate(spark, lake.silver, lake.gold, at(2), full_refresh=True)
    assert_rows_equal(read_table(spark, lake.gold), current)


def test_halted_batch_resumes_at_failed_quality_gate(spark, lake, bronze, reports):
    invalid_order = order("bad", -1.0, "lost", minute=1)
    bronze.add(*landed(order("good", 7.5), order("bad"), invalid_order))

    run = run_daily_batch(spark, lake, "monday")
    assert (run.halted, get_step_states(run)) == (
        True,
        ["success", "failed", "skipped", "skipped"],
    )
    assert not Path(lake.gold).exists()

    for _ in range(2):
        quarantine_invalid_rows(spark, lake.silver, lake.rejected_rows)
    failed_checks = [
        "silver_orders_amount_in_range",
        "silver_orders_status_allowed_values",
    ]
    assert_rows_equal(
        read_table(spark, lake.rejected_rows), [(*invalid_order, failed_checks)]
    )

    assert get_step_states(run_daily_batch(spark, lake, "monday")) == ["success"] * 4
    assert len(reports("rows_parsed")) == 1
    assert totals(spark, lake) == [("PENDING", 7.5, 1)]


def test_crashed_batch_revalidates_silver_before_building_gold(
    spark, lake, bronze, reports
):
    bronze.add(*landed(order("a")))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(pipeline, "aggregate", crash)
        run_daily_batch(spark, lake, "monday")
    silver_table(spark, lake.silver).upsert(orders(spark, order("meanwhile", -5.0)))

    assert get_step_states(run_daily_batch(spark, lake, "monday"))[1:3] == [
        "failed",
        "skipped",
    ]
    assert len(reports("rows_parsed")) == 1


def test_gold_quality_gate_fails_on_null_revenue(spark, lake, bronze):
    bronze.add(*landed(order("a", NAN)))
    assert get_step_states(run_daily_batch(spark, lake, "monday")) == [
        *["success"] * 3,
        "failed",
    ]


def test_medallion_run_processes_each_message_exactly_once(spark, lake, tmp_path):
    broker = ParquetStreamSource(spark, tmp_path / "broker", BROKER_MESSAGE_SCHEMA)

    def run_and_count_rows() -> list[int]:
        assert not run_medallion(spark, FileBroker(broker.path), lake).halted
        paths = lake.bronze, lake.rejected_messages, lake.silver
        return [read_table(spark, path).count() for path in paths]

    broker.add(
        *sent(order("a", 5.0), order("a", NAN, minute=1), order("b", customer=None))
    )
    assert run_and_count_rows() == run_and_count_rows() == [3, 2, 1]
    assert totals(spark, lake) == [("PENDING", 5.0, 1)]
    reasons_df = read_table(spark, lake.rejected_messages).select("reason")
    assert_rows_equal(reasons_df, [("non_finite",), ("customer_id_no_nulls",)])

    broker.add(
        *sent(order("a", 6.0, "COMPLETED", minute=2), order("a", 9.0, minute=-1))
    )
    assert run_and_count_rows() == [5, 2, 1]
    assert totals(spark, lake) == [("COMPLETED", 6.0, 1)]


def test_incremental_totals_match_full_rebuild_and_upsert_only_changed_days(
    spark, lake
):
    rng = random.Random(2)
    amounts = [0.1, 19.99, -3.0, 0.0, 5e-324, 1e300, NAN, INF, None]
    records = [
        order(
            f"o{n % 40}",
            rng.choice(amounts),
            rng.choice(["A", "B", None]),
            n,
            day=n % 3,
        )
        for n in rng.sample(range(200), 200)
    ]
    silver = silver_table(spark, lake.silver)
    gold = Table(spark, lake.gold, ["day", "status"])
    upsert_counts, original_upsert = [], gold.upsert

    def upsert_spy(df, *args, **kwargs):
        upsert_counts.append(df.count())
        return original_upsert(df, *args, **kwargs)

    gold.upsert = upsert_spy
    for increment in (
        records[:100],
        records[100:],
        records[:100],
        [order("late", day=9)],
    ):
        apply_increment(silver, gold, orders(spark, *increment))

    assert_rows_equal(
        read_totals(gold),
        collect_rows(aggregate_sales(silver.read(), order_day(), "status")),
    )
    assert upsert_counts[-2:] == [0, 1]


def test_correcting_extreme_amount_leaves_no_rounding_error(spark, lake):
    silver = silver_table(spark, lake.silver)
    gold = Table(spark, lake.gold, ["status"])
    apply_increment(silver, gold, orders(spark, order("a", 0.1), order("b", 1e300)))
    apply_increment(silver, gold, orders(spark, order("b", 0.2, minute=1)))
    assert collect_rows(read_totals(gold)) == [("PENDING", math.fsum([0.1, 0.2]), 2)]

    # Another job's write to Silver leaves Gold out of sync, which forces a full rebuild.
    apply_increment(
        silver.upsert(orders(spark, order("b", 3.0, "COMPLETED"))), gold, orders(spark)
    )
    assert_rows_equal(read_totals(gold), [("PENDING", 0.1, 1), ("COMPLETED", 3.0, 1)])


def test_compaction_between_ingest_runs_does_not_lose_or_duplicate_rows(
    spark, lake, tmp_path
):
    broker = ParquetStreamSource(spark, tmp_path / "broker", BROKER_MESSAGE_SCHEMA)
    bronze = Bronze(spark, lake.bronze)
    topics = ["orders", "50% off/2024"]
    messages = [
        (topic, 0, 0, None, value, at()) for topic in topics for value in (b"x", None)
    ]
    rows = [(topic, None, value, at()) for topic in topics for value in ("x", None)]

    def ingest(num_files: int) -> None:
        for _ in range(num_files):
            broker.add(*messages)
        source = FileBroker(broker.path)
        checkpoint = lake.checkpoint("ingest")
        await_queries(start_ingest(spark, source, lake.bronze, checkpoint, topics))

    ingest(num_files=4)
    assert compact_bronze(bronze) == (8, 2)
    assert compact_bronze(bronze) == (2, 2)
    ingest(num_files=2)
    assert_rows_equal(bronze.read(), rows * 6)
    assert len(read_table(spark, lake.bronze).inputFiles()) == 6
    assert compact_bronze(bronze) == (6, 4)
    assert_rows_equal(bronze.read(), rows * 6)

    await_queries(
        append_to_files(
            bronze.stream(), str(tmp_path / "copy"), lake.checkpoint("copy")
        )
    )
    assert_rows_equal(read_table(spark, str(tmp_path / "copy")), rows * 6)

    for (name,) in bronze.covered_files(
        get_active_segments(bronze.history())
    ).collect():
        Path(lake.bronze, unquote(name)).unlink()
    assert_rows_equal(read_table(spark, lake.bronze), rows * 6)


def test_compaction_is_not_committed_on_row_count_mismatch(spark, lake, monkeypatch):
    topic = ParquetStreamSource(
        spark,
        f"{lake.bronze}/topic=orders",
        BRONZE_SCHEMA.removeprefix("topic string, "),
    )
    for minute in range(6):
        topic.add((None, "x", at(minute)))
    bronze = Bronze(spark, lake.bronze)
    total_bytes = sum(file.stat().st_size for file in Path(topic.path).iterdir())

    with monkeypatch.context() as patch, pytest.raises(RowCountMismatchError):
        patch.setattr(type(bronze.read()), "coalesce", lambda df, _: df.limit(5))
        compact_bronze(bronze)
    assert bronze.read().count() == 6
    assert compact_bronze(bronze, target_bytes=total_bytes // 2 + 1) == (6, 2)
    assert bronze.read().count() == 6


def test_load_reads_only_compacted_files(spark, tmp_path):
    path = location(str(tmp_path), "bronze_events")
    messages_df = create_df(
        spark, landed(*[order(f"o{n}") for n in range(9)]), BRONZE_SCHEMA
    )
    messages_df.write.option("maxRecordsPerFile", 1).partitionBy("topic").parquet(path)
    assert compact_bronze(Bronze(spark, path)) == (9, 1)
    loaded_df = load(spark, str(tmp_path), "bronze_events")
    assert (len(loaded_df.inputFiles()), loaded_df.count()) == (1, 9)


def overwrite_pages(file: Path) -> None:
    """Simulate corrupt Parquet pages, with an intact footer and no checksum file to detect them."""
    content = file.read_bytes()
    file.write_bytes(
        content[:4] + bytes(len(content) // 2) + content[4 + len(content) // 2 :]
    )
    file.with_name(f".{file.name}.crc").unlink()


@pytest.mark.parametrize(
    "damage", [lambda file: shutil.rmtree(file.parent), Path.unlink, overwrite_pages]
)
def test_corrupt_silver_fails_gate_and_preserves_gold(
    spark, lake, bronze, monkeypatch, damage
):
    bronze.add(*landed(*[order(f"o{n}", minute=n * 60) for n in range(1_000)]))
    assert not run_daily_batch(spark, lake, "monday", max_loss_pct=None).halted
    damage(Path(lake.silver, min(list_data_files(lake.silver))))

    for run_suite in (probe, validate):
        (result,) = run_suite(spark, SILVER_ORDERS, lake.silver).results
        assert (result.check_name, result.passed) == ("silver_orders_readable", False)
    monkeypatch.setattr(pipeline, "transform", lambda *_: None)
    assert (
        get_step_states(run_daily_batch(spark, lake, "tuesday", max_loss_pct=None))[1]
        == "failed"
    )
    assert totals(spark, lake) == [("PENDING", 10_000.0, 1_000)]


@pytest.mark.parametrize("broken, halted", [(1, False), (19, True)])
def test_daily_batch_halts_above_5_percent_loss(
    spark, lake, bronze, reports, broken, halted
):
    duplicates = [order("a", minute=n // 2) for n in range(19)]
    other_topic = [("payments", None, "{}", at())] * 500
    bronze.add(
        *landed(*duplicates),
        *[("orders", None, "{", at(days=1))] * broken,
        *other_topic,
    )
    assert (
        run_daily_batch(spark, lake, "monday").halted
        == halted
        != Path(lake.gold).exists()
    )
    assert len(reports("check")) == (9 if halted else 16)
    assert_rows_equal(
        [tuple(report.values()) for report in reports("message_loss")],
        [
            (at().date(), 19, 1, 18, 0, 0.0, 5.0, True, "WARN"),
            (at(days=1).date(), broken, 0, 0, broken, 100.0, 5.0, False, "WARN"),
            (
                None,
                19 + broken,
                1,
                18,
                broken,
                50.0 if halted else 5.0,
                5.0,
                not halted,
                "ERROR",
            ),
        ],
    )


def test_latest_message_missing_from_silver_counts_as_lost(spark):
    orders_df = orders(spark, order("a"), order("a", minute=1), order("b"), order("c"))
    counts_df = message_fates(
        orders_df, orders(spark, order("a"), order("c"), order("z")), "order_id"
    )
    assert_rows_equal(counts_df, [(at().date(), 4, 1, 1, 2)])


def test_merge_recovered_is_idempotent_and_rejects_invalid_orders(spark, lake):
    silver_table(spark, lake.silver).upsert(
        orders(spark, order("tie", 9.0), order("b", minute=5))
    )
    quoted = [
        order("tie", "1"),
        order("b", "2"),
        order("c", "0"),
        order("c", "-4", minute=9),
    ]
    for _ in range(2):
        merged = merge_recovered(
            create_df(spark, landed(*quoted) * 2, BRONZE_SCHEMA), lake.silver, lake.work
        )
        assert_rows_equal(
            merged.read(), [order("tie", 1.0), order("b", minute=5), order("c", 0.0)]
        )
        assert_rows_equal(
            read_table(spark, lake.work).select("order_id", "amount"), [("c", -4.0)]
        )


def test_backfill_records_daily_changes_and_preserves_days_outside_range(spark, lake):
    def get_date(day_offset: int) -> date:
        return at(days=day_offset).date()

    versions_df = orders(
        spark,
        order("old", 1e300, minute=-9_999),
        order("old", 0.5, None, minute=1_440),
        *(
            order("new", amount, status)
            for amount, status in ((2.0, "DRAFT"), (NAN, "PENDING"))
        ),
        order("new", 3.0, "DONE", minute=2 * 1_440 - 0.001),
    )
    backfill_history(versions_df, lake.gold, get_date(0), get_date(1))
    expected = [
        (get_date(0), "PENDING", 1e300, 2, 1, 0, 0),
        (get_date(1), "PENDING", None, 0, 0, 0, 2),
        *((get_date(n), None, 0.5, 1, 0, 2 - n, 0) for n in (1, 2)),
        *((get_date(n), "DONE", 3.0, 1, 0, 2 - n, 0) for n in (1, 2)),
    ]
    assert_rows_equal(
        backfill_history(versions_df, lake.gold, get_date(1), get_date(2)).read(),
        expected,
    )


@pytest.mark.parametrize("crash_after_archiving", [False, True])
def test_archiving_does_not_lose_or_duplicate_rows(spark, lake, crash_after_archiving):
    def append_to_bronze(*messages: tuple) -> None:
        create_df(spark, messages, BRONZE_SCHEMA).write.parquet(
            lake.bronze, "append", "topic"
        )

    def failing_append(*args, append=Table.append):
        crash(crash_after_archiving and append(*args))

    bronze = Bronze(spark, lake.bronze)
    cutoff = at(10)
    expired = [*landed(order("a"), order("a")), ("orders", None, None, at(9))]
    ties = landed(order("a", 1.0, minute=5), order("a", 2.0, minute=5))
    retained = [*ties, ("orders", "k", "{", cutoff), ("other", None, "{", at())]
    append_to_bronze(*expired, *retained, *landed(order("b")))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Table, "append", failing_append)
        archive_expired(bronze, lake.work, cutoff)
    assert bronze.read().count() == 8

    append_to_bronze(*landed(order("b", minute=99)))
    for _ in range(2):
        assert_rows_equal(
            archive_expired(bronze, lake.work, cutoff).read(),
            expired + landed(order("b")),
        )
        assert_rows_equal(
            read_table(spark, lake.bronze), retained + landed(order("b", minute=99))
        )
