"""Tests for the physical plan properties that determine query cost on large tables."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame

from cupel.operators.latest import latest
from cupel.operators.payloads import parse
from cupel.plans.history import build_snapshots, build_scd2_history
from cupel.plans.sales import rank_top_customers
from cupel.quality.checks import run_checks
from cupel.quality.suites import SILVER_ORDERS
from cupel.schemas import BRONZE_SCHEMA, ORDERS
from cupel.session import settings
from cupel.sources.bronze import Bronze
from cupel.sources.lake import silver_table
from cupel.sources.table import Table
from tests.support import NO_BROADCAST_NO_AQE_CONF, at, create_df, landed, order, orders

HASH_EXCHANGE = "Exchange hashpartitioning"


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with settings(
        spark, NO_BROADCAST_NO_AQE_CONF | {"spark.sql.maxMetadataStringLength": 1_000}
    ):
        yield


@pytest.fixture
def records(spark) -> DataFrame:
    return orders(spark, *[order(f"o{n}", minute=n) for n in range(200)])


@pytest.fixture
def silver(spark, lake, records) -> Table:
    return silver_table(spark, lake.silver).upsert(records)


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def find_file_scans(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line]


def test_transform_prunes_partitions_parses_once_and_aggregates_before_shuffle(
    spark, lake
):
    create_df(spark, landed(order("a")), BRONZE_SCHEMA).write.partitionBy(
        "topic"
    ).parquet(lake.bronze)
    plan = get_query_plan(
        latest(parse(Bronze(spark, lake.bronze).read(), ORDERS), "order_id")
    )
    (scan,) = find_file_scans(plan)
    assert "= orders)" in scan.partition("PartitionFilters")[2]
    assert "ReadSchema: struct<value:string,timestamp:timestamp_ntz>" in scan
    # The second from_json call is the fallback for payloads the first cannot parse reliably.
    assert plan.count("from_json") == 2
    assert (
        plan.count(HASH_EXCHANGE) == 1
        and "partial_max" in plan.partition(HASH_EXCHANGE)[2]
    )


def test_silver_suite_uses_single_scan(silver):
    assert (
        len(
            find_file_scans(
                get_query_plan(run_checks(silver.read(), SILVER_ORDERS.checks))
            )
        )
        == 1
    )


def test_table_read_uses_single_pruned_scan_after_repeated_upserts(spark, silver):
    silver.upsert(orders(spark, order("o1"))).upsert(orders(spark, order("o2")))
    plan = get_query_plan(silver.read().select("status", "amount"))
    (scan,) = find_file_scans(plan)
    assert "customer_id" not in scan and "Join" not in plan


def test_top_customers_applies_window_group_limit_before_final_shuffle(silver):
    below_last_shuffle = get_query_plan(rank_top_customers(silver.read())).partition(
        HASH_EXCHANGE
    )[2]
    assert "WindowGroupLimit" in below_last_shuffle


def test_snapshots_and_scd2_history_use_single_shuffle(records):
    assert (
        get_query_plan(
            build_snapshots(records, "order_id", [at(5), at(50), at(500)])
        ).count(HASH_EXCHANGE)
        == 1
    )
    history_plan = get_query_plan(build_scd2_history(records, "order_id", ["status"]))
    assert (history_plan.count(HASH_EXCHANGE), history_plan.count(" Sort [")) == (1, 1)
