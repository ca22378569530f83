"""Bronze to Silver: typed tables that hold the latest version of each order, customer and so on."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, struct, when

from cupel.functions.values import first_matching_label, sum_or_zero
from cupel.logs import log_event
from cupel.operators.latest import latest, get_latest_with_counts, get_version_columns
from cupel.operators.merge import merge, not_older, preview_merge
from cupel.operators.payloads import parse, parse_all
from cupel.schemas import (
    CUSTOMERS,
    INGESTED_AT,
    INVENTORY,
    ORDERS,
    PAYMENTS,
    FieldType,
    Topic,
)
from cupel.sources.bronze import Bronze
from cupel.sources.datasets import load
from cupel.sources.lake import silver_table, create_scratch_lake
from cupel.sources.table import STORED, write_scratch_table


class TransformCounts(NamedTuple):
    read: int
    parsed: int
    deduplicated: int


def transform(
    spark: SparkSession, bronze: str, silver: str, topic: Topic = ORDERS
) -> TransformCounts:
    """Parse a Bronze topic and upsert the latest record per key into Silver, creating it if needed.

    Bronze is the source of truth, so its version replaces the stored row even if that is newer.
    A field added to the topic becomes a new column; a changed type raises `SchemaConflictError`.

    Bronze is read once.
    """
    return upsert_latest(parse_all(Bronze(spark, bronze).read(), topic), silver, topic)


def upsert_latest(
    records: DataFrame, silver: str, topic: Topic = ORDERS
) -> TransformCounts:
    """Upsert the latest record per key. Records with a null key are counted but not written.

    The counts are collected as observed metrics during the write, which avoids an extra scan.
    """
    has_key = col(topic.key).isNotNull()
    observation = Observation()
    latest_df = get_latest_with_counts(records, topic.key).observe(
        observation,
        sum_or_zero("versions").alias("read"),
        sum_or_zero(when(has_key, col("versions"))).alias("parsed"),
        count(topic.key).alias("deduplicated"),
    )
    table = silver_table(records.sparkSession, silver, topic)
    table.upsert(latest_df.filter(has_key).drop("versions"), grouped=True)

    counts = TransformCounts(**observation.get)
    log_event(
        "rows_parsed",
        layer="bronze_to_silver",
        topic=topic.name,
        row_count=counts.parsed,
    )
    log_event(
        "rows_deduplicated",
        layer="silver",
        topic=topic.name,
        row_count=counts.deduplicated,
    )
    return counts


def merge_audit(silver: DataFrame, records: DataFrame) -> DataFrame:
    """Preview a conditional merge: each order's action, with status and amount before and after."""
    is_stale = col("action") == "stale"
    audit_columns = []
    for name in ("status", "amount"):
        before = col(STORED)[name]
        after = when(is_stale, before).otherwise(col(name))
        audit_columns += [before.alias(f"{name}_before"), after.alias(f"{name}_after")]
    preview_df = preview_merge(silver, records, ORDERS.key)
    return preview_df.select(ORDERS.key, "action", "changed_columns", *audit_columns)


def diff_snapshots(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return each key whose row differs between two Silver snapshots, with the change type."""
    version = struct(*get_version_columns(before, key))
    old, new = col("old"), col("new")
    change_conditions = {
        "inserted": old.isNull(),
        "deleted": new.isNull(),
        "set_back": new[INGESTED_AT] < old[INGESTED_AT],
    }
    joined_df = before.select(key, version.alias("old")).join(
        after.select(key, version.alias("new")), key, "full"
    )
    return joined_df.filter(~old.eqNullSafe(new)).select(
        key,
        first_matching_label(change_conditions, otherwise="updated").alias("change"),
        old[INGESTED_AT].alias("ingested_before"),
        new[INGESTED_AT].alias("ingested_after"),
    )


def _run_silver_transform(
    spark: SparkSession, data_dir: str, topic: Topic, *seed_datasets: str
) -> DataFrame:
    lake = create_scratch_lake(spark, data_dir, "bronze_events", *seed_datasets)
    transform(spark, lake.bronze, lake.silver, topic)
    return silver_table(spark, lake.silver, topic).read()


def silver_orders_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the Silver orders table from the latest message of each order in Bronze."""
    return _run_silver_transform(spark, data_dir, ORDERS)


def silver_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest message of each order in Bronze into the stored Silver table."""
    return _run_silver_transform(spark, data_dir, ORDERS, "stored_orders")


def silver_upsert_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the orders changed by the daily upsert, flagging those reverted to an older version.

    That happens when an order's newer message has expired from Bronze and an older one is resent.
    """
    upserted_df = silver_orders_upsert(spark, data_dir)
    return diff_snapshots(
        load(spark, data_dir, "stored_orders"), upserted_df, ORDERS.key
    )


def silver_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert orders with a currency field into a Silver table written before that field existed."""
    return _run_silver_transform(
        spark, data_dir, ORDERS.with_fields(currency=FieldType.TEXT), "stored_orders"
    )


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the customers topic to a Silver table of each customer's latest details."""
    return _run_silver_transform(spark, data_dir, CUSTOMERS)


def silver_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the inventory topic to a Silver table of each item's latest stock level."""
    return _run_silver_transform(spark, data_dir, INVENTORY)


def silver_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote the payments topic to a Silver table of each payment's latest state."""
    return _run_silver_transform(spark, data_dir, PAYMENTS)


def silver_parse_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid Bronze order messages into typed records, without deduplicating."""
    return parse(load(spark, data_dir, "bronze_events"), ORDERS)


def silver_dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate typed order records, keeping the most recently ingested version of each order."""
    return latest(load(spark, data_dir, "order_records"), "order_id")


def silver_merge_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge an incremental batch into Silver, ignoring replays older than the stored row."""
    silver = silver_table(
        spark, create_scratch_lake(spark, data_dir, "stored_orders").silver
    )
    return merge(silver, load(spark, data_dir, "order_records"), not_older).read()


def silver_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an audit table of the action a conditional merge takes for each incoming order."""
    silver = load(spark, data_dir, "stored_orders")
    return write_scratch_table(
        merge_audit(silver, load(spark, data_dir, "order_records")), "merge-audit"
    )
