"""Cross-table checks: row loss, referential integrity, and Gold-to-Silver reconciliation."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, when

from cupel.functions.values import finite, first_matching_label, percent, sum_or_zero
from cupel.logs import log_event
from cupel.operators.payloads import parse_all
from cupel.quality.checks import ERROR, WARN, build_result_struct
from cupel.schemas import INGESTED_AT, FieldType, Topic
from cupel.sources.datasets import load
from cupel.sources.table import write_scratch_table

MAX_LOSS_PCT = 5.0
REVENUE_TOLERANCE = 0.01


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union tables with different schemas, so one aggregation can compare them without a join."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def log_check_results(results: DataFrame) -> bool:
    """Collect and log a small DataFrame of check results, and return whether all passed."""
    rows = results.collect()
    for row in rows:
        log_event(
            "check", logging.INFO if row.passed else logging.ERROR, **row.asDict()
        )
    return all(row.passed for row in rows)


def row_loss(
    counts: DataFrame,
    steps: Sequence[tuple[str, str]],
    max_loss_pct: float = MAX_LOSS_PCT,
) -> DataFrame:
    """Check the row loss of each step, given as a (source, target) pair of columns in `counts`.

    An increase in rows is reported as negative loss. An empty source is inconclusive, so it
    passes with a warning.
    """

    def build_step_result(source_name: str, target_name: str) -> Column:
        source = col(source_name)
        target = col(target_name)
        loss_pct = percent(source - target, source)
        result = build_result_struct(
            f"{source_name}_to_{target_name}_row_consistency",
            passed=(source == 0) | (loss_pct <= max_loss_pct),
            metric=loss_pct,
            threshold=max_loss_pct,
            message=[source, " rows became ", target, f"; {max_loss_pct}% may be lost"],
            severity=when(source == 0, WARN).otherwise(ERROR),
        )
        return result.withField("source_rows", source).withField("target_rows", target)

    return counts.select(inline(array(*[build_step_result(*step) for step in steps])))


def compare_row_counts(
    max_loss_pct: float = MAX_LOSS_PCT, **tables: DataFrame
) -> DataFrame:
    """Run `row_loss` on each consecutive pair of the named tables."""
    names = list(tables)
    table_counts = union_tables(
        *[df.agg(count("*").alias(name)) for name, df in tables.items()]
    )
    counts = table_counts.agg(*[F.max(name).alias(name) for name in names])
    return row_loss(counts, list(zip(names, names[1:])), max_loss_pct)


def count_orders_by_stage(messages: DataFrame, stored_orders: DataFrame) -> DataFrame:
    """Return one row with the order count at each stage from Bronze to the merged Silver table."""
    order_ids = parse_all(messages, Topic("orders", {"order_id": FieldType.TEXT}))
    message_counts = (
        union_tables(
            order_ids.select("order_id", lit(1).alias("sent")),
            stored_orders.select("order_id"),
        )
        .groupBy("order_id")
        .agg(count("sent").alias("sent"))
    )
    has_id = col("order_id").isNotNull()
    return message_counts.agg(
        sum_or_zero("sent").alias("bronze_orders"),
        sum_or_zero(when(has_id, col("sent"))).alias("parsed_orders"),
        count_if(has_id & (col("sent") > 0)).alias("latest_orders"),
        count_if(has_id).alias("merged_orders"),
    )


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that each non-null `column` value in `child` exists in at least one parent."""

    name: str
    column: str
    child: DataFrame
    parents: Sequence[DataFrame]


def missing_parents(relation: ForeignKey) -> DataFrame:
    """Find orphaned foreign key values. Both sides are pre-aggregated by key before the shuffle."""
    key = col(relation.column).alias("missing_id")
    children = relation.child.select(key, INGESTED_AT)
    parents = [
        parent.select(key, lit(True).alias("is_parent")) for parent in relation.parents
    ]
    return (
        union_tables(children, *parents)
        .filter(col("missing_id").isNotNull())
        .groupBy("missing_id")
        .agg(
            count("*").alias("child_rows"),
            F.min(INGESTED_AT).alias("first_seen"),
            count("is_parent").alias("parents"),
        )
        .filter(col("parents") == 0)
        .select(
            lit(relation.name).alias("relation"),
            "missing_id",
            "child_rows",
            "first_seen",
        )
    )


def build_integrity_results(
    orphaned_keys: DataFrame, relation_names: Sequence[str]
) -> DataFrame:
    """Build one check result per relation from `missing_parents` output, including passing ones."""

    def build_relation_result(name: str) -> Column:
        orphan_count = sum_or_zero(when(col("relation") == name, col("child_rows")))
        message = [orphan_count, " rows refer to an id that does not exist"]
        return build_result_struct(
            f"{name}_referential_integrity", orphan_count == 0, orphan_count, 0, message
        )

    return orphaned_keys.agg(
        array(*map(build_relation_result, relation_names)).alias("all")
    ).select(inline("all"))


def reconcile_summary(orders: DataFrame, summary: DataFrame) -> DataFrame:
    """Compare Silver and Gold order counts and revenue per status, and classify any mismatch."""
    silver = orders.select("status", lit(1).alias("in_silver"), "amount")
    gold = summary.select(
        "status", lit(1).alias("in_gold"), "order_count", "total_revenue"
    )
    totals = (
        union_tables(silver, gold)
        .groupBy("status")
        .agg(
            count("in_silver").alias("silver_count"),
            sum_or_zero(finite("amount")).alias("silver_revenue"),
            count("in_gold").alias("gold_rows"),
            sum_or_zero("order_count").alias("gold_count"),
            sum_or_zero(finite("total_revenue")).alias("gold_revenue"),
        )
    )
    revenue_differs = (
        F.abs(col("silver_revenue") - col("gold_revenue")) > REVENUE_TOLERANCE
    )
    mismatch_conditions = {
        "missing_in_gold": col("gold_rows") == 0,
        "missing_in_silver": col("silver_count") == 0,
        "repeated": col("gold_rows") > 1,
        "different": (col("silver_count") != col("gold_count")) | revenue_differs,
    }
    return totals.withColumn(
        "finding", first_matching_label(mismatch_conditions, otherwise="ok")
    )


def dq_row_count_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect a loss of more than five percent of the orders between pipeline stages."""
    messages = load(spark, data_dir, "bronze_events")
    returns_count = messages.filter(col("topic") == "returns").agg(count("*")).scalar()
    counts = count_orders_by_stage(messages, load(spark, data_dir, "stored_orders"))
    steps = [
        ("bronze_orders", "parsed_orders"),
        ("parsed_orders", "latest_orders"),
        ("latest_orders", "merged_orders"),
        ("bronze_returns", "merged_orders"),
    ]
    return row_loss(counts.withColumn("bronze_returns", returns_count), steps)


def dq_referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that reference a missing customer and payments that reference a missing order."""
    orders, customers, payments, stored_orders = (
        load(spark, data_dir, name)
        for name in (
            "order_records",
            "customer_records",
            "payment_records",
            "stored_orders",
        )
    )
    relations = [
        ForeignKey("orders_customer", "customer_id", orders, [customers]),
        ForeignKey("payments_order", "order_id", payments, [orders, stored_orders]),
    ]
    orphaned_keys = write_scratch_table(
        union_tables(*map(missing_parents, relations)), "missing-parents"
    )
    log_check_results(
        build_integrity_results(
            orphaned_keys, [relation.name for relation in relations]
        )
    )
    return orphaned_keys


def dq_gold_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the stored Gold aggregates still match Silver."""
    orders = load(spark, data_dir, "stored_orders")
    return reconcile_summary(orders, load(spark, data_dir, "stored_summary"))
