"""Data quality checks on the typed record tables, before they are deduplicated into Silver."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when

from cupel.quality.checks import (
    Check,
    HasColumns,
    HasDecimals,
    InRange,
    Matches,
    NotEmpty,
    NotNull,
    OneOf,
    RowCheck,
    Unique,
    check_tables,
)
from cupel.quality.suites import EMAIL, NOT_EMPTY, STOCK_CODE, UUID_V4
from cupel.schemas import (
    CUSTOMERS,
    INGESTED_AT,
    ORDER_STATUSES,
    PAYMENT_METHODS,
    PAYMENT_STATUSES,
)
from cupel.sources.datasets import RECORD_TABLES, load, load_as_stored

START_OF_2100 = 4_102_444_800


def summarize_invalid_values(
    records: DataFrame, checks: Sequence[RowCheck]
) -> DataFrame:
    """Return each value that fails a check, with its row count and first and last seen times."""
    violations = [
        when(
            check.is_broken(),
            struct(
                lit(check.column).alias("column_name"),
                col(check.column).cast("string").alias("bad_value"),
            ),
        )
        for check in checks
    ]
    return (
        records.select(INGESTED_AT, inline(array(*violations)))
        .filter(col("column_name").isNotNull())
        .groupBy("column_name", "bad_value")
        .agg(
            count("*").alias("row_count"),
            F.min(INGESTED_AT).alias("first_seen"),
            F.max(INGESTED_AT).alias("last_seen"),
        )
    )


def _check_stored_tables(
    spark: SparkSession, data_dir: str, rules: Mapping[str, Sequence[Check]]
) -> DataFrame:
    return check_tables(
        {
            name: (load_as_stored(spark, data_dir, name), checks)
            for name, checks in rules.items()
        }
    )


def dq_table_basics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every record table is non-empty and has all the columns its topic declares."""
    rules = {
        name: [NotEmpty(), HasColumns([*topic.fields, INGESTED_AT])]
        for name, topic in RECORD_TABLES.items()
    }
    return _check_stored_tables(spark, data_dir, rules)


def dq_no_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the customer fields for nulls. The `phone` column is missing, so its check fails."""
    checks = [NotNull(column) for column in (*CUSTOMERS.fields, "phone")]
    return _check_stored_tables(spark, data_dir, {"customer_records": checks})


def dq_no_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check single-column and composite keys for uniqueness, and count the duplicate rows."""
    rules = {
        "order_records": [Unique(["order_id"]), Unique(["order_id", INGESTED_AT])],
        "payment_records": [Unique(["order_id", "status"])],
        "inventory_records": [Unique(["sku", "location", "updated_at"])],
    }
    return _check_stored_tables(spark, data_dir, rules)


def dq_value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check amounts, quantities and timestamps against a lower bound, an upper bound or both."""
    rules = {
        "order_records": [
            InRange("amount", 10, 500),
            InRange("created_at", minimum=1),
            InRange("discount", minimum=0),
        ],
        "inventory_records": [InRange("quantity", 0, 100)],
        "payment_records": [InRange("processed_at", maximum=START_OF_2100)],
    }
    return _check_stored_tables(spark, data_dir, rules)


def dq_value_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the format of IDs, email addresses, names, SKUs and amounts."""
    rules = {
        name: [Matches(topic.key, UUID_V4)] for name, topic in RECORD_TABLES.items()
    }
    rules["order_records"] += [HasDecimals("amount", 2)]
    rules["customer_records"] += [Matches("email", EMAIL), Matches("name", NOT_EMPTY)]
    rules["inventory_records"] += [Matches("sku", STOCK_CODE)]
    return _check_stored_tables(spark, data_dir, rules)


def dq_allowed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values outside each allowed set, with their counts and first and last seen times."""
    rules = {
        "order_records": [OneOf("status", ORDER_STATUSES)],
        "payment_records": [
            OneOf("method", PAYMENT_METHODS),
            OneOf("status", PAYMENT_STATUSES),
        ],
    }
    summaries = [
        summarize_invalid_values(load(spark, data_dir, name), checks).select(
            lit(name).alias("table_name"), "*"
        )
        for name, checks in rules.items()
    ]
    return reduce(DataFrame.union, summaries)
