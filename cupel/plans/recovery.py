"""Recover messages that were rejected only because of formatting errors."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_replace,
    struct,
    translate,
    try_element_at,
    unix_seconds,
    when,
)

from cupel.functions import json_fields
from cupel.functions.values import any_of, holds, evaluate_once
from cupel.operators.merge import merge, not_older
from cupel.operators.payloads import FIELD_READERS
from cupel.plans.silver import transform
from cupel.quality.checks import ERROR, violates_any_check, broken_checks
from cupel.quality.suites import SILVER_SUITES
from cupel.schemas import INGESTED_AT, ORDERS, FieldType, Topic
from cupel.sources.datasets import load
from cupel.sources.lake import Layer, silver_table, create_scratch_lake
from cupel.sources.scratch import cached
from cupel.sources.table import Table, write_scratch_table

_JSON_ARRAY_PATTERN = r"(?s)^[ \t\r\n]*+\[(.*)\][ \t\r\n]*+\z"
_DECIMAL_PATTERN = r"^-?\d+(\.\d+)?\z"
_ISO_INSTANT_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\z"


def _needs_no_repair(payload: Column, topic: Topic) -> Column:
    """Return a cheap prefilter that matches most payloads, but never one that a repair applies to."""
    numeric_fields = "|".join(
        name
        for name, field_type in topic.fields.items()
        if field_type is not FieldType.TEXT
    )
    field_pattern = (
        rf'(?!"(?:{numeric_fields})": ?")"[a-z_]++": ?(?:"[^"\\]*+"|[-.\w]++)'
    )
    return payload.rlike(rf"\A\{{(?:{field_pattern}[, ]*+)*+\}}\z")


def _last_token(fields: Column, name: str) -> Column:
    def has_name(field: Column) -> Column:
        return field["name"] == name

    return try_element_at(F.filter(fields, has_name), lit(-1))["token"]


def _lowercase_field_name(field: Column) -> Column:
    return field.withField(
        "name", translate(field["name"], ascii_uppercase, ascii_lowercase)
    )


def _coerce_numeric_string(token: Column, field_type: FieldType) -> Column:
    """Convert a quoted decimal (NUMBER) or ISO timestamp (EPOCH) to a number, or return null."""
    text = when(json_fields.is_string(token), json_fields.as_text(token))
    if field_type is FieldType.NUMBER:
        return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    if field_type is FieldType.EPOCH:
        return when(
            text.rlike(_ISO_INSTANT_PATTERN), unix_seconds(text.try_cast("timestamp"))
        )
    return lit(None)


def recover_records(messages: DataFrame, topic: Topic) -> DataFrame:
    """Return typed records for messages that were changed by a repair and have a non-null key.

    Repairs unwrap single-object arrays, lowercase field names, and convert quoted decimals and
    ISO timestamps to numbers. `messages` must belong to one topic and can come from Bronze or a
    quarantine table.
    """
    unwrapped = regexp_replace("value", _JSON_ARRAY_PATTERN, "$1")
    parsed = messages.filter(~_needs_no_repair(col("value"), topic)).select(
        "timestamp",
        col("value").rlike(_JSON_ARRAY_PATTERN).alias("_wrapped"),
        evaluate_once(json_fields.extract_all_fields(unwrapped)).alias("_fields"),
    )
    normalized = parsed.withColumn(
        "_lowered", evaluate_once(F.transform("_fields", _lowercase_field_name))
    )
    tokens = struct(
        *[_last_token(col("_lowered"), name).alias(name) for name in topic.fields]
    )

    repair_flags = [col("_wrapped"), col("_fields.name") != col("_lowered.name")]
    columns = []
    for name, field_type in topic.fields.items():
        token = col("_tokens")[name]
        coerced = _coerce_numeric_string(token, field_type)
        repair_flags.append(coerced.isNotNull())
        columns.append(coalesce(coerced, FIELD_READERS[field_type](token)).alias(name))
    return (
        normalized.withColumn("_tokens", evaluate_once(tokens))
        .filter(any_of(repair_flags))
        .select(*columns, col("timestamp").alias(INGESTED_AT))
        .filter(col(topic.key).isNotNull())
    )


def merge_recovered(
    messages: DataFrame, silver_path: str, quarantine_path: str, topic: Topic = ORDERS
) -> Layer:
    """Merge the output of `recover_records` into Silver, unless the stored row is newer.

    Records that would fail the Silver gate are deduplicated and written to `quarantine_path`
    instead, along with their failed checks. The merge is idempotent for both tables.
    """
    spark = messages.sparkSession
    suite = SILVER_SUITES[topic.name]
    blocking_checks = [check for check in suite.checks if check.severity == ERROR]
    is_invalid = holds(violates_any_check(blocking_checks))
    quarantine = Table(spark, quarantine_path)
    with cached(recover_records(messages, topic)) as repaired:
        failed_checks = broken_checks(blocking_checks, suite.prefix)
        invalid_rows = (
            repaired.filter(is_invalid)
            .withColumn("broken_checks", failed_checks)
            .distinct()
        )
        quarantine.append(
            invalid_rows.subtract(quarantine.read())
            if quarantine.exists
            else invalid_rows
        )
        return merge(
            silver_table(spark, silver_path, topic),
            repaired.filter(~is_invalid),
            not_older,
        )


def silver_repair_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily upsert, then merge repaired order messages that would pass the Silver gate."""
    lake = create_scratch_lake(spark, data_dir, "bronze_events", "stored_orders")
    transform(spark, lake.bronze, lake.silver)
    orders = load(spark, data_dir, "bronze_events").filter(col("topic") == ORDERS.name)
    return merge_recovered(orders, lake.silver, lake.rejected_rows).read()


def silver_quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair malformed order messages and write them in Silver's schema, ready to be merged."""
    orders = load(spark, data_dir, "bronze_events").filter(col("topic") == ORDERS.name)
    return write_scratch_table(recover_records(orders, ORDERS), "recovered-orders")
