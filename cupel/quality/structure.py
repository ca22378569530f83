"""Schema validation and drift detection for tables and JSON payloads."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    count,
    explode,
    inline,
    lit,
    map_from_arrays,
    struct,
    when,
)
from pyspark.sql.types import StructType

from cupel.functions import json_fields
from cupel.functions.values import evaluate_once
from cupel.schemas import ORDERS, TOPICS, Topic
from cupel.sources.datasets import load, load_as_stored, create_small_dataframe

EXPECTED_SCHEMAS = {
    "stored_orders": ORDERS.schema,
    "stored_summary": "day date, status string, total_revenue double, order_count bigint",
    "payment_records": (
        "payment_id string, order_id string, method string, status string, processed_at double"
    ),
}


def _get_column_types(schema: StructType) -> dict[str, str]:
    """Map column names to type names, treating `timestamp_ntz` as `timestamp`."""
    return {
        c.name: c.dataType.simpleString().replace("timestamp_ntz", "timestamp")
        for c in schema
    }


def compare_schemas(
    spark: SparkSession, tables: Mapping[str, tuple[DataFrame, str]]
) -> DataFrame:
    """Compare each table's columns with its expected schema. No rows are read."""
    rows = []
    for table_name, (df, schema) in tables.items():
        expected = _get_column_types(StructType.fromDDL(schema))
        actual = _get_column_types(df.schema)
        for name in expected | actual:
            expected_type = expected.get(name)
            actual_type = actual.get(name)
            if expected_type and actual_type:
                finding = "ok" if expected_type == actual_type else "wrong_type"
            else:
                finding = "missing" if expected_type else "extra"
            rows.append(
                (
                    table_name,
                    name,
                    expected_type,
                    actual_type,
                    finding,
                    finding in ("ok", "extra"),
                )
            )
    return create_small_dataframe(
        spark,
        rows,
        "table_name string, column_name string, expected_type string, actual_type string, "
        "finding string, passed boolean",
    )


def _summarize_payload_shapes(messages: DataFrame) -> DataFrame:
    """Return the `fields`, message count and first/last seen times per topic and payload shape."""
    shape_counts = messages.groupBy(
        "topic", json_fields.outline(col("value")).alias("outline")
    ).agg(
        count("*").alias("message_count"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    return shape_counts.withColumn(
        "fields", evaluate_once(json_fields.extract_all_fields(col("outline")))
    )


def count_contract_violations(
    messages: DataFrame, topics: Iterable[Topic]
) -> DataFrame:
    """Count messages per topic that are not JSON objects or have missing or unexpected fields."""
    fields_by_topic = {topic.name: [*topic.fields] for topic in topics}
    expected = map_from_arrays(
        lit([*fields_by_topic]), lit([*fields_by_topic.values()])
    )[col("topic")]
    actual = col("fields.name")

    def build_violation(name: str, fields: Column) -> Column:
        return struct(lit(name).alias("problem"), fields.alias("names"))

    violations = array(
        build_violation(
            "not_an_object", when(actual.isNull(), array(lit(None).cast("string")))
        ),
        build_violation("missing", array_except(expected, actual)),
        build_violation("unexpected", array_except(actual, expected)),
    )
    return (
        _summarize_payload_shapes(messages.filter(col("topic").isin(*fields_by_topic)))
        .select("topic", "message_count", inline(violations))
        .withColumn("field_name", explode("names"))
        .groupBy("topic", "problem", "field_name")
        .agg(F.sum("message_count").alias("message_count"))
    )


def discover_payload_fields(messages: DataFrame) -> DataFrame:
    """List each topic's top-level fields and JSON types, with counts and first/last seen times."""
    fields = _summarize_payload_shapes(messages).select(
        "*", inline(json_fields.deduplicate_fields(col("fields")))
    )
    json_type = json_fields.json_type(col("token")).alias("json_type")
    return fields.groupBy("topic", col("name").alias("field_name"), json_type).agg(
        F.sum("message_count").alias("message_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def dq_schema_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate column names and types against each table's expected schema."""
    tables = {
        name: (load_as_stored(spark, data_dir, name), schema)
        for name, schema in EXPECTED_SCHEMAS.items()
    }
    return compare_schemas(spark, tables)


def dq_payload_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every Bronze message has exactly the fields in its topic's data contract."""
    return count_contract_violations(
        load(spark, data_dir, "bronze_events"), TOPICS.values()
    )


def dq_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types observed in each topic, and when each first appeared."""
    return discover_payload_fields(load(spark, data_dir, "bronze_events"))
