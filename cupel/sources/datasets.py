"""The named tables in a data directory, which the built-in jobs read.

Each is a plain Parquet file or directory, or any table format written by a CLI command.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cupel import schemas
from cupel.sources.bronze import Bronze
from cupel.sources.delta import is_delta
from cupel.sources.table import Table

RECORD_TABLES = {
    "order_records": schemas.ORDERS,
    "customer_records": schemas.CUSTOMERS,
    "inventory_records": schemas.INVENTORY,
    "payment_records": schemas.PAYMENTS,
}
SCHEMAS = {
    "topic_messages": schemas.BROKER_MESSAGE_SCHEMA,
    "bronze_events": schemas.BRONZE_SCHEMA,
    **{name: topic.schema for name, topic in RECORD_TABLES.items()},
    "stored_orders": schemas.ORDERS.schema,
    "stored_summary": schemas.SALES_SUMMARY_SCHEMA,
    "check_log": schemas.CHECK_LOG_SCHEMA,
}


def location(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read a `Table`, a compacted Bronze table, a Delta table or plain Parquet."""
    if (table := Table(spark, path)).exists:
        df = table.read()
    elif is_delta(spark, path):
        df = spark.read.format("delta").load(path)
    elif (bronze := Bronze(spark, path)).history():
        df = Bronze(spark, path, schema or bronze.stored_schema()).read()
    else:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    return df.to(StructType.fromDDL(schema)) if schema else df


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table with its declared schema."""
    return read_table(spark, location(data_dir, name), SCHEMAS[name])


def load_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table with its stored schema, for checks that must detect missing columns."""
    return read_table(spark, location(data_dir, name))


def to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few result rows, using Arrow to avoid starting a Python worker."""
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)
