"""Helpers for building small test tables and comparing results regardless of row order."""

from __future__ import annotations

import json
import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cupel.schemas import ORDERS, Topic
from cupel.sources.datasets import (
    SCHEMAS,
    to_arrow_table,
    location,
    create_small_dataframe,
)

NAN, INF = float("nan"), float("inf")
NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.enabled": False,
}


def at(minutes: float = 0, *, days: float = 0) -> datetime:
    """Return the timestamp at the given offset from 2024-03-01 00:00 (a Friday)."""
    return datetime(2024, 3, 1) + timedelta(minutes=minutes, days=days)


def epoch(timestamp: datetime) -> int:
    return (timestamp - datetime(1970, 1, 1)) // timedelta(seconds=1)


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return create_small_dataframe(spark, rows, schema)


def order(
    order_id, amount=10.0, status="PENDING", minute=0, customer="c", day=0
) -> tuple:
    """Build an order record. `day` (event time) and `minute` (ingestion time) are `at` offsets."""
    return order_id, customer, amount, status, epoch(at(days=day)), at(minute)


def orders(spark: SparkSession, *records: tuple) -> DataFrame:
    return create_df(spark, records, SCHEMAS["order_records"])


def landed(*records: tuple, topic: Topic = ORDERS) -> list[tuple]:
    """Convert records to Bronze rows with JSON payloads."""
    return [
        (topic.name, None, json.dumps(dict(zip(topic.fields, record))), record[-1])
        for record in records
    ]


def sent(*records: tuple) -> list[tuple]:
    """Convert order records to broker messages."""
    return [
        (topic, 0, offset, key, value.encode(), timestamp)
        for offset, (topic, key, value, timestamp) in enumerate(landed(*records))
    ]


def write_parquet(path: Path, rows: Iterable[Sequence], schema: str) -> None:
    """Write one Parquet file atomically, so a running stream never reads a partial file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(to_arrow_table(rows, schema), temp_path)
    temp_path.rename(path)


def write_dataset(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the given tables to `data_dir`. All other tables are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(Path(location(data_dir, name)), tables.get(name, []), schema)
    return str(data_dir)


class ParquetStreamSource:
    """A file streaming source that writes one Parquet file per call to `add`."""

    def __init__(self, spark: SparkSession, path: Path | str, schema: str):
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self._deliveries = 0
        Path(path).mkdir(parents=True)

    def add(self, *rows: Sequence) -> ParquetStreamSource:
        self._deliveries += 1
        write_parquet(Path(self.path, f"{self._deliveries}.parquet"), rows, self.schema)
        return self

    def stream(self) -> DataFrame:
        return self.spark.readStream.schema(self.schema).parquet(self.path)


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def list_data_files(table_dir: Path | str) -> set[str]:
    """Return the relative paths of the Parquet files visible to readers of `table_dir`."""
    files = (file.relative_to(table_dir) for file in Path(table_dir).rglob("*.parquet"))
    return {str(file) for file in files if not file.parts[0].startswith("_")}


def crash(*_, **__) -> None:
    raise ConnectionError("made-up crash")


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so floating-point error cannot reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(location(data_dir, name))
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def assert_matches_sql(actual: DataFrame, query: str, data_dir: Path | str) -> None:
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query)
        assert actual.columns == expected.columns
        assert_rows_equal(actual, expected.fetchall())
