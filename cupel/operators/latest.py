"""Deduplicate records to the latest version per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from cupel.schemas import INGESTED_AT


def get_version_columns(df: DataFrame, key: str) -> list[str]:
    """Return the columns that order versions: ingestion time, then the other non-key columns in order.

    Breaking ties by content makes the result independent of row order, batch boundaries and retries.
    Nulls compare lowest and NaN highest.
    """
    return [
        INGESTED_AT,
        *[name for name in df.columns if name not in (key, INGESTED_AT)],
    ]


def get_latest_with_counts(df: DataFrame, key: str) -> DataFrame:
    """Return the latest row per key, with its version count as `versions`. Null keys form one group.

    Uses an aggregate rather than a window, so each task shuffles only one row per key.
    """
    version = struct(*get_version_columns(df, key))
    aggregated = df.groupBy(key).agg(
        F.max(version).alias("_latest"), count("*").alias("versions")
    )
    output_columns = [
        name if name == key else col("_latest")[name].alias(name) for name in df.columns
    ]
    return aggregated.select(*output_columns, "versions")


def latest(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return the latest row per non-null key. If `columns` are given, select only those and the key."""
    if columns:
        # Columns after the last requested one only break ties between rows with identical output, so
        # prune them to avoid reading and shuffling them.
        version_columns = get_version_columns(df, key)
        unused_columns = version_columns[max(map(version_columns.index, columns)) + 1 :]
        return latest(df.drop(*unused_columns), key).select(key, *columns)
    return get_latest_with_counts(df.filter(col(key).isNotNull()), key).drop("versions")
