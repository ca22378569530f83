"""Delta Lake storage for Silver and Gold tables.

Requires the Delta Lake connector on the cluster, but no Python package.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from cupel.sources.files import Folder
from cupel.sources.scratch import temporarily
from cupel.sources.table import (
    DELETED,
    STORED,
    Batch,
    with_stored_row,
    require_unique_keys,
    null_safe_join_condition,
)


def is_delta(spark: SparkSession, path: str) -> bool:
    return Folder(spark, path).exists("_delta_log")


def build_merge_source(rows: DataFrame) -> DataFrame:
    """Emit a delete for every row's key, plus an insert for each row not marked `_deleted`."""
    inserts = rows.filter(~col(DELETED)) if DELETED in rows.columns else rows
    return rows.withColumn(DELETED, lit(True)).union(
        inserts.withColumn(DELETED, lit(False))
    )


def build_merge_statement(
    target: str, key: Sequence[str], columns: Sequence[str]
) -> str:
    """Build the MERGE statement that applies the output of `build_merge_source`.

    It deletes and reinserts because an update would leave duplicate keys in the target.
    """
    quoted_columns = [f"`{name}`" for name in columns]
    return (
        f"MERGE WITH SCHEMA EVOLUTION INTO {target} AS held USING {{rows}} AS incoming "
        f"ON {null_safe_join_condition(key, 'held', 'incoming')} AND incoming.{DELETED} WHEN MATCHED THEN DELETE "
        f"WHEN NOT MATCHED AND NOT incoming.{DELETED} THEN INSERT ({', '.join(quoted_columns)}) "
        f"VALUES ({', '.join(f'incoming.{name}' for name in quoted_columns)})"
    )


@dataclass(frozen=True)
class DeltaTable:
    """A Delta replacement for a keyed `Table`. Merges are idempotent, so batches are not tracked."""

    spark: SparkSession
    path: str
    key: Sequence[str]

    @property
    def _name(self) -> str:
        return f"delta.`{self.path}`"

    @property
    def exists(self) -> bool:
        return is_delta(self.spark, self.path)

    @property
    def version(self) -> int:
        if not self.exists:
            return 0
        return (
            self.spark.sql(f"DESCRIBE HISTORY {self._name} LIMIT 1").first()["version"]
            + 1
        )

    @property
    def schema(self) -> StructType:
        return self.read().schema if self.exists else StructType()

    def has(self, batch: Batch | None) -> bool:
        return False

    def read(self) -> DataFrame:
        return self.spark.read.format("delta").load(self.path)

    def with_stored(self, rows: DataFrame) -> DataFrame:
        return with_stored_row(
            rows, self.read() if self.exists else rows.limit(0), self.key
        )

    def replace(self, rows: DataFrame, batch: Batch | None = None) -> DeltaTable:
        if not self.exists and Folder(self.spark, self.path).visible_names():
            raise FileExistsError(
                f"{self.path} holds other data; adopt it into a new location"
            )
        mode = "overwrite" if self.exists else "errorifexists"
        rows.write.format("delta").mode(mode).option("mergeSchema", "true").save(
            self.path
        )
        return self

    def upsert(
        self, rows: DataFrame, batch: Batch | None = None, grouped: bool = False
    ) -> DeltaTable:
        # MERGE scans its source twice, so materialize it to avoid parsing Bronze twice.
        with temporarily(rows.drop(STORED), "upsert") as rows:
            if not grouped:
                require_unique_keys(rows, self.key)
            source = build_merge_source(rows)
            if not self.exists:
                return self.replace(source.filter(~col(DELETED)).drop(DELETED))
            statement = build_merge_statement(
                self._name, self.key, rows.drop(DELETED).columns
            )
            source.sparkSession.sql(statement, rows=source)
        return self
