"""Plain Parquet tables that jobs can rewrite safely using staged commits.

Spark writes the new rows under `_staged`. A single journal entry commits the write, and its files
or partitions are then renamed into place. Replaced data is retained under `_replaced`. A failed job
therefore loses no data, and the next reader or writer completes any interrupted renames. Any tool
can read the directory as Parquet, since readers skip names that start with an underscore.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnotnull,
    lit,
    struct,
    substring,
)
from pyspark.sql.types import StructField, StructType

from cupel.schemas import INGESTED_AT
from cupel.sources.files import ConcurrentWriteError, Folder, Journal, count_input_files
from cupel.sources.scratch import scratch_folder, temporarily

# Optional input columns for `Table.upsert`: a delete flag, and the stored row being replaced.
DELETED = "_deleted"
STORED = "_stored"

PARTITION = "ingest_period"
# Maps each period to the length of the timestamp string prefix used as its partition value.
PERIODS = {"year": 4, "month": 7, "day": 10}


class SchemaConflictError(ValueError):
    """A write would change the data type of an existing column."""


class DuplicateKeyError(ValueError):
    """The input to an upsert has multiple rows with the same key."""


class CorruptTableError(ValueError):
    """The data files in the table directory no longer match the last commit."""


class Batch(NamedTuple):
    """A writer ID and batch number for idempotent writes. A table commits each batch only once."""

    writer: str
    number: int


@dataclass(frozen=True)
class _Commit:
    """Table metadata after a write. `batches` maps each writer to its last committed batch."""

    key: list[str]
    period: str | None
    number: int = 0
    schema: dict = field(default_factory=StructType().jsonValue)
    batches: dict[str, int] = field(default_factory=dict)
    files: int = 0
    staged: str = ""
    replaces: list[str] = field(default_factory=list)


def null_safe_join_condition(key: Sequence[str], left: str, right: str) -> str:
    """Build a null-safe SQL condition that joins two table aliases on `key`."""
    return " AND ".join(
        f"{left}.`{name}` IS NOT DISTINCT FROM {right}.`{name}`" for name in key
    )


def require_unique_keys(rows: DataFrame, key: Sequence[str]) -> None:
    duplicate = (
        rows.groupBy(*key).agg(count("*").alias("_rows")).filter("_rows > 1").first()
    )
    if duplicate:
        raise DuplicateKeyError(f"{duplicate[-1]} rows have the key {duplicate[:-1]}")


def with_stored_row(
    rows: DataFrame, stored_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left join `stored_df` on `key` as a `_stored` struct. Null keys never match."""
    return rows.join(
        stored_df.select(*key, struct("*").alias(STORED)), list(key), "left"
    )


class Table:
    """A Parquet table at `path` that supports one writer at a time.

    `key` and `period` configure a new table; an existing table loads them from its last commit.
    With a `period`, the table is partitioned by `ingested_at` at that granularity, and an upsert
    rewrites only the affected partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        period: str | None = None,
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._journal = Journal(spark, f"{self.path}/_commits")
        version = self._journal.last_number()
        self._last = (
            _Commit(**self._journal.entry(version))
            if version
            else _Commit([*key], period)
        )
        if key and list(key) != self.key:
            raise ValueError(f"{self.path} is keyed by {self.key}, not by {list(key)}")

    @property
    def version(self) -> int:
        return self._last.number

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def key(self) -> list[str]:
        return self._last.key

    @property
    def schema(self) -> StructType:
        return StructType.fromJson(self._last.schema)

    def last_batch(self, writer: str) -> int:
        return self._last.batches.get(writer, -1)

    def has(self, batch: Batch | None) -> bool:
        return batch is not None and batch.number <= self.last_batch(batch.writer)

    def read(self) -> DataFrame:
        """Read the current rows. Consume them before the next write, which may move their files."""
        return self._scan().drop(PARTITION)

    def with_stored(self, rows: DataFrame) -> DataFrame:
        """Add each row's stored match as `_stored`. Only matching partitions are read in full."""
        if not self.exists:
            return rows.withColumn(STORED, lit(None).cast(rows.schema))
        partitions = self._names(self._holding(rows)) if self._last.period else None
        return with_stored_row(rows, self._scan(partitions).drop(PARTITION), self.key)

    def replace(self, rows: DataFrame, batch: Batch | None = None) -> Table:
        """Overwrite the table with `rows`, creating it if needed."""
        if not self.has(batch):
            self._publish(*self._stage(rows), self._own_names(), batch, kept_files=0)
        return self

    def append(self, rows: DataFrame, batch: Batch | None = None) -> Table:
        """Append rows to a table without a key or partitions, creating it if needed."""
        if self.key or self._last.period:
            raise ValueError(
                f"{self.path} has a key or partitions; upsert into it instead"
            )
        if not self.has(batch):
            self._publish(*self._stage(rows), [], batch, self._last.files)
        return self

    def upsert(
        self, rows: DataFrame, batch: Batch | None = None, grouped: bool = False
    ) -> Table:
        """Upsert `rows`, replacing all stored rows with their keys. Create the table if needed.

        Key matching is null-safe. Duplicate input keys raise `DuplicateKeyError`; set `grouped` to
        skip that check for rows already grouped by the key. Rows where `_deleted` is true delete
        their key instead. New columns are added to the schema and are null in unaffected rows.
        """
        if not self.key:
            raise ValueError(f"{self.path} has no key to upsert by")
        if self.has(batch):
            return self
        self._widened(rows.drop(DELETED, STORED))
        if grouped and not self.exists:
            return self._apply(rows, batch)
        with temporarily(rows, "upsert") as rows:
            if not grouped:
                require_unique_keys(rows, self.key)
            return self._apply(rows, batch)

    def _apply(self, rows: DataFrame, batch: Batch | None) -> Table:
        new_df = rows.filter(~col(DELETED)) if DELETED in rows.columns else rows
        new_df = new_df.drop(DELETED, STORED)
        if not self.exists:
            return self.replace(new_df, batch)

        def merge(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
            condition = expr(null_safe_join_condition(self.key, "stored", "new"))
            unchanged_df = stored_df.alias("stored").join(
                rows.select(*self.key).alias("new"), condition, "anti"
            )
            return unchanged_df.unionByName(new_df, allowMissingColumns=True).drop(
                PARTITION
            )

        if not self._last.period:
            return self.replace(merge(self._scan(), new_df).hint("rebalance"), batch)
        new_df = new_df.select("*", self._partition())
        affected_partitions = self._names(
            self._holding(rows).union(new_df.select(PARTITION))
        )
        merged_df = merge(
            self._scan(affected_partitions), new_df.hint("rebalance", PARTITION)
        )
        old_dirs = sorted(
            {f"{PARTITION}={name}" for name in affected_partitions}
            & {*self._own_names()}
        )
        kept_files = self._last.files - sum(
            self._folder.count(f"{name}/part-*") for name in old_dirs
        )
        self._publish(*self._stage(merged_df), old_dirs, batch, kept_files)
        return self

    def _own_names(self) -> list[str]:
        names = self._folder.visible_names()
        return [name for name in names if name.startswith(("part-", f"{PARTITION}="))]

    def _partition(self, timestamp_col: str = INGESTED_AT) -> Column:
        value = substring(
            col(timestamp_col).cast("string"), 1, PERIODS[self._last.period]
        )
        return coalesce(value, lit("none")).alias(PARTITION)

    def _holding(self, rows: DataFrame) -> DataFrame:
        """Find the partitions containing the keys in `rows`, scanning at most the key columns."""
        if STORED in rows.columns:
            matched_df = rows.filter(isnotnull(STORED))
            return matched_df.select(self._partition(f"{STORED}.{INGESTED_AT}"))
        condition = expr(null_safe_join_condition(self.key, "stored", "new"))
        return (
            self._scan()
            .alias("stored")
            .join(rows.alias("new"), condition, "semi")
            .select(PARTITION)
        )

    @staticmethod
    def _names(partitions_df: DataFrame) -> list[str]:
        return [name for (name,) in partitions_df.distinct().collect()]

    def _scan(self, partitions: Sequence[str] | None = None) -> DataFrame:
        if not self.exists:
            raise FileNotFoundError(f"There is no table at {self.path}")
        self._switch()
        schema = (
            self.schema.add(PARTITION, "string") if self._last.period else self.schema
        )
        rows = self.spark.read.schema(schema).parquet(self.path)
        if (file_count := count_input_files(rows)) != self._last.files:
            if self._journal.last_number() > self.version:
                return Table(self.spark, self.path)._scan(partitions)
            raise CorruptTableError(
                f"{self.path} has {file_count} data files instead of {self._last.files}"
            )
        return (
            rows if partitions is None else rows.filter(col(PARTITION).isin(partitions))
        )

    def _widened(self, rows: DataFrame) -> dict:
        """Return the merged schema after writing `rows`. Raise if the write is not allowed."""
        if (
            not self.exists
            and self._folder.visible_names()
            and not self._journal.last_number()
        ):
            raise FileExistsError(
                f"{self.path} holds other data; adopt it into a new location"
            )
        schema = self.schema
        for column in rows.schema:
            new_type = column.dataType.simpleString()
            if column.name not in schema.names:
                schema.add(StructField(column.name, column.dataType))
            elif new_type != (
                stored_type := schema[column.name].dataType.simpleString()
            ):
                raise SchemaConflictError(
                    f"{column.name} is {stored_type} in {self.path}, not {new_type}"
                )
        return schema.jsonValue()

    def _stage(self, rows: DataFrame) -> tuple[str, dict]:
        self._switch()
        staging_id = f"{self.version + 1}-{uuid4().hex[:12]}"
        schema = self._widened(rows)
        writer = rows.write
        if self._last.period:
            writer = rows.select("*", self._partition()).write.partitionBy(PARTITION)
        writer.parquet(f"{self.path}/_staged/{staging_id}")
        return staging_id, schema

    def _publish(
        self,
        staging_id: str,
        schema: dict,
        replaces: list[str],
        batch: Batch | None,
        kept_files: int,
    ) -> None:
        file_pattern = "*/part-*" if self._last.period else "part-*"
        commit = replace(
            self._last,
            number=self.version + 1,
            schema=schema,
            batches=self._last.batches | dict([batch] if batch else []),
            files=kept_files
            + self._folder.count(f"_staged/{staging_id}/{file_pattern}"),
            staged=staging_id,
            replaces=replaces,
        )
        self._journal.add(commit.number, asdict(commit))
        self._last = commit
        self._switch()

    def _switch(self) -> None:
        """Complete any pending renames from the last commit."""
        staged_dir = f"_staged/{self._last.staged}"
        replaced_dir = f"_replaced/{self._last.staged}"
        if not self.exists or self._folder.exists(f"{staged_dir}/_switched"):
            return
        if self._last.replaces:
            self._folder.make(replaced_dir)
        moves = [(name, f"{replaced_dir}/{name}") for name in self._last.replaces]
        moves += [
            (f"{staged_dir}/{name}", name)
            for name in self._folder.visible_names(staged_dir)
        ]
        for source, target in moves:
            with suppress(ConcurrentWriteError):
                self._folder.move(source, target)
            if not self._folder.exists(target):
                raise OSError(f"Could not move {source} to {target} in {self.path}")
        self._folder.make(f"{staged_dir}/_switched")


def write_scratch_table(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to a new table in scratch space and read it back."""
    return (
        Table(rows.sparkSession, scratch_folder(rows.sparkSession, label))
        .replace(rows)
        .read()
    )
