"""Shared operator helpers for table loading, document keys, sampling and folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from cupel.sources.datasets import location
from cupel.sources.files import Folder

DOC_KEY_COLUMNS = ("id", "version")
_MAX_ID = 2**63 - 1


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(location(data_dir, name))


def load_texts(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Load a text table. A single file is repartitioned, since it may be read by only one task."""
    df = load(spark, data_dir, name)
    if Folder(spark, location(data_dir, name)).is_file():
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def bytes_or_empty(column: str = "text") -> Column:
    return text_or_empty(column).cast("binary")


def build_doc_key() -> list[Column]:
    """Return the two non-null numeric key columns that identify and order documents."""
    return [
        coalesce(col("doc_id").cast("long"), lit(_MAX_ID)).alias("id"),
        xxhash64(text_or_empty()).alias("version"),
    ]


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def pack_rows(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Pack all columns into a `row` struct to avoid name collisions with `extra_columns`."""
    return docs.select(struct("*").alias("row"), *extra_columns)


def unpack_rows(df: DataFrame, *result_columns: str) -> DataFrame:
    """Expand the `row` struct and append `result_columns`, replacing fields of the same name."""
    fields = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in result_columns
    ]
    return df.select(*[col(f"row.{quoted(name)}") for name in fields], *result_columns)


def join_on_doc_key(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left join `annotations`, which must have at most one row per document key, onto `docs`.

    Adaptive query execution handles skew from heavily duplicated rows, unless `annotations` comes
    directly from an aggregation. In that case, materialize it first.
    """
    added = [name for name in annotations.columns if name not in DOC_KEY_COLUMNS]
    return unpack_rows(
        pack_rows(docs, *build_doc_key()).join(
            annotations, list(DOC_KEY_COLUMNS), "left"
        ),
        *added,
    )


def bounded_sample(df: DataFrame, size: int, *key_columns: str) -> DataFrame:
    """Return up to `size` rows with the lowest hash of `key_columns`, regardless of partitioning.

    A pre-filter keeps slightly more than `size` rows, so the final sort doesn't grow with the table.
    """
    sample_hash = shiftrightunsigned(xxhash64(lit("sample"), *key_columns), 1)
    fraction = (1.1 * size + 100) / max(df.count(), 1)
    return df.filter(sample_hash / 2.0**63 <= fraction).orderBy(sample_hash).limit(size)


def in_fold(num_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of `doc_id` as a string, modulo `num_folds`, is `fold`. False if null."""
    remainder = crc32(col("doc_id").cast("string").cast("binary")) % num_folds
    return remainder.eqNullSafe(fold)
