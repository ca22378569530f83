"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from cupel.session import default_settings, is_local
from cupel.sources.files import Folder

# Upstream shuffle files are no longer needed once a table has been written.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Maps each DataFrame returned by `materialize` in this process to its scratch directory.
_materialized: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cupel-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in scratch space."""
    return f"{_get_scratch_root(spark).rstrip('/')}/cupel-{label}-{uuid4().hex}"


def scratch_folders(spark: SparkSession, *labels: str) -> list[str]:
    return [scratch_folder(spark, label) for label in labels]


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write `rows` to scratch space and read them back, unless they are already materialized.

    The result has no lineage, survives executor loss, and gives the planner its actual size.
    """
    if rows in _materialized:
        return rows
    path = scratch_folder(rows.sparkSession, label)
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        rows.write.parquet(path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _materialized[materialized_df] = path
    return materialized_df


def release(materialized_df: DataFrame) -> None:
    """Delete the scratch directory backing a DataFrame returned by `materialize`."""
    Folder(materialized_df.sparkSession, _materialized.pop(materialized_df)).delete()


@contextmanager
def temporarily(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of a `with` block."""
    materialized_df = materialize(rows, label)
    try:
        yield materialized_df
    finally:
        if materialized_df is not rows:
            release(materialized_df)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch for reuse. Lineage is preserved, so lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
