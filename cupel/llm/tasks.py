"""Helpers for running Python functions on Arrow batches in Spark tasks, in bounded-size chunks."""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cupel.llm.arrays import lengths_to_offsets, is_run_start
from cupel.sources.files import Folder
from cupel.sources.scratch import scratch_folder

PORTION_BYTES = 2 << 20

ColumnBatch = dict[str, object]

_SHIP_PACKAGE_LOCK = Lock()
_contexts_with_package: WeakSet = WeakSet()


def _iter_module_files(folder, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def _ship_package(spark: SparkSession) -> None:
    """Ship Cupel to the executors so they can import it without having it installed."""
    with _SHIP_PACKAGE_LOCK:
        if spark.sparkContext in _contexts_with_package:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_module_files(resources.files("cupel"), "cupel"):
                archive.writestr(name, source)
        folder = Folder(spark, scratch_folder(spark, "code"))
        folder.create("cupel-tasks.zip", buffer.getvalue())
        spark.sparkContext.addPyFile(f"{folder.path}/cupel-tasks.zip")
        _contexts_with_package.add(spark.sparkContext)


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a qualified Spark path on shared storage to a PyArrow filesystem and path."""
    if uri.startswith(("file:", "/")):
        return LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Return row slices of at most `PORTION_BYTES` each, not counting a slice's last row."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    bounds = [
        *np.flatnonzero(is_run_start(starts // PORTION_BYTES)).tolist(),
        len(texts),
    ]
    return map(slice, bounds, bounds[1:])


def split_batches(
    batches: Iterable[pa.RecordBatch], text_col: str = "text"
) -> Iterator[pa.RecordBatch]:
    return (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch[text_col])
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `key` into blocks of about `target_bytes`, never splitting a key."""
    pending = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_key_start = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if (
            last_key_start
            and sum(part.nbytes for part in pending) + batch.nbytes >= target_bytes
        ):
            yield pa.concat_batches([*pending, batch[:last_key_start]])
            pending = [batch[last_key_start:]]
        elif len(batch):
            pending.append(batch)
    if pending:
        yield pa.concat_batches(pending)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str,
) -> DataFrame:
    """Apply `func`, which yields dicts of columns by name, to each partition's Arrow batches."""
    _ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def with_computed_columns(
    df: DataFrame, func: Callable[..., ColumnBatch], schema: str, *input_cols: Column
) -> DataFrame:
    """Add the columns that `func` computes from `input_cols`, the first of which must be the text.

    Other columns never leave the JVM.
    """
    _ship_package(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute_columns(*arrays):
        batches = [
            pa.RecordBatch.from_pydict(
                func(*[array[chunk] for array in arrays]), arrow_schema
            )
            for chunk in iter_chunk_slices(arrays[0])
        ]
        return pa.concat_batches(batches).to_struct_array()

    result_struct = arrow_udf(compute_columns, spark_schema)(*input_cols)
    return df.withColumns({name: result_struct[name] for name in spark_schema.names})
