"""Compact the small files that continuous ingestion writes to Bronze into fewer, larger files."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, octet_length, to_date

from cupel.functions.values import sum_or_zero
from cupel.logs import log_event
from cupel.sources.bronze import Bronze, CompactedSegment, get_active_segments
from cupel.sources.files import count_input_files

TARGET_FILE_BYTES = 128 * 2**20


class RowCountMismatchError(RuntimeError):
    """The compacted and source row counts differ. Readers were not switched to the new files."""


class FileCounts(NamedTuple):
    before: int
    after: int


def _compact_files(source_df: DataFrame, destination: str, target_bytes: int) -> int:
    """Rewrite the input files as files of about `target_bytes`, and return the output file count."""
    file_stats = source_df.groupBy("_metadata.file_name", "_metadata.file_size").count()
    expected_rows, total_bytes = file_stats.agg(
        sum_or_zero("count"), sum_or_zero("file_size")
    ).first()
    source_df.drop("topic").coalesce(total_bytes // target_bytes + 1).write.parquet(
        destination
    )

    compacted_df = source_df.sparkSession.read.schema(source_df.schema).parquet(
        destination
    )
    if (actual_rows := compacted_df.count()) != expected_rows:
        raise RowCountMismatchError(
            f"{destination} holds {actual_rows} rows instead of {expected_rows}"
        )
    return count_input_files(compacted_df)


def _compact_topics(
    bronze: Bronze, files: Sequence[str], folder: str, target_bytes: int
) -> int:
    """Compact topics in parallel, one job each. A single partitioned write would sort every row."""
    files_by_topic = defaultdict(list)
    for file in files:
        files_by_topic[file.split("/")[-2]].append(file)

    @inheritable_thread_target(bronze.spark)
    def compact_topic(topic_folder: str) -> int:
        source_df = bronze.read_files(bronze.path, files_by_topic[topic_folder])
        return _compact_files(
            source_df, bronze.compacted(f"{folder}/{topic_folder}"), target_bytes
        )

    with ThreadPoolExecutor() as pool:
        return sum(pool.map(compact_topic, files_by_topic))


def compact_bronze(bronze: Bronze, target_bytes: int = TARGET_FILE_BYTES) -> FileCounts:
    """Compact the files landed since the last compaction. Return active file counts before and after.

    Ingestion may keep running. Readers switch atomically once the row counts are verified; until
    then the new files are invisible, so an interrupted run cannot lose or duplicate rows. Files are
    merged with `coalesce`, which avoids a shuffle regardless of topic size.
    """
    if bronze.is_delta:
        raise ValueError(f"{bronze.path} is a Delta table; compact it with OPTIMIZE")
    history = bronze.history()
    if history and history[-1].pending:
        raise RuntimeError(
            f"Finish archiving {bronze.path} first, by running that again"
        )
    segments = get_active_segments(history)
    uncompacted_files = bronze.loose_files(segments)
    uncompacted_paths = sorted(
        unquote(file.path) for file in uncompacted_files.collect()
    )
    segment_file_count = sum(segment.files for segment in segments)
    new_file_count = 0
    if uncompacted_paths:
        folder = uuid4().hex
        new_file_count = _compact_topics(
            bronze, uncompacted_paths, folder, target_bytes
        )
        uncompacted_files.select("name").coalesce(1).write.parquet(
            bronze.compacted(f"{folder}/_covers")
        )
        bronze.record(history, CompactedSegment(folder, new_file_count))

    counts = FileCounts(
        segment_file_count + len(uncompacted_paths), segment_file_count + new_file_count
    )
    log_event(
        "bronze_compacted",
        layer="bronze",
        files_before=counts.before,
        files_after=counts.after,
    )
    return counts


def summarize_daily_messages(messages: DataFrame) -> DataFrame:
    """Count messages, keyed messages and payload bytes per topic and day."""
    return messages.groupBy("topic", to_date("timestamp").alias("day")).agg(
        count("*").alias("row_count"),
        count("key").alias("keyed_rows"),
        F.sum(coalesce(octet_length("value"), lit(0))).alias("value_bytes"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
    )
