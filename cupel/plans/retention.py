"""Archive old messages that Silver no longer needs, to keep the daily Bronze scan small."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    isnotnull,
    isnull,
    lit,
    octet_length,
    to_date,
    when,
)

from cupel.functions.times import timestamp_literal
from cupel.functions.values import holds, sum_or_zero
from cupel.logs import log_event
from cupel.operators.payloads import message_id, with_parsed_ids
from cupel.operators.skew import find_hot_keys, salted_left_join
from cupel.plans.compaction import RowCountMismatchError
from cupel.schemas import TOPICS
from cupel.sources.bronze import Bronze, CompactedSegment, get_active_segments
from cupel.sources.datasets import load
from cupel.sources.files import Folder, count_input_files
from cupel.sources.scratch import scratch_folders, temporarily
from cupel.sources.table import Batch, Table

RETENTION_CUTOFF = datetime(2024, 4, 1)


def _with_entity_key(messages: DataFrame) -> DataFrame:
    topics = list(TOPICS.values())
    entity_key = concat("topic", lit("/"), message_id(topics)).alias("entity")
    return with_parsed_ids(messages, col("value"), topics).select(
        *messages.columns, entity_key
    )


def _with_expiry_flag(messages: DataFrame, cutoff: datetime) -> DataFrame:
    columns = messages.drop("entity").columns
    timestamp = col("timestamp")
    messages_with_id = messages.filter(isnotnull("entity"))
    latest_timestamps = messages_with_id.groupBy("entity").agg(
        F.max(timestamp).alias("newest")
    )

    # Only old messages with an ID need the join to the latest timestamps. The rest skip the shuffle.
    is_old = holds(col("topic").isin(*TOPICS) & (timestamp < timestamp_literal(cutoff)))
    candidates = messages_with_id.filter(is_old)
    joined = salted_left_join(
        candidates,
        latest_timestamps,
        "entity",
        find_hot_keys(candidates, "entity"),
        spread_by="timestamp",
    )
    remaining = messages.filter(~is_old | isnull("entity"))
    joined = joined.select(*columns, (timestamp < col("newest")).alias("expired"))
    return joined.union(remaining.select(*columns, is_old))


def _stage_retention(
    bronze: Bronze, segments: list[CompactedSegment], cutoff: datetime
) -> CompactedSegment:
    """Write retained messages as a pending segment, with expired ones in a sibling partition."""
    uncompacted_files = bronze.loose_files(segments)
    folder = uuid4().hex
    messages = bronze.read_parts(segments, uncompacted_files)
    with temporarily(_with_entity_key(messages), "messages") as keyed_messages:
        writer = _with_expiry_flag(keyed_messages, cutoff).write.partitionBy(
            "expired", "topic"
        )
        writer.parquet(bronze.compacted(folder))
    if (actual_count := bronze.read_files(bronze.compacted(folder)).count()) != (
        expected_count := messages.count()
    ):
        raise RowCountMismatchError(
            f"{bronze.compacted(folder)} holds {actual_count} rows instead of {expected_count}"
        )
    retained_folder = f"{folder}/expired=false"
    covered_files = bronze.covered_files(segments).union(
        uncompacted_files.select("name")
    )
    covered_files.hint("rebalance").write.parquet(
        bronze.compacted(f"{retained_folder}/_covers")
    )
    file_count = count_input_files(bronze.read_files(bronze.compacted(retained_folder)))
    return CompactedSegment(retained_folder, file_count, whole=True, pending=True)


def _commit_retention(
    bronze: Bronze, history: list[CompactedSegment], archive: Table
) -> list[CompactedSegment]:
    """Archive the pending segment's expired messages before making it visible to readers."""
    segment = history[-1]
    expired_folder = segment.folder.replace("=false", "=true")
    Folder(bronze.spark, bronze.compacted(expired_folder)).make("")
    archive.append(
        bronze.read_files(bronze.compacted(expired_folder)),
        Batch(bronze.path, len(history)),
    )
    return bronze.record(history, replace(segment, pending=False))


def archive_expired(bronze: Bronze, archive_path: str, cutoff: datetime) -> Table:
    """Move expired messages, unchanged, from Bronze to the table at `archive_path`.

    A message from a known topic expires if it predates `cutoff` and either has no ID or is
    superseded by a later one with the same ID. Ties are retained, so the Silver output is the same.
    Ingestion can run concurrently. An interrupted run is completed first, with no duplicates.
    """
    if bronze.is_delta:
        raise ValueError(f"{bronze.path} is a Delta table; expire its rows with DELETE")
    archive = Table(bronze.spark, archive_path)
    history = bronze.history()
    if history and history[-1].pending:
        history = _commit_retention(bronze, history, archive)
    history = bronze.record(
        history, _stage_retention(bronze, get_active_segments(history), cutoff)
    )
    log_event(
        "bronze_archived",
        layer="bronze",
        files_kept=_commit_retention(bronze, history, archive)[-1].files,
    )
    return archive


def summarize_retention(retained: DataFrame, archived: DataFrame) -> DataFrame:
    """Return retained and archived message counts and payload bytes per topic and day."""
    messages = retained.withColumn("kept", lit(True)).union(
        archived.withColumn("kept", lit(False))
    )

    def sum_payload_bytes(condition: Column) -> Column:
        return sum_or_zero(when(condition, octet_length("value")))

    return messages.groupBy("topic", to_date("timestamp").alias("day")).agg(
        count_if("kept").alias("kept_rows"),
        count_if(~col("kept")).alias("archived_rows"),
        sum_payload_bytes(col("kept")).alias("kept_bytes"),
        sum_payload_bytes(~col("kept")).alias("archived_bytes"),
    )


def bronze_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive superseded and unusable messages from before April 2024 in a copy of Bronze."""
    bronze_path, archive_path = scratch_folders(spark, "bronze", "archive")
    load(spark, data_dir, "bronze_events").write.partitionBy("topic").parquet(
        bronze_path
    )
    bronze = Bronze(spark, bronze_path)
    archive = archive_expired(bronze, archive_path, RETENTION_CUTOFF)
    return summarize_retention(bronze.read(), archive.read())
