"""Ingest raw broker messages into Bronze exactly once, without shuffles or streaming state."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, is_valid_utf8, try_validate_utf8, when
from pyspark.sql.streaming import StreamingQuery

from cupel.functions import json_fields
from cupel.functions.values import first_matching_label, decode_utf8
from cupel.operators.payloads import is_object, message_id, with_parsed_ids
from cupel.schemas import TOPICS, Topic
from cupel.sources.broker import Broker, FileBroker
from cupel.sources.bronze import Bronze
from cupel.sources.datasets import location
from cupel.sources.scratch import scratch_folders
from cupel.streaming.running import append_to_files, await_queries

DEAD_LETTER_SCHEMA = (
    "topic string, partition_id bigint, msg_offset bigint, timestamp timestamp_ntz, "
    "value_hex string, reason string"
)
_OFFSET_COLUMNS = ("partition_id", "msg_offset")


def to_bronze_rows(df: DataFrame, keep_offsets: bool = False) -> DataFrame:
    """Decode message keys and values as UTF-8, without parsing, trimming or deduplicating."""
    decoded_cols = [decode_utf8(col(name)).alias(name) for name in ("key", "value")]
    return df.select(
        "topic", *(_OFFSET_COLUMNS if keep_offsets else ()), *decoded_cols, "timestamp"
    )


def start_ingest(
    spark: SparkSession,
    broker: Broker,
    bronze_path: str,
    checkpoint: str,
    topics: Iterable[str] = tuple(TOPICS),
    keep_offsets: bool = False,
    table_format: str = "parquet",
    every: str | None = None,
) -> StreamingQuery:
    """Append all messages in `topics` to Bronze, from the checkpoint or the earliest offsets."""
    bronze_df = to_bronze_rows(broker.subscribe(spark, topics), keep_offsets)
    return append_to_files(
        bronze_df, bronze_path, checkpoint, every, ["topic"], table_format
    )


def with_reject_reason(df: DataFrame, topics: Sequence[Topic]) -> DataFrame:
    """Add a rejection `reason` column, which is null for messages valid for their topic."""
    payload = col("value").cast("string")
    reason = first_matching_label(
        {
            "bad_encoding": ~is_valid_utf8(payload),
            "empty_payload": json_fields.is_blank(payload),
            "unparseable": ~is_object(),
        },
        otherwise="missing_key",
    )
    decoded_df = df.withColumn("_text", try_validate_utf8(payload))
    return with_parsed_ids(decoded_df, col("_text"), topics).select(
        *df.columns, when(message_id(topics).isNull(), reason).alias("reason")
    )


def start_validated_ingest(
    spark: SparkSession,
    broker: Broker,
    bronze_path: str,
    dead_letter_path: str,
    checkpoint: str,
    topics: Sequence[Topic] = tuple(TOPICS.values()),
    every: str | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Like `start_ingest`, but route corrupt messages to a dead-letter table with their raw bytes.

    Each table has its own query and checkpoint. This reads the broker twice, but both tables keep
    the file sink's exactly-once commit log, and Bronze stays readable as a stream.
    """
    classified_df = with_reject_reason(
        broker.subscribe(spark, [topic.name for topic in topics]), topics
    )
    accepted_df = to_bronze_rows(
        classified_df.filter(col("reason").isNull()), keep_offsets=True
    )
    rejected_df = classified_df.filter(col("reason").isNotNull()).select(
        "topic",
        *_OFFSET_COLUMNS,
        "timestamp",
        F.hex("value").alias("value_hex"),
        "reason",
    )
    return (
        append_to_files(
            accepted_df, bronze_path, f"{checkpoint}/accepted", every, ["topic"]
        ),
        append_to_files(rejected_df, dead_letter_path, f"{checkpoint}/rejected", every),
    )


def bronze_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all messages from the four subscribed topics, unparsed, into a new Bronze table."""
    bronze_path, checkpoint = scratch_folders(spark, "bronze", "checkpoint")
    broker = FileBroker(location(data_dir, "topic_messages"))
    await_queries(start_ingest(spark, broker, bronze_path, checkpoint))
    return Bronze(spark, bronze_path).read()
