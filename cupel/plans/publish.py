"""Publish typed tables as messages, for example to seed or backfill the broker."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cupel.operators.payloads import to_messages
from cupel.schemas import Topic
from cupel.sources.broker import Broker, FileBroker
from cupel.sources.datasets import RECORD_TABLES, load
from cupel.sources.scratch import scratch_folder
from cupel.streaming.ingest import to_bronze_rows


def publish_records(broker: Broker, tables: Iterable[tuple[DataFrame, Topic]]) -> None:
    """Publish every row as a JSON message to its table's topic, in one job without a shuffle."""
    broker.publish(
        reduce(
            DataFrame.union, [to_messages(records, topic) for records, topic in tables]
        )
    )


def load_record_tables(
    spark: SparkSession, data_dir: str
) -> list[tuple[DataFrame, Topic]]:
    return [
        (load(spark, data_dir, name), topic) for name, topic in RECORD_TABLES.items()
    ]


def event_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four record tables to their topics as JSON and return the published messages."""
    sink = FileBroker(scratch_folder(spark, "topics"))
    publish_records(sink, load_record_tables(spark, data_dir))
    return to_bronze_rows(sink.read(spark))
