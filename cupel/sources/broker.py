"""Streams of broker messages, from Kafka or from Parquet files with the same content."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from cupel.functions.times import from_instant
from cupel.schemas import BROKER_MESSAGE_SCHEMA


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    # The file source requires a directory or a glob, so turn a single-file path into a glob.
    path = re.sub(r"\.parquet$", ".parque[t]", path)
    # By default, Spark skips files a week older than the newest, which could drop restored files.
    reader = spark.readStream.schema(schema).option("maxFileAge", "100000d")
    return reader.options(**options).parquet(path)


def from_kafka_columns(records: DataFrame) -> DataFrame:
    return records.select(
        "topic",
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        "key",
        "value",
        from_instant(col("timestamp")).alias("timestamp"),
    )


def get_offset_lag(sources: Iterable[Mapping]) -> dict[str, int]:
    """Return the offset lag per `topic/partition` for Kafka sources in a query progress report."""
    kafka_sources = [
        source for source in sources if source["description"].startswith("Kafka")
    ]
    return {
        f"{topic}/{partition}": offset
        - source["endOffset"].get(topic, {}).get(partition, 0)
        for source in kafka_sources
        if source["endOffset"] and source["latestOffset"]
        for topic, partitions in source["latestOffset"].items()
        for partition, offset in partitions.items()
    }


@dataclass(frozen=True)
class Kafka:
    """A Kafka cluster. Requires Spark's Kafka connector, to which `options` are passed."""

    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self, topics: Iterable[str]) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            **self.options,
        }

    def subscribe(self, spark: SparkSession, topics: Iterable[str]) -> DataFrame:
        reader = spark.readStream.format("kafka").options(**self.reader_options(topics))
        return from_kafka_columns(reader.load())

    def publish(self, messages: DataFrame) -> None:
        options = {"kafka.bootstrap.servers": self.servers, **self.options}
        messages.select("topic", "key", "value").write.format("kafka").options(
            **options
        ).save()


@dataclass(frozen=True)
class FileBroker:
    """A Parquet-backed broker, such as an archive. `options` are passed to the file source."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(self, spark: SparkSession, topics: Iterable[str]) -> DataFrame:
        messages = stream_parquet(
            spark, self.path, BROKER_MESSAGE_SCHEMA, **self.options
        )
        return messages.filter(col("topic").isin(*topics))

    def publish(self, messages: DataFrame) -> None:
        binary_columns = {name: col(name).cast("binary") for name in ("key", "value")}
        messages.withColumns(binary_columns).write.mode("append").partitionBy(
            "topic"
        ).parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(BROKER_MESSAGE_SCHEMA).parquet(self.path)


Broker = Kafka | FileBroker
