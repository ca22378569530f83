"""Spark session setup for the CLI. The jobs themselves run in any session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_APPLICATION_DEFAULTS = {
    # The Spark UI is opt-in for scheduled jobs.
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every micro-batch runs the same generated code, which exceeds the default codegen cache size.
    "spark.sql.codegen.cache.maxEntries": "5000",
    # A CLI command serves one user, so its streams can share generated code and Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Cupel config keys: the storage format of new Silver and Gold tables, and Silver partitioning.
LAYER_FORMAT = "spark.cupel.layerFormat"
SILVER_PERIOD = "spark.cupel.silverPeriod"

DELTA_SETTINGS = {
    LAYER_FORMAT: "delta",
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}


def object_store_settings(endpoint: str) -> dict[str, str]:
    """Return settings that point `s3a://` paths at an S3-compatible store.

    Credentials are left to Hadoop's own provider chain, so that they never enter the Spark
    configuration, which is shown in event logs.
    """
    return {
        "spark.hadoop.fs.s3a.endpoint": endpoint,
        "spark.hadoop.fs.s3a.path.style.access": "true",
        "spark.hadoop.fs.s3a.connection.ssl.enabled": str(
            not endpoint.startswith("http:")
        ).lower(),
    }


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    conf = {**_APPLICATION_DEFAULTS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def default_settings(
    spark: SparkSession, values: Mapping[str, object]
) -> AbstractContextManager[None]:
    """Like `settings`, but apply only the keys that are not already set in the session."""
    unset = {
        name: value
        for name, value in values.items()
        if spark.conf.get(name, None) is None
    }
    return settings(spark, unset)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily apply session settings and restore the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            spark.conf.unset(name)
            if value is not None:
                spark.conf.set(name, value)
