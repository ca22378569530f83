"""Default Spark settings for streaming queries, applied unless the session overrides them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

from cupel.session import default_settings

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_CHANGELOG_CHECKPOINTING_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)

_QUERY_START_LOCK = Lock()


@contextmanager
def stream_settings(spark: SparkSession, keeps_running: bool) -> Iterator[None]:
    """Temporarily apply the streaming defaults. Queries started in this block retain them."""
    defaults = {
        # Use RocksDB because state may outgrow the heap. With changelog checkpointing, frequent
        # small batches upload only their changes.
        _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        _CHANGELOG_CHECKPOINTING_KEY: str(keeps_running).lower(),
    }
    with _QUERY_START_LOCK, default_settings(spark, defaults):
        yield
