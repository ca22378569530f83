"""Storage locations for one deployment of the order pipeline."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import SparkSession

from cupel.schemas import ORDERS, Topic
from cupel.session import LAYER_FORMAT, SILVER_PERIOD
from cupel.sources.datasets import location, read_table
from cupel.sources.delta import DeltaTable, is_delta
from cupel.sources.scratch import scratch_folder
from cupel.sources.table import Table

Layer = Table | DeltaTable


@dataclass(frozen=True)
class Lake:
    """Paths of the three layers, plus `work` for quarantines, checkpoints and run journals."""

    bronze: str
    silver: str
    gold: str
    work: str

    @classmethod
    def under(cls, root: str) -> Lake:
        return cls(f"{root}/bronze", f"{root}/silver", f"{root}/gold", f"{root}/work")

    @property
    def rejected_messages(self) -> str:
        return f"{self.work}/rejected_messages"

    @property
    def rejected_rows(self) -> str:
        return f"{self.work}/rejected_rows"

    def running_totals(self, spark: SparkSession) -> Table:
        return Table(spark, f"{self.work}/running_totals", key=["status"])

    def checkpoint(self, stream_name: str) -> str:
        return f"{self.work}/checkpoints/{stream_name}"

    def run_journal(self, run_id: str) -> str:
        return f"{self.work}/runs/{run_id}"

    def message_fates(self, run_id: str) -> str:
        return f"{self.work}/message_fates/{run_id}"


def _open_layer(
    spark: SparkSession, path: str, key: str, period: str | None = None
) -> Layer:
    table = Table(spark, path, [key], period)
    create_delta = (
        not table.exists and spark.conf.get(LAYER_FORMAT, "parquet") == "delta"
    )
    return (
        DeltaTable(spark, table.path, [key])
        if create_delta or is_delta(spark, path)
        else table
    )


def silver_table(spark: SparkSession, path: str, topic: Topic = ORDERS) -> Layer:
    """Open a Silver table in its existing format, or in the session's configured format if new."""
    return _open_layer(spark, path, topic.key, spark.conf.get(SILVER_PERIOD, "month"))


def summary_table(spark: SparkSession, path: str) -> Layer:
    return _open_layer(spark, path, "status")


def init_layer_from(layer: Layer, source_path: str) -> None:
    """Initialize a layer as a copy of an existing table, leaving the source unchanged."""
    if layer.exists:
        raise FileExistsError(f"There already is a table at {layer.path}")
    layer.replace(read_table(layer.spark, source_path))


def create_scratch_lake(spark: SparkSession, data_dir: str, *seed_tables: str) -> Lake:
    """Create a lake in scratch space, optionally seeding its layers from tables in `data_dir`.

    `seed_tables` may include bronze_events, stored_orders and stored_summary. Their files are
    never modified.
    """
    lake = Lake.under(scratch_folder(spark, "lake"))
    if "bronze_events" in seed_tables:
        lake = replace(lake, bronze=location(data_dir, "bronze_events"))
    if "stored_orders" in seed_tables:
        init_layer_from(
            silver_table(spark, lake.silver), location(data_dir, "stored_orders")
        )
    if "stored_summary" in seed_tables:
        init_layer_from(
            summary_table(spark, lake.gold), location(data_dir, "stored_summary")
        )
    return lake
