"""Count data quality violations in a stream without waiting for the daily quality gate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, lit, struct
from pyspark.sql.streaming import StreamingQuery

from cupel.functions.values import percent
from cupel.quality.checks import RowCheck
from cupel.sources.scratch import cached
from cupel.sources.table import Batch, Table
from cupel.streaming.running import for_each_batch


def _count_batch_violations(
    df: DataFrame, checks: Sequence[RowCheck], batch: Batch
) -> DataFrame:
    violation_counts = [
        struct(lit(check.name).alias("check_name"), check.count(df).alias("violations"))
        for check in checks
    ]
    counts_df = df.agg(
        count("*").alias("row_count"), array(*violation_counts).alias("tallies")
    )
    batch_id = lit(batch.number).cast("bigint").alias("batch_id")
    return counts_df.select(batch_id, "row_count", inline("tallies"))


def start_violation_counter(
    stream_df: DataFrame,
    checks: Sequence[RowCheck],
    sink_path: str,
    counters_path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append all records to `sink_path` and each batch's violation counts to `counters_path`.

    Counts are stored in a table because a crash can lose or duplicate progress events.
    """

    def process_batch(df: DataFrame, batch: Batch) -> None:
        with cached(df):
            Table(df.sparkSession, sink_path).append(df, batch)
            Table(df.sparkSession, counters_path).append(
                _count_batch_violations(df, checks, batch), batch
            )

    return for_each_batch(stream_df, process_batch, checkpoint, every)


def aggregate_counters(counters_df: DataFrame) -> DataFrame:
    row_count = F.sum("row_count")
    violations = F.sum("violations")
    return counters_df.groupBy("check_name").agg(
        row_count.alias("row_count"),
        violations.alias("violations"),
        percent(violations, row_count).alias("violation_pct"),
        (violations == 0).alias("passed"),
    )
