"""Start and monitor streaming queries.

Every job takes a trigger interval: a value such as "30 seconds" to run until stopped, or None to
process the available data and then stop.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from cupel.logs import log_event
from cupel.sources.broker import get_offset_lag
from cupel.sources.table import Batch
from cupel.streaming.settings import stream_settings

_REPORT_INTERVAL_SECONDS = 5


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with stream_settings(spark, keeps_running=bool(trigger_interval)):
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


def append_to_files(
    df: DataFrame,
    path: str,
    checkpoint: str,
    trigger_interval: str | None = None,
    partition_by: Sequence[str] = (),
    table_format: str = "parquet",
) -> StreamingQuery:
    """Append a stream to a file sink with exactly-once semantics.

    The sink's metadata log hides uncommitted files and skips replayed batches.
    """
    writer = df.writeStream.format(table_format).option("path", path)
    return _start_query(
        df.sparkSession, writer.partitionBy(*partition_by), checkpoint, trigger_interval
    )


def for_each_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, Batch], object],
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch and the identifier `Table` uses to skip replays.

    The identifier includes the query id, which is stored in the checkpoint. A query with a new
    checkpoint restarts its batch ids at 0, and must not be mistaken for a replay of the old one.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, Batch(query_id or checkpoint, batch_id))

    return _start_query(
        df.sparkSession,
        df.writeStream.foreachBatch(handle_batch),
        checkpoint,
        trigger_interval,
    )


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for the queries to terminate, logging progress. If one fails, stop all and raise."""
    last_reported_batch_ids = {query.runId: -1 for query in queries}
    active_queries = list(queries)
    try:
        while active_queries:
            query = active_queries.pop(0)
            if not query.awaitTermination(_REPORT_INTERVAL_SECONDS):
                active_queries.append(query)
            for progress in query.recentProgress:
                if (
                    progress.numInputRows
                    and progress.batchId > last_reported_batch_ids[query.runId]
                ):
                    last_reported_batch_ids[query.runId] = progress.batchId
                    _report_batch(progress)
    finally:
        for query in queries:
            query.stop()


def _report_batch(progress: StreamingQueryProgress) -> None:
    log_event(
        "stream_batch",
        query_id=progress.id,
        batch_id=progress.batchId,
        input_rows=progress.numInputRows,
        rows_per_second=progress.processedRowsPerSecond,
        offsets_behind=get_offset_lag(json.loads(progress.json)["sources"]),
        state_rows=sum(state.numRowsTotal for state in progress.stateOperators),
        dropped_as_late=sum(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        ),
        **{name: row.asDict() for name, row in progress.observedMetrics.items()},
    )
