"""The Bronze table: raw messages partitioned by topic, as written by Spark's file sink."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index
from pyspark.sql.types import StructType

from cupel.schemas import BRONZE_SCHEMA, BRONZE_WITH_OFFSETS_SCHEMA
from cupel.session import shuffle_partitions
from cupel.sources.broker import stream_parquet
from cupel.sources.delta import is_delta
from cupel.sources.files import Journal, count_input_files, list_input_files

BYTES_PER_PARTITION = 256 * 2**20


@dataclass(frozen=True)
class CompactedSegment:
    """A directory of compacted files that replaces the landed files listed in its `_covers` table.

    A `whole` segment also supersedes all earlier segments. Readers ignore `pending` segments.
    """

    folder: str
    files: int
    whole: bool = False
    pending: bool = False


class Bronze:
    """Reads only the files of committed batches, as listed in the sink's metadata log.

    Batch reads use the segments under `_compacted` plus the files landed since. Streams read only
    the landed files, so compaction never causes duplicate delivery. Once all streams have consumed
    the `covered_files`, those files are never read again.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str = BRONZE_SCHEMA):
        self.spark = spark
        self.path = path.rstrip("/")
        self._journal = Journal(spark, self.compacted("journal"))
        declared_schema = StructType.fromDDL(schema)
        self._columns = declared_schema.names
        # Partition discovery moves partition columns to the end, which would break a stream
        # that was started while the table was still empty.
        self._schema = StructType(
            sorted(declared_schema, key=lambda column: column.name == "topic")
        )

    @property
    def is_delta(self) -> bool:
        return is_delta(self.spark, self.path)

    def stored_schema(self) -> str:
        """Return the Bronze schema, including the offset columns if ingestion stored them."""
        segments = [
            segment for segment in get_active_segments(self.history()) if segment.files
        ]
        if not segments and not count_input_files(self._landed()):
            return BRONZE_SCHEMA
        sample = self.spark.read.parquet(
            self.compacted(segments[-1].folder) if segments else self.path
        )
        return (
            BRONZE_WITH_OFFSETS_SCHEMA
            if "msg_offset" in sample.columns
            else BRONZE_SCHEMA
        )

    def compacted(self, folder: str) -> str:
        return f"{self.path}/_compacted/{folder}"

    def history(self) -> list[CompactedSegment]:
        return [CompactedSegment(**entry) for entry in self._journal.entries()]

    def record(
        self, history: Sequence[CompactedSegment], segment: CompactedSegment
    ) -> list[CompactedSegment]:
        """Add a segment to the journal, unless another writer added one since `history` was read."""
        self._journal.add(len(history) + 1, asdict(segment))
        return [*history, segment]

    def read(self) -> DataFrame:
        segments = get_active_segments(self.history())
        return (
            self.read_parts(segments, self.loose_files(segments))
            if segments
            else self._landed()
        )

    def stream(self, in_order: bool = False) -> DataFrame:
        """Stream messages in arrival order, splitting a large backlog into size-limited batches.

        Files are not ordered by message time, so a consumer that tracks a watermark should set
        `in_order`. All available files are then read in one batch, so no batch boundary can make
        a message late.
        """
        max_bytes = BYTES_PER_PARTITION * shuffle_partitions(self.spark)
        options = {} if in_order else {"maxBytesPerTrigger": str(max_bytes)}
        if self.is_delta:
            reader = self.spark.readStream.format("delta").option(
                "maxFilesPerTrigger", 2**31 - 1
            )
            messages = reader.options(**options).load(self.path)
        else:
            messages = stream_parquet(self.spark, self.path, self._schema, **options)
        return messages.select(*self._columns)

    def covered_files(self, segments: Sequence[CompactedSegment]) -> DataFrame:
        """List the landed files that were compacted into `segments`.

        Each `name` is the URI-encoded topic directory and file name.
        """
        manifest_paths = [
            self.compacted(f"{segment.folder}/_covers") for segment in segments
        ]
        return self.spark.read.schema("name string").parquet(*manifest_paths)

    def loose_files(self, segments: Sequence[CompactedSegment]) -> DataFrame:
        """Return the `path` and `name` of each landed file not yet compacted into `segments`."""
        landed_files = list_input_files(self._landed()).withColumn(
            "name", substring_index("path", "/", -2)
        )
        return (
            landed_files.join(self.covered_files(segments), "name", "anti")
            if segments
            else landed_files
        )

    def read_parts(
        self, segments: Sequence[CompactedSegment], uncompacted_files: DataFrame
    ) -> DataFrame:
        dfs = [self.read_files(self.compacted(segment.folder)) for segment in segments]
        if files := [unquote(file.path) for file in uncompacted_files.collect()]:
            dfs.append(self.read_files(self.path, files))
        return reduce(DataFrame.union, dfs or [self._landed().limit(0)])

    def read_files(self, base_path: str, files: Sequence[str] = ()) -> DataFrame:
        """Read messages from the topic partitions under `base_path`, limited to `files` if given."""
        reader = self.spark.read.schema(self._schema).option("basePath", base_path)
        return reader.parquet(*files or [base_path]).select(*self._columns)

    def _landed(self) -> DataFrame:
        if self.is_delta:
            return (
                self.spark.read.format("delta").load(self.path).select(*self._columns)
            )
        return (
            self.spark.read.schema(self._schema)
            .parquet(self.path)
            .select(*self._columns)
        )


def get_active_segments(history: Sequence[CompactedSegment]) -> list[CompactedSegment]:
    segments = []
    for segment in history:
        if not segment.pending:
            segments = [segment] if segment.whole else [*segments, segment]
    return segments
