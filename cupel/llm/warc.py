"""Read and write WARC 1.1 archives in the dictionary-compressed Zstandard layout (`.warc.zst`).

Each file starts with a skippable frame holding a dictionary trained on its first records. Each
record is a separate frame, which allows random access, while the dictionary compresses shared markup.

Tasks write the files directly, with unique names per attempt. Spark commits the `index` table next
to them, which lists only files from successful attempts, so a lost executor causes no duplicates.
"""

from __future__ import annotations

import io
import string
import struct
from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2

from cupel.llm.corpus import bytes_or_empty
from cupel.llm.tasks import (
    PORTION_BYTES,
    ColumnBatch,
    split_batches,
    map_partitions,
    resolve_filesystem,
)
from cupel.operators.skew import find_hot_keys, salted_left_join
from cupel.session import shuffle_partitions
from cupel.sources.files import Folder
from cupel.sources.scratch import materialize

INDEX_SCHEMA = "page_id long, url string, file string, offset long, length long"
_RECORD_COLUMN_TYPES = {
    "page_id": "long",
    "url": "string",
    "record_type": "string",
    "record_id": "string",
    "original_id": "string",
    "declared_digest": "string",
    "payload": "binary",
}
_DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER = struct.Struct("<II")
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_TRAINING_BYTES = 2 << 20
_SAMPLE_BYTES = 16 << 10
_MAX_DICTIONARY_BYTES = 112 << 10


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    file_bytes: int = 256 << 20,
    level: int = 3,
) -> DataFrame:
    """Write `pages` (`page_id`, `url`, `html`) to WARC files in a new folder and return the index.

    The payload is the UTF-8 encoded HTML, or empty for null. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the smallest `page_id` is written as a response record and
    the others as revisit records that refer to it. Duplicate rows produce identical records,
    including the record id. A row with a null id can be a revisit, but never the target of one. A
    null URL becomes `about:blank`, and characters that are invalid in a header are percent-encoded.
    Other columns are ignored. The writer rolls over to a new file on reaching `file_bytes`.
    """
    spark = pages.sparkSession
    folder = Folder(spark, folder).path
    payloads = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        bytes_or_empty("html").alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    by_digest = payloads.filter(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals = by_digest.agg(
        F.min("page_id").alias("original"), F.count("*").alias("copies")
    )
    # Materialise this side so that Spark broadcasts it if it is small, and otherwise plans a join in
    # which adaptive query execution can split partitions skewed by a heavily duplicated payload.
    originals = materialize(originals.filter("copies > 1").drop("copies"), "originals")
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(_write_partition, folder, date, file_bytes, level)
    index = map_partitions(
        payloads.join(originals, "digest", "left"), write, INDEX_SCHEMA
    )
    index.write.parquet(f"{folder}/index")
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the response and revisit records from the files listed in the index of `folder`.

    A revisit has a null `payload`, and its `original_id` is the `record_id` of its response. A
    corrupt or truncated file raises an error.
    """
    folder = Folder(spark, folder).path
    file_counts = (
        spark.read.schema(INDEX_SCHEMA)
        .parquet(f"{folder}/index")
        .groupBy("file")
        .count()
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _RECORD_COLUMN_TYPES.items()
    )
    file_counts = file_counts.repartition(shuffle_partitions(spark))
    return map_partitions(file_counts, partial(_read_partition, folder), schema)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's `columns` from its response, and add the response's `page_id` as `refers_to`."""
    records = materialize(records, "records")
    responses = records.filter("record_type = 'response'")
    originals = responses.select(
        col("record_id").alias("original_id"),
        col("page_id").alias("refers_to"),
        *columns,
    ).dropDuplicates(["original_id"])
    revisits = records.filter("record_type = 'revisit'").drop(*columns)
    hot_keys = find_hot_keys(revisits, "original_id")
    resolved = salted_left_join(
        revisits, originals, "original_id", hot_keys, spread_by="record_id"
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _serialize_record(
    record_type: str, headers: Mapping[str, object], block: bytes
) -> bytes:
    headers = {"WARC-Type": record_type, **headers, "Content-Length": len(block)}
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (lines.encode(), block)


def _make_record_id(*parts: object) -> str:
    return f"<{uuid5(NAMESPACE_URL, repr(parts)).urn}>"


def _serialize_page(page: dict, date: str) -> bytes:
    page_id = page["page_id"]
    digest = page["digest"]
    payload = page["payload"]
    headers = {
        "WARC-Record-ID": _make_record_id(
            page["url"] if page_id is None else page_id, digest, date
        ),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    http_headers += b"Content-Length: %d\r\n\r\n" % len(payload)
    if page["original"] in (None, page_id):
        return _serialize_record("response", headers, http_headers + payload)
    headers["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
    headers["WARC-Refers-To"] = _make_record_id(page["original"], digest, date)
    headers["WARC-Refers-To-Date"] = date
    return _serialize_record("revisit", headers, http_headers)


def _train_dictionary(
    records: list[bytes], level: int
) -> zstandard.ZstdCompressionDict:
    data = b"".join(records)[:_TRAINING_BYTES]
    sample_size = min(max(len(data) // max(len(records), 16), 16), _SAMPLE_BYTES)
    samples = [
        data[start : start + sample_size] for start in range(0, len(data), sample_size)
    ]
    dict_size = min(max(len(data) // 16, 256), _MAX_DICTIONARY_BYTES)
    return zstandard.train_dictionary(
        dict_size, samples, k=200, d=8, f=16, split_point=1.0, level=level
    )


def _write_partition(
    folder: str,
    date: str,
    file_bytes: int,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[ColumnBatch]:
    fs, path = resolve_filesystem(folder)
    fs.create_dir(path)
    pages = chain.from_iterable(
        batch.to_pylist() for batch in split_batches(batches, "payload")
    )
    records = (
        (page["page_id"], page["url"], _serialize_page(page, date)) for page in pages
    )
    while training_records := _take_by_size(records, min(_TRAINING_BYTES, file_bytes)):
        filename = f"{uuid4().hex}.warc.zst"
        index_entries = []
        headers = {
            "WARC-Record-ID": _make_record_id(filename),
            "WARC-Date": date,
            "WARC-Filename": filename,
            "Content-Type": "application/warc-fields",
        }
        warcinfo = _serialize_record(
            "warcinfo", headers, b"software: cupel\r\nformat: WARC File Format 1.1\r\n"
        )
        dictionary = _train_dictionary(
            [warcinfo, *(record for *_, record in training_records)], level
        )
        compress = zstandard.ZstdCompressor(
            level, dictionary, write_checksum=True
        ).compress
        dict_frame = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        preamble = (
            _FRAME_HEADER.pack(_DICTIONARY_MAGIC, len(dict_frame))
            + dict_frame
            + compress(warcinfo)
        )
        with fs.open_output_stream(f"{path}/{filename}", None, PORTION_BYTES) as sink:
            offset = sink.write(preamble)
            for page_id, url, record in chain(training_records, records):
                length = sink.write(compress(record))
                index_entries.append((page_id, url, filename, offset, length))
                offset += length
                if offset >= file_bytes and len(index_entries) >= len(training_records):
                    break
        yield dict(
            zip(("page_id", "url", "file", "offset", "length"), zip(*index_entries))
        )


def _take_by_size(rows: Iterator[tuple], byte_budget: int) -> list[tuple]:
    """Take rows until the total size of their last field, plus per-row overhead, reaches `byte_budget`."""
    chunk = []
    for row in rows:
        chunk.append(row)
        byte_budget -= len(row[-1] or b"") + 100
        if byte_budget <= 0:
            break
    return chunk


def _parse_records(source: BinaryIO) -> Iterator[tuple]:
    magic, dict_size = _FRAME_HEADER.unpack(source.read(_FRAME_HEADER.size))
    if magic != _DICTIONARY_MAGIC:
        raise ValueError("The archive does not start with a dictionary")
    dictionary = source.read(dict_size)
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.decompress(dictionary)
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    stream = io.BufferedReader(
        decompressor.stream_reader(source, read_across_frames=True), 1 << 17
    )
    while stream.readline():
        headers = {}
        while line := stream.readline().rstrip(b"\r\n").decode():
            name, _, value = line.partition(":")
            headers[name.lower()] = value.strip()
        block = stream.read(int(headers.get("content-length", 0)))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError("The archive ends inside a record")
        record_type = headers["warc-type"]
        if record_type in ("response", "revisit"):
            yield (
                int(headers["page-id"]) if "page-id" in headers else None,
                headers["warc-target-uri"],
                record_type,
                headers["warc-record-id"],
                headers.get("warc-refers-to"),
                headers.get("warc-payload-digest"),
                block.partition(b"\r\n\r\n")[2] if record_type == "response" else None,
            )


def _read_partition(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    fs, path = resolve_filesystem(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_stream(f"{path}/{entry['file']}", None) as source:
            records, count = _parse_records(source), 0
            while chunk := _take_by_size(records, PORTION_BYTES):
                count += len(chunk)
                yield dict(zip(_RECORD_COLUMN_TYPES, zip(*chunk)))
        if count != entry["count"]:
            raise ValueError(
                f"{entry['file']} has {count} of its {entry['count']} records"
            )
