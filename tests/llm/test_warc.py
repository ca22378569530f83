from __future__ import annotations

import shutil
import struct
from datetime import datetime, timezone

import pytest
import zstandard
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql.functions import col, lit

from cupel.llm.reports import archive_report
from cupel.llm.warc import read_archives, resolve_revisits, write_archives
from tests.llm.support import assert_report_matches_sql, generate_text
from tests.support import assert_rows_equal, create_df

SHARED, SHORT = "é" * 50, "x" * 99
# Each row holds the page ID, the HTML and the expected `refers_to` ID if the page is a revisit.
PAGES = [
    (5, SHARED, 2),
    (2, SHARED, None),
    (2, SHARED, None),
    (9, SHARED, 2),
    (9, SHARED, 2),
    (None, SHARED, 2),
    (None, generate_text(1), None),
    (3, SHORT, None),
    (4, SHORT, None),
    (6, None, None),
    (7, "", None),
    (8, "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n", None),
    (10, generate_text(2, 500_000), None),
    *(
        (n, f"<html><body>{generate_text(n)}</body></html>", None)
        for n in range(20, 120)
    ),
]


@pytest.fixture(scope="module")
def pages(spark):
    urls = {6: None, 7: "http://example.org/a b\r\nWARC-Type: ü"}
    rows = [(n, urls.get(n, f"http://example.org/{n}"), html) for n, html, _ in PAGES]
    conflicting_columns = dict.fromkeys(["digest", "payload", "original"], lit(1))
    pages = create_df(spark, rows, "page_id long, url string, html string")
    return pages.repartition(2).withColumns(conflicting_columns)


@pytest.mark.parametrize("file_bytes", [1 << 30, 2_000])
def test_round_trip_preserves_all_payloads(spark, pages, tmp_path, file_bytes):
    archive_dir = tmp_path / "with space"
    index = write_archives(pages, str(archive_dir), file_bytes=file_bytes)
    files = {row.file for row in index.collect()}
    assert len(files) == 2 if file_bytes > 2_000 else len(files) > 10
    # Simulate an orphan file left by a failed task attempt.
    shutil.copy(archive_dir / min(files), archive_dir / "lost.warc.zst")
    records = resolve_revisits(read_archives(spark, str(archive_dir)), "payload")
    assert_rows_equal(
        records.select(
            "page_id", col("payload").cast("string"), "refers_to", "record_type"
        ),
        [
            (n, html or "", refers_to, "revisit" if refers_to else "response")
            for n, html, refers_to in PAGES
        ],
    )
    urls = dict(records.select("page_id", "url").collect())
    assert urls[6] == "about:blank"
    assert urls[7] == "http://example.org/a%20b%0D%0AWARC-Type:%20%C3%BC"


def test_single_record_decompresses_with_header_dictionary(pages, tmp_path):
    captured_at = datetime(2024, 3, 1, tzinfo=timezone.utc)
    entry = (
        write_archives(pages, str(tmp_path), captured_at=captured_at)
        .filter("page_id = 50")
        .first()
    )
    content = (tmp_path / entry.file).read_bytes()
    magic, size = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    compressed = content[entry.offset : entry.offset + entry.length]
    assert magic == 0x184D2A5D
    assert (
        zstandard.get_frame_parameters(compressed).dict_id == dictionary.dict_id() != 0
    )
    record = zstandard.ZstdDecompressor(dictionary).decompress(compressed)
    assert record.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert b"\r\nWARC-Date: 2024-03-01T00:00:00Z\r\n" in record
    assert record.endswith(
        f"\r\n\r\n<html><body>{generate_text(50)}</body></html>\r\n\r\n".encode()
    )


def test_truncated_archive_raises(spark, pages, tmp_path):
    entry = write_archives(pages, str(tmp_path)).filter("page_id = 50").first()
    file = tmp_path / entry.file
    file.write_bytes(file.read_bytes()[: entry.offset])
    with pytest.raises(PythonException, match="records"):
        read_archives(spark, str(tmp_path)).count()


def test_empty_input_writes_empty_archive_that_is_not_overwritten(
    spark, pages, tmp_path
):
    assert write_archives(pages.limit(0), str(tmp_path)).count() == 0
    assert resolve_revisits(read_archives(spark, str(tmp_path)), "payload").count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        write_archives(pages, str(tmp_path))


def test_report_matches_sql(spark, data_root):
    assert_report_matches_sql(spark, archive_report, data_root / "sf0.01")
