from __future__ import annotations

import re

import pytest

from cupel.llm.decontamination import (
    drop_contaminated,
    flag_contamination,
    remove_hit_words,
)
from cupel.llm.reports import contamination_report
from tests.llm.support import (
    assert_report_matches_sql,
    documents,
    make_edge_case_documents,
    get_executed_plan,
    generate_text,
    results,
)
from tests.support import assert_rows_equal, create_df

QUESTION = generate_text(1, 14).split()
BENCHMARK_ITEMS = [
    (2, " ".join(QUESTION)),
    (10, " ".join(QUESTION[3:13])),
    (10, " ".join(QUESTION[3:13])),
    (3, "Élan, VITAL!"),
    (4, "?!"),
    (5, None),
    (None, "nameless item"),
    (6, generate_text(904)),
]
DOCUMENT_ROWS = [
    (1, f"Before: {', '.join(QUESTION).upper()}. After"),
    (2, " ".join(QUESTION[:9])),
    (3, "_".join(QUESTION[:10] * 2)),
    (4, "élan vital, Élan vital"),
    (5, "a nameless item"),
    (6, "Élan vital"),
    *make_edge_case_documents(),
]


def reference_contamination(text: str | None) -> tuple:
    def split_words(text: str | None) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    words = split_words(text)
    hit_positions = set()
    matched_item_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item = split_words(item)
        ngram_size = min(len(item), 10)
        ngrams = {
            tuple(item[i : i + ngram_size])
            for i in range(len(item) - ngram_size + 1)
            if ngram_size
        }
        for start in range(len(words) - ngram_size + 1):
            if tuple(words[start : start + ngram_size]) in ngrams:
                hit_positions.update(range(start, start + ngram_size))
                matched_item_ids.add(item_id)
    return (
        len(words),
        sorted(hit_positions),
        sorted(map(str, matched_item_ids - {None})),
    )


@pytest.fixture
def benchmark(spark):
    return create_df(spark, BENCHMARK_ITEMS, "item_id long, text string")


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 8_000])
def test_hits_match_brute_force_with_single_or_multiple_scans(
    spark, benchmark, broadcast_bytes
):
    actual = flag_contamination(
        documents(spark, DOCUMENT_ROWS), benchmark, broadcast_bytes=broadcast_bytes
    )
    expected = [(*row, *reference_contamination(row[1])) for row in DOCUMENT_ROWS]
    assert_rows_equal(results(actual, "n_words", "hit_words", "items"), expected)
    assert not re.search("Python|Arrow|NestedLoop|Cartesian", get_executed_plan(actual))


def test_removes_contaminated_documents_or_only_hit_words(spark, benchmark):
    docs = documents(spark, DOCUMENT_ROWS)
    clean_rows = [
        row for row in DOCUMENT_ROWS if not reference_contamination(row[1])[1]
    ]
    assert_rows_equal(results(drop_contaminated(docs, benchmark)), clean_rows)
    redacted_rows = [(1, "Before: After"), (4, "élan vital, "), (5, "a ")]
    redacted_rows += [(doc_id, "") for doc_id in (3, 6, 904, 904, None)]
    actual = flag_contamination(docs, benchmark).withColumn("text", remove_hit_words())
    assert_rows_equal(results(actual), clean_rows + redacted_rows)


def test_handles_empty_corpus_or_benchmark(spark, benchmark):
    assert (
        results(flag_contamination(documents(spark, [], "items int"), benchmark)) == []
    )
    assert_rows_equal(
        results(drop_contaminated(documents(spark, DOCUMENT_ROWS), benchmark.limit(0))),
        DOCUMENT_ROWS,
    )


def test_report_matches_sql(spark, data_root):
    assert_report_matches_sql(spark, contamination_report, data_root / "sf0.01")
