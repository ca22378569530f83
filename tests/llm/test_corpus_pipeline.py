"""Corpus pipeline tests. The toxic term and the email address are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    results,
)
from tests.support import assert_rows_equal, write_parquet

METADATA_SCHEMA = "lang string, source string, n_chars long"
LEAKED_TEXT = generate_text(500, 20)
INJECTED_DOCUMENTS = {
    200: f"{generate_text(200)} zworq",
    201: generate_text(201, 2_000),
    202: generate_text(201, 2_000) + " more",
    203: f"{generate_text(203)} {LEAKED_TEXT}",
    204: f"{generate_text(204)} jo@example.com",
}
EDGE_CASE_DUPLICATES = [
    (901, ""),
    (902, " \n\t "),
    (None, None),
    (904, generate_text(904)),
    (None, generate_text(904)),
]


def with_metadata(rows) -> list[tuple]:
    return [
        (doc_id, text, "xx", text and f"s{(doc_id or 0) % 2}", len(text or ""))
        for doc_id, text in rows
    ]


def write_data_dir(data_dir, rows) -> str:
    tables = {
        "documents": (
            with_metadata(rows),
            f"doc_id long, text string, {METADATA_SCHEMA}",
        ),
        "labels": (
            [(doc_id, int(doc_id < 15)) for doc_id, _ in rows[:80]],
            "doc_id long, toxic int",
        ),
        "benchmark": ([(1, LEAKED_TEXT)][: len(rows)], "item_id long, text string"),
    }
    for name, rows_and_schema in tables.items():
        write_parquet(data_dir / f"{name}.parquet", *rows_and_schema)
    return str(data_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rows = [
        (doc_id, generate_text(doc_id) + " zworq" * (doc_id < 15))
        for doc_id in range(80)
    ]
    return write_data_dir(
        tmp_path_factory.mktemp("corpus"), [*rows, *INJECTED_DOCUMENTS.items()]
    )


@pytest.mark.parametrize(
    "name, gone, new",
    [
        ("toxicity", [(200, INJECTED_DOCUMENTS[200])], []),
        (
            "simhash_near_dedup",
            [(202, INJECTED_DOCUMENTS[202]), *EDGE_CASE_DUPLICATES],
            [],
        ),
        ("decontamination", [(203, INJECTED_DOCUMENTS[203])], []),
        (
            "pii",
            [(204, INJECTED_DOCUMENTS[204])],
            [(204, f"{generate_text(204)} [EMAIL]")],
        ),
    ],
)
def test_stage_changes_only_targeted_documents(spark, folder, name, gone, new):
    rows = [*INJECTED_DOCUMENTS.items(), *make_edge_case_documents()]
    passthrough_columns = [
        "toxicity",
        "evidence",
        "pii",
        "masked",
        "fingerprint",
        "hit_words",
    ]
    docs = documents(spark, with_metadata(rows), METADATA_SCHEMA).withColumns(
        dict.fromkeys(passthrough_columns, lit(7))
    )
    actual = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    for row in gone:
        rows.remove(row)
    assert actual.dtypes == docs.dtypes
    expected = [
        (*row, *[7] * len(passthrough_columns)) for row in with_metadata(rows + new)
    ]
    assert_rows_equal(
        results(actual, "lang", "source", "n_chars", *passthrough_columns), expected
    )


def test_mixture_reflects_all_stages(spark, folder):
    rows = corpus_pipeline.run_pipeline(spark, folder).collect()
    assert sorted(row.position for row in rows) == list(range(67))
    assert {row.doc_id for row in rows} == {*range(15, 80), 201, 204}
    assert not any("@" in row.text for row in rows)


def test_empty_tables_produce_empty_mixture(spark, tmp_path):
    assert (
        corpus_pipeline.run_pipeline(spark, write_data_dir(tmp_path, [])).count() == 0
    )
