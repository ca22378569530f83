from __future__ import annotations

from collections import Counter, defaultdict
from math import log2
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from cupel.llm import language
from cupel.llm.arrays import RaggedArray
from cupel.llm.language import fit_languages, identify_language
from cupel.llm.reports import language_report
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    results,
)

TRAINING_ROWS = [
    (1, "the cat sat on the mat", "en"),
    (2, "that is the other thing", "en"),
    (3, "a", "en"),
    (4, "größer als die Straße über dem Fluß", "de"),
    (5, None, "de"),
    (6, "qqqq qqqq", None),
    (None, generate_text(1, 300), "xx"),
]


def reference_code_length(lang: str, text: str, order: int) -> float:
    context_tree = defaultdict(Counter)
    for data in ((row[1] or "").encode() for row in TRAINING_ROWS if row[2] == lang):
        for position, byte in enumerate(data):
            for depth in range(min(order, position) + 1):
                context_tree[data[position - depth : position]][byte] += 1
    data, bits = text.encode(), 0.0
    for position, byte in enumerate(data):
        excluded = set()
        for depth in range(min(order, position), -1, -1):
            if counts := context_tree.get(data[position - depth : position]):
                total = len(counts) + sum(
                    count for symbol, count in counts.items() if symbol not in excluded
                )
                bits += log2(total / counts.get(byte, len(counts)))
                if byte in counts:
                    break
                excluded |= set(counts)
        else:
            bits += log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def training(spark):
    return documents(spark, TRAINING_ROWS, "lang string")


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_implementation(training, order, monkeypatch):
    model = fit_languages(training, order)
    texts = [
        "the mat",
        "",
        "t",
        "th",
        "große Straßen",
        "\x00\x00 😀 zebra",
        generate_text(2),
    ]
    assert list(model.trees) == ["de", "en", "xx"]
    expected = [
        [reference_code_length(lang, text, order) for lang in model.trees]
        for text in texts
    ]
    monkeypatch.setattr(language, "PORTION_BYTES", 9)
    assert np.allclose(
        model.code_lengths(RaggedArray.of_bytes(pa.array(texts))), expected
    )


def test_pruned_tree_probabilities_sum_to_one(training):
    tree = fit_languages(training, 2, max_entries=90).trees["xx"]
    for context in (b"ba", b"a ", b"??"):
        ngrams = (context[0] + 1 << 18) + (context[1] + 1 << 9) + np.arange(1, 257)
        assert np.exp2(-tree.code_lengths(ngrams, 2)).sum() == pytest.approx(1)


def test_pruning_preserves_rare_language_in_imbalanced_data(spark):
    rows = [(1, generate_text(1, 50_000), "xx"), TRAINING_ROWS[3]]
    model = fit_languages(documents(spark, rows, "lang string"), max_entries=400)
    assert model.predict(pa.array(["über die", generate_text(2)]))[
        "lang_pred"
    ].to_pylist() == ["de", "xx"]


def test_texts_without_letters_are_undetermined(spark, training):
    rows = [
        (1, "the hat"),
        (2, "über die"),
        (3, "12 + 3 😀"),
        *make_edge_case_documents(),
    ]
    predictions = identify_language(documents(spark, rows), fit_languages(training))
    predictions = results(predictions, "lang_pred", "lang_score")
    assert len(predictions) == len(rows) and all(
        0 <= score <= 1 for *_, score in predictions
    )
    predictions_by_id = {
        doc_id: (lang, score) for doc_id, _, lang, score in predictions
    }
    assert [predictions_by_id[doc_id][0] for doc_id in (1, 2, 903)] == [
        "en",
        "de",
        "xx",
    ]
    assert {predictions_by_id[doc_id] for doc_id in (3, 900, 901, 902)} == {("und", 0)}


def test_handles_ties_and_empty_tables(spark, training):
    tied_docs = documents(spark, [(1, "same", "b"), (2, "same", "a")], "lang string")
    predictions = results(
        identify_language(tied_docs, fit_languages(tied_docs)),
        "lang_pred",
        "lang_score",
    )
    assert {row[2:] for row in predictions} == {("a", 0.5)}
    empty_model = fit_languages(training.limit(0))
    assert {
        row[2]
        for row in results(identify_language(tied_docs, empty_model), "lang_pred")
    } == {"und"}
    assert results(identify_language(tied_docs.limit(0), empty_model)) == []


def test_held_out_accuracy(spark, data_root):
    data_dir = data_root / "sf0.01"
    labels = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    rows = language_report(spark, str(data_dir)).join(labels, "doc_id").collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97
