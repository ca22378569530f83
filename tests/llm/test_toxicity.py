"""The insults in these tests are made-up words."""

from __future__ import annotations

import math
import re
from collections import Counter
from random import Random
from zlib import crc32

import numpy as np
import pytest

from cupel.llm.arrays import RaggedArray, lengths_to_offsets
from cupel.llm.block_max import BlockMaxIndex
from cupel.llm.corpus import in_fold, load, load_texts
from cupel.llm.reports import toxicity_report
from cupel.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    results,
)
from tests.support import create_df

INSULTS = ["zworq", "vyxjaw", "quözz"]
EXAMPLES = [
    (n, generate_text(n) + f" {INSULTS[n % 3]}, {INSULTS[n % 2]}!" * (n < 30))
    for n in range(150)
]
EDGE_CASE_LABELS = [(0, 1), (1, 0), (None, 1), (900, 0), (904, None), (7777, 1)]
LABELS = [(n, int(n < 30)) for n in range(150)] + EDGE_CASE_LABELS


def make_near_duplicates(text: str, doc_ids: range) -> list[tuple]:
    """Return one variant of the text per ID, each with two words replaced."""
    rows = []
    for doc_id in doc_ids:
        words = text.split()
        for position in Random(doc_id).sample(range(len(words)), 2):
            words[position] = f"{doc_id}x{position}"
        rows.append((doc_id, " ".join(words)))
    return rows


@pytest.fixture(scope="module")
def labels(spark):
    return create_df(spark, LABELS, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark, labels):
    return fit_toxicity(
        documents(spark, EXAMPLES + make_edge_case_documents()), labels, neighbours=5
    )


@pytest.mark.parametrize("count", [1, 7, 500])
def test_block_max_index_matches_full_scan(count):
    rng = np.random.default_rng(4)
    vectors = rng.integers(1, 4, (400, 30)) * (rng.random((400, 30)) < 0.1) / 4
    rows, terms = np.nonzero(vectors)
    index = BlockMaxIndex(
        RaggedArray(terms, lengths_to_offsets(np.bincount(rows, minlength=400))),
        vectors[rows, terms],
        30,
        8,
    )
    for query in vectors[:60]:
        scores = vectors @ query
        expected = [
            row for row in np.argsort(-scores, kind="stable")[:count] if scores[row]
        ]
        actual, actual_scores = index.nearest(
            np.flatnonzero(query), query[query > 0], count
        )
        assert (
            actual.tolist() == expected
            and actual_scores.tolist() == scores[expected].tolist()
        )


def test_evidence_matches_reference_tf_idf_cosine_similarity(spark, model):
    terms = {"any word", *model.vocabulary.terms.to_pylist()}

    def count_terms(text: str | None) -> Counter:
        words = re.findall(r"\w+", (text or "").lower())
        prefixes = [
            f"{word[:n]}-" for word in words for n in range(4, min(len(word), 9))
        ]
        return Counter(
            t for t in words + prefixes + ["any word"] * len(words) if t in terms
        )

    corpus = EXAMPLES + make_edge_case_documents()
    doc_freq = Counter(term for _, text in corpus for term in count_terms(text))
    doc_freq["any word"] = len(corpus)

    def vectorize(text: str) -> dict:
        weights = {
            term: (1 + math.log(count))
            * (1 + math.log((1 + len(corpus)) / (1 + doc_freq[term])))
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    text = "You ZWORQ, zworq VYXJAWS"
    query_weights = vectorize(text).items()
    cosines = {
        n: sum(w * vectorize(example).get(term, 0) for term, w in query_weights)
        for n, example in EXAMPLES
    }
    [(*_, evidence)] = results(
        score_toxicity(documents(spark, [(1, text)]), model), "evidence"
    )
    assert [e["similarity"] for e in evidence] == pytest.approx(
        sorted(cosines.values())[::-1][:5]
    )
    assert all(e["similarity"] == pytest.approx(cosines[e["doc_id"]]) for e in evidence)
    assert all(e["toxic"] for e in evidence)


def test_only_toxic_rows_reach_score_threshold(spark, model):
    rows = [
        (1, f"{generate_text(1, 50_000)} vyxjaw"),
        (2, "Zworqish"),
        *make_edge_case_documents(),
    ]
    actual = results(score_toxicity(documents(spark, rows), model), "toxicity")
    assert len(actual) == len(rows) and all(0 < score < 1 for *_, score in actual)
    assert {doc_id for doc_id, _, score in actual if score >= 0.5} == {1, 2}


def test_exact_duplicates_count_as_one_training_example(spark, labels, model):
    duplicate_ids = range(1000, 1100)
    docs = documents(
        spark,
        EXAMPLES
        + make_edge_case_documents()
        + [(n, EXAMPLES[0][1]) for n in duplicate_ids],
    )
    augmented_labels = labels.union(
        create_df(spark, [(n, 1) for n in duplicate_ids], "doc_id long, toxic int")
    )
    augmented_model = fit_toxicity(docs, augmented_labels, neighbours=5)
    assert augmented_model.doc_ids.tolist() == model.doc_ids.tolist()
    assert augmented_model.vocabulary.terms == model.vocabulary.terms


def test_learns_toxic_term_that_only_cooccurs_with_stronger_terms(spark, labels):
    rows = [
        (n, generate_text(n) + " zworq vyxjaw" * (n < 30) + " yxq" * (n < 12))
        for n in range(150)
    ]
    assert (
        "yxq"
        in fit_toxicity(documents(spark, rows), labels).vocabulary.terms.to_pylist()
    )


def test_near_duplicates_count_once_for_vocabulary_but_remain_examples(
    spark, labels, model
):
    duplicate_ids = range(1000, 2000)
    docs = documents(
        spark,
        EXAMPLES
        + make_edge_case_documents()
        + make_near_duplicates(EXAMPLES[0][1], duplicate_ids),
    )
    augmented_labels = labels.union(
        create_df(spark, [(n, 1) for n in duplicate_ids], "doc_id long, toxic int")
    )
    augmented_model = fit_toxicity(docs, augmented_labels, neighbours=5)
    assert set(augmented_model.vocabulary.terms.to_pylist()) == set(
        model.vocabulary.terms.to_pylist()
    )
    assert set(augmented_model.doc_ids) == {*model.doc_ids, *duplicate_ids}


def test_held_out_recall_and_precision_are_robust_to_near_duplicates(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    duplicate_ids = range(10**6, 10**6 + 1000)
    docs = load_texts(spark, data_dir).select("doc_id", "text")
    labels_df = load(spark, data_dir, "labels").select("doc_id", "toxic")
    train_labels = labels_df.filter(~in_fold(5, 0))
    held_out_labels = labels_df.filter(in_fold(5, 0))
    toxic_rows = (
        docs.join(train_labels, "doc_id")
        .filter("toxic = 1 AND length(text) < 8000")
        .collect()
    )
    text = max((row.text for row in toxic_rows), key=lambda text: (len(text), text))
    augmented_model = fit_toxicity(
        docs.union(
            create_df(
                spark,
                make_near_duplicates(text, duplicate_ids),
                "doc_id long, text string",
            )
        ),
        train_labels.union(
            create_df(spark, [(n, 1) for n in duplicate_ids], "doc_id long, toxic int")
        ),
    )
    scored_df = score_toxicity(docs.join(held_out_labels, "doc_id"), augmented_model)
    toxic, predicted = np.transpose(
        scored_df.selectExpr("toxic", "int(toxicity >= 0.5)").collect()
    )
    assert toxic @ predicted / toxic.sum() > 0.9
    assert toxic @ predicted / predicted.sum() > 0.9


def test_model_respects_max_examples_and_max_terms(spark, labels):
    small_model = fit_toxicity(
        documents(spark, EXAMPLES), labels, max_examples=80, max_terms=4
    )
    assert (
        70 < len(small_model.doc_ids) <= 80 and len(small_model.vocabulary.terms) == 4
    )


def test_handles_empty_input_and_single_class_labels(spark, labels):
    docs = documents(spark, EXAMPLES[25:35])

    def fit_and_predict(train_labels) -> set[bool]:
        scored_rows = results(
            score_toxicity(docs, fit_toxicity(docs, train_labels)), "toxicity"
        )
        return {score >= 0.5 for *_, score in scored_rows}

    assert fit_and_predict(labels.limit(0)) == {False}
    assert fit_and_predict(labels.filter("toxic = 1")) == {True}
    assert (
        results(score_toxicity(docs.limit(0), fit_toxicity(docs.limit(0), labels)))
        == []
    )


def test_held_out_f1_and_brier_score(spark, data_root):
    data_dir = data_root / "sf0.1"
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    rows = toxicity_report(spark, str(data_dir)).join(labels_df, "doc_id").collect()
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    held_out = [(row.toxic, row.predicted, row.score) for row in rows if row.held_out]
    toxic, predicted, score = np.transpose(held_out)
    assert 2 * (toxic @ predicted) / (toxic.sum() + predicted.sum()) > 0.93
    assert np.mean((score - toxic) ** 2) < 0.015
