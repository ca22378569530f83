"""Tests for quality filtering by tokeniser fertility. The low-quality text is synthetic."""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from cupel.llm.fertility import COUNT_COLUMNS, DEFAULT_VOCABULARIES, assess_quality
from cupel.llm.reports import quality_report
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    results,
)
from tests.support import assert_rows_equal

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def reference_counts(text: str | None) -> tuple:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_word_count = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        repeated_word_count,
        len(words) < 50 or 2 * repeated_word_count > len(words),
    )


def test_counts_match_brute_force(spark):
    unique_words = [f"w{n}" for n in range(50)]
    texts = [
        "a b c\n\n \n \na b c\r\na b c\n<b>#|</b> a b",
        "a b",
        "c a b",
        " ".join(unique_words[:49]),
        " ".join(unique_words[:25] + ["x"] * 25),
        " ".join(unique_words[:24] + ["x"] * 26),
    ]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    actual = results(
        assess_quality(documents(spark, rows)), *COUNT_COLUMNS, "base_failed", "kept"
    )
    assert_rows_equal(
        [row[:-1] for row in actual],
        [(*row, *reference_counts(row[1])) for row in rows],
    )
    assert not any(base_failed and is_kept for *_, base_failed, is_kept in actual)


def test_metrics_match_full_text_tokenisation(spark):
    text = "The größte café, the café: ᚠᚢᚦ 𓂀 and the rest."
    model_path = Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARIES[0])
    tokenizer = SentencePieceProcessor(model_file=str(model_path))
    tokens = tokenizer.encode(text)
    token_probs = [count / len(tokens) for count in Counter(tokens).values()]
    [(*_, [metrics])] = results(
        assess_quality(documents(spark, [(1, text)]), [model_path]), "fertility"
    )
    assert metrics == {
        "vocabulary": model_path.stem,
        "chars_per_token": pytest.approx(len(text.replace(" ", "")) / len(tokens)),
        "fallback_share": pytest.approx(
            sum(map(tokenizer.is_byte, tokens)) / len(tokens)
        ),
        "token_entropy": pytest.approx(
            -sum(prob * math.log2(prob) for prob in token_probs)
        ),
    }
    assert metrics["fallback_share"] > 0


def test_bands_are_per_language_with_script_fallback(spark):
    to_runic = str.maketrans("abdefgiklmnoprstu", "ᚠᚡᚢᚣᚤᚥᚦᚧᚨᚩᚪᚫᚬᚭᚮᚯᚰ")
    to_greek = str.maketrans("abdefgiklmnoprstu", "αβδεφγικλμνοπρστυ")
    rows = [
        *((n, generate_text(n, 100), "xx") for n in range(30)),
        *((n, generate_text(n, 100).translate(to_runic), "yy") for n in range(30, 60)),
        *((n, generate_text(n, 100), None) for n in range(60, 90)),
        *((n, generate_text(n, 100).translate(to_greek), None) for n in range(90, 95)),
        (100, generate_text(100, 100).translate(to_runic), "xx"),
        (101, generate_text(101, 100).replace(" ", "~;~^ "), None),
    ]
    actual = results(
        assess_quality(documents(spark, rows, "lang string")), "kept", "out_of_band"
    )
    rejected = {
        doc_id: reasons for doc_id, _, is_kept, reasons in actual if not is_kept
    }
    assert set(rejected) == {100, 101}
    assert "fallback_share" in rejected[100] and "chars_per_token" in rejected[101]


def test_fallback_bands_reject_noisy_text_of_rare_length_or_language(spark):
    def generate_noisy_text(seed: int, num_words: int) -> str:
        return generate_text(seed, num_words).replace(" ", "~;~^ ")

    rows = [
        *((n, generate_text(n, 100), "xx") for n in range(30)),
        *((30 + n, generate_text(30 + n, 60 * 2**n), "scattered") for n in range(6)),
        (40, generate_text(40, 5_000), "xx"),
        (41, generate_text(41, 100), "rare"),
        (100, generate_noisy_text(100, 5_000), "xx"),
        (101, generate_noisy_text(101, 100), "scattered"),
        (102, generate_noisy_text(102, 100), "rare"),
        (103, generate_noisy_text(103, 100), None),
    ]
    actual = results(assess_quality(documents(spark, rows, "lang string")), "kept")
    assert len(actual) == len(rows)
    assert {doc_id for doc_id, _, is_kept in actual if not is_kept} == {
        100,
        101,
        102,
        103,
    }


def test_many_duplicates_do_not_skew_bands(spark):
    noisy_text = generate_text(100, 100).replace(" ", "~;~^ ")
    rows = [
        *((n, generate_text(n, 100)) for n in range(30)),
        *((n, noisy_text) for n in range(100, 300)),
    ]
    actual = results(assess_quality(documents(spark, rows)), "kept")
    assert len(actual) == len(rows)
    assert {doc_id for doc_id, _, is_kept in actual if is_kept} == set(range(30))


def test_empty_input_returns_no_rows(spark):
    assert results(assess_quality(documents(spark, [], "kept int")), "kept") == []


def test_quality_predictions_agree_with_labels(spark, data_root):
    data_dir = data_root / "sf0.1"
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    predictions = quality_report(spark, str(data_dir)).filter("NOT base_failed")
    rows = predictions.join(labels, "doc_id").collect()
    assert np.mean([row.kept for row in rows if row.quality]) > 0.97
    assert np.mean([row.kept for row in rows if not row.quality]) < 0.1
