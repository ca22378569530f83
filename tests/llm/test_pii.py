"""All addresses, numbers and credentials in these tests are synthetic."""

from __future__ import annotations

import re
from collections.abc import Callable
from hashlib import sha256
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cupel.llm.pii import detect_pii, fit_pii_model, find_pii_spans
from cupel.llm.pii_examples import build_synthetic_examples, generate_sentences
from cupel.llm.pii_patterns import find_pattern_spans
from cupel.llm.reports import personal_data_report
from cupel.llm.semi_crf import Lattice, SemiCrf
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    results,
)
from tests.support import assert_rows_equal

FRAGMENTS = [*"a_@.+- (é\n", "0", "25", "256", "1.", "b.c", "4242424242424242"]


def reference_pattern_spans(text: str) -> list[tuple]:
    def digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def passes_luhn(value: str) -> bool:
        return (
            sum(sum(divmod(d << n % 2, 10)) for n, d in enumerate(digits(value)[::-1]))
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda n: 12 <= len(digits(n)) <= 19 and passes_luhn(n),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model():
    return fit_pii_model(
        generate_sentences([*generate_text(1, 200).split(), "at", "the,", "|"], 2000)
    )


@settings(deadline=None, max_examples=400)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25))
def test_pattern_spans_match_reference(parts):
    assert list(find_pattern_spans("".join(parts))) == reference_pattern_spans(
        "".join(parts)
    )


@pytest.mark.parametrize(
    "text, kind, value",
    [
        (
            "write to jo [at] example [dot] com today",
            "email",
            "jo [at] example [dot] com",
        ),
        ("or call (202) 555-0147, ask for Jo", "phone", "(202) 555-0147"),
        ("seen from 2001:db8:85a3::7334 twice", "ip", "2001:db8:85a3::7334"),
        ("my number is 000-12-3456.", "ssn", "000-12-3456"),
        (
            "pay to GB82 WEST 1234 5698 7654 32 now",
            "iban",
            "GB82 WEST 1234 5698 7654 32",
        ),
        (f'token = "{"0a1b2c3d" * 5}" here', "secret", "0a1b2c3d" * 5),
    ],
)
def test_model_detects_pii_missed_by_patterns(model, text, kind, value):
    start = text.index(value)
    assert find_pii_spans(text, model) == {(kind, start, start + len(value)): False}


def test_non_pii_numbers_are_not_flagged(model):
    assert (
        find_pii_spans("Version 2.0 of 2024-03-01 cost $12.50 at 10:30.", model) == {}
    )
    assert (
        find_pii_spans(f"Order 4242424242424241, commit {'0a1b2c3d' * 5}", model) == {}
    )


def test_held_out_recall_and_precision(model):
    examples = list(generate_sentences(generate_text(2, 200).split(), 500, seed=1))
    expected = {(n, span) for n, (_, spans) in enumerate(examples) for span in spans}
    decoded = [find_pii_spans(text, model) for text, _ in examples]
    detected = {
        (n, span): from_pattern
        for n, spans in enumerate(decoded)
        for span, from_pattern in spans.items()
    }
    model_spans = {key for key, from_pattern in detected.items() if not from_pattern}
    assert len(expected & set(detected)) > 0.93 * len(expected)
    assert len(expected & model_spans) > 0.93 * len(model_spans)


def test_masks_pii_and_handles_edge_cases(spark, model):
    clean_rows = [
        *make_edge_case_documents(),
        (3, "a" * 300_000 + "@"),
        (4, "7" * 300_000),
    ]
    rows = [
        (1, "😀 jo@example.com\nat 10.0.0.1"),
        (2, "x 1.2.3.4@example.org"),
        *clean_rows,
    ]
    docs = documents(spark, rows)
    actual = results(detect_pii(docs, model), "masked", "pii")
    assert_rows_equal(
        [
            (n, masked, [tuple(span.values()) for span in pii])
            for n, _, masked, pii in actual
        ],
        [
            (1, "😀 [EMAIL]\nat [IP]", [("email", 2, 16, True), ("ip", 20, 28, True)]),
            (2, "x [EMAIL]", [("email", 2, 21, True), ("ip", 2, 9, True)]),
            *[(doc_id, text, []) for doc_id, text in clean_rows],
        ],
    )
    assert results(detect_pii(docs.limit(0), model)) == []
    assert (
        len(build_synthetic_examples(docs, 20))
        == len(build_synthetic_examples(docs.limit(0), 20))
        == 20
    )


def test_report_includes_all_pattern_spans_and_adds_no_false_positives(
    spark, data_root
):
    data_dir = data_root / "sf0.01"
    texts = dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")["doc_id", "text"].collect()
    )
    model_matches = []
    for row in personal_data_report(spark, str(data_dir)).collect():
        pattern_spans = sorted(
            reference_pattern_spans(texts[row.doc_id]), key=lambda span: span[1]
        )
        serialized_spans = [":".join(map(str, span)) for span in pattern_spans]
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        for kind in ("email", "ip", "card", "phone"):
            assert row[f"n_{kind}"] == sum(span[0] == kind for span in pattern_spans)
        assert set(serialized_spans) <= set(row.spans.split(","))
        for span in set(row.spans.split(",")) - {"", *serialized_spans}:
            kind, start, end = span.split(":")
            model_matches.append((kind, texts[row.doc_id][int(start) : int(end)]))
    # Two adjacent card numbers fail validation as a single regex match, but each is valid alone.
    assert {kind for kind, _ in model_matches} == {"secret", "card"}
    assert all(
        reference_pattern_spans(text) for kind, text in model_matches if kind == "card"
    )


def make_small_crf() -> tuple[SemiCrf, Lattice, Callable[[], list[tuple[dict, float]]]]:
    """Return a random semi-CRF, a four-token lattice and a function that scores all labellings."""
    segments = [(0, 1), (0, 2), (1, 2), (1, 3), (2, 3), (2, 4), (3, 4)]
    lattice = Lattice(4, {segment: [str(segment), "any"] for segment in segments})
    features = {name: n for n, name in enumerate([*map(str, segments), "any"], 1)}
    rng = np.random.default_rng(5)
    crf = SemiCrf(2, features, rng.normal(size=(9, 3)), rng.normal(size=(3, 3)))

    def enumerate_labellings(start: int, prev_label: int):
        if start == 4:
            yield {}, 0.0
        for end, label in product(range(start + 1, min(start + 2, 4) + 1), range(3)):
            if label or end == start + 1:
                feature_ids = [
                    features[name] for name in lattice.candidates[start, end]
                ]
                segment_score = crf.transitions[prev_label, label]
                segment_score += crf.weights[feature_ids, label].sum() if label else 0
                for rest, score in enumerate_labellings(end, label):
                    yield (
                        {(start, end): label} if label else {}
                    ) | rest, segment_score + score

    return crf, lattice, lambda: list(enumerate_labellings(0, 0))


def test_decode_returns_highest_scoring_labelling():
    crf, lattice, score_labellings = make_small_crf()
    assert crf.decode(lattice) == max(score_labellings(), key=lambda pair: pair[1])[0]


def test_gradient_matches_finite_differences():
    crf, lattice, score_labellings = make_small_crf()
    true_entities = {(1, 3): 2}

    def log_likelihood() -> float:
        scores = score_labellings()
        true_score = next(
            score for entities, score in scores if entities == true_entities
        )
        return true_score - np.logaddexp.reduce([score for _, score in scores])

    baseline = log_likelihood()
    gradients = crf.gradient([(lattice, true_entities)])
    for params, gradient in zip((crf.weights, crf.transitions), gradients):
        for index in np.ndindex(params.shape):
            params[index] += 1e-6
            assert (log_likelihood() - baseline) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )
            params[index] -= 1e-6
