"""Detect and mask PII with regex patterns and a semi-Markov conditional random field (CRF).

The CRF scores whole candidate segments by shape, digit count, checksums and context, so it finds
what the patterns miss, such as obfuscated email addresses, local phone numbers and credentials.
An entity spans at most `MAX_TOKENS` tokens of one line, contains a cue (a digit, or some spelling
of `@` or `.`), and has no two consecutive plain words. Lines without a cue thus need no decoding.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from cupel.llm.corpus import bytes_or_empty
from cupel.llm.pii_patterns import (
    PATTERN_KINDS,
    Span,
    extract_digits,
    has_octets,
    iban_remainder,
    passes_luhn,
    find_pattern_spans,
)
from cupel.llm.semi_crf import Lattice, SemiCrf
from cupel.llm.tasks import ColumnBatch, with_computed_columns

PII_KINDS = (*PATTERN_KINDS, "ssn", "iban", "secret")
MAX_TOKENS = 10

_CUE_PATTERN = re.compile(r"[0-9@]|[\[(]at[\])]|[ \[(]dot[ \])]")
_TOKEN_PATTERN = re.compile(
    r"[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}\b|\w+(?:[.@%+-]\w+)*|\S"
)
_VALIDATORS = {
    "octets": (re.compile(r"[0-9]+(\.[0-9]+){3}"), has_octets),
    "luhn": (
        re.compile(r"[0-9]([ -]?[0-9]){11,18}"),
        lambda text: passes_luhn(extract_digits(text)),
    ),
    "mod97": (
        re.compile(r"[A-Z]{2}[0-9]{2}( ?[A-Z0-9]){11,30}"),
        lambda text: iban_remainder(text) == 1,
    ),
}


class _Token(NamedTuple):
    text: str
    start: int
    end: int
    shape: str


def _get_word_shape(text: str) -> str:
    """Return the word shape: letter runs become `a`, digit runs `9`, and mixed runs `x`."""
    if text.isalpha():
        return text if text in ("at", "dot") else "a"
    runs = re.sub(r"\d+", "9", re.sub(r"[^\W\d_]+", "a", text))
    return re.sub("[a9]{3,}", "x", runs)[:16]


def _tokens(line: str) -> list[_Token]:
    return [
        _Token(match[0], *match.span(), _get_word_shape(match[0]))
        for match in _TOKEN_PATTERN.finditer(line)
    ]


def _extract_features(
    line: str, tokens: Sequence[_Token], start: int, end: int
) -> list[str]:
    segment = tokens[start:end]
    text = line[segment[0].start : segment[-1].end]

    def space_before(index: int) -> str:
        return " " * (tokens[index].start > tokens[index - 1].end)

    shape = segment[0].shape + "".join(
        space_before(i) + tokens[i].shape for i in range(start + 1, end)
    )
    left_context = tokens[start - 1].shape[-2:] + space_before(start) if start else "^"
    right_context = (
        space_before(end) + tokens[end].shape[:2] if end < len(tokens) else "$"
    )
    prev_words = [
        token.text
        for token in tokens[max(start - 3, 0) : start]
        if token.text[0].isalpha()
    ]
    checks = [
        (name, validate(text))
        for name, (pattern, validate) in _VALIDATORS.items()
        if pattern.fullmatch(text)
    ]
    num_digits = min(len(extract_digits(text)), 24)
    return [
        "entity",
        f"shape {shape}",
        f"shape and digits {shape} {num_digits} {checks}",
        f"layout {re.sub('[0-9]', '9', text[:32]) if 2 * num_digits > len(text) else ''}",
        f"symbols {''.join(sorted(set(shape)))}",
        f"checks {checks}",
        f"size {len(text).bit_length()} {len(segment)} {'x' in shape}",
        f"colons {min(text.count(':'), 3)}",
        f"opening {left_context}|{shape[:2]}",
        f"closing {shape[-2:]}|{right_context}",
        f"opens with {shape[:2]} {text[0] == '0'}",
        f"closes with {segment[-1].shape}",
        f"lead {prev_words[-1].lower().rpartition('_')[2][:16] if prev_words else ''}",
    ]


def _build_lattice(line: str, tokens: Sequence[_Token]) -> Lattice:
    has_cue = [
        token.shape in ("at", "dot") or bool(_CUE_PATTERN.search(token.text))
        for token in tokens
    ]
    candidates = {}
    for start, first_token in enumerate(tokens):
        if not (first_token.text[0].isalnum() or first_token.text in "+("):
            continue
        for end in range(start + 1, min(start + MAX_TOKENS, len(tokens)) + 1):
            if (
                end > start + 1
                and tokens[end - 1].shape == tokens[end - 2].shape == "a"
            ):
                break
            if tokens[end - 1].text[-1].isalnum() and any(has_cue[start:end]):
                if _CUE_PATTERN.search(line, first_token.start, tokens[end - 1].end):
                    candidates[start, end] = _extract_features(line, tokens, start, end)
    return Lattice(len(tokens), candidates)


def _iter_candidate_chunks(line: str) -> Iterator[list[_Token]]:
    """Yield token chunks around the line's cues, split inside runs of plain words. No entity or
    feature crosses such a run, so decoding chunk by chunk is equivalent to decoding the line.
    """
    tokens = _tokens(line)
    start = 0
    word_run_length = 0
    for end, token in enumerate(tokens, 1):
        word_run_length = word_run_length + 1 if token.shape == "a" else 0
        if word_run_length >= 3 or end == len(tokens):
            if end - start > word_run_length and _CUE_PATTERN.search(
                line, tokens[start].start, token.end
            ):
                yield tokens[start:end]
            start = end - 2


def fit_pii_model(examples: Iterable[tuple[str, Iterable[Span]]]) -> SemiCrf:
    """Train on a bounded set of labelled lines, ignoring spans that are not candidate segments."""
    labelled = []
    for line, spans in examples:
        labels = {
            (span.start, span.end): PII_KINDS.index(span.kind) + 1 for span in spans
        }
        for tokens in _iter_candidate_chunks(line):
            lattice = _build_lattice(line, tokens)
            entities = {
                (start, end): label
                for start, end in lattice.candidates
                if (label := labels.get((tokens[start].start, tokens[end - 1].end)))
            }
            labelled.append((lattice, entities))
    return SemiCrf.fit(labelled, len(PII_KINDS) + 1, MAX_TOKENS)


def find_pii_spans(text: str, model: SemiCrf) -> dict[Span, bool]:
    """Map each PII span to whether a pattern found it, ordered by start and then kind."""
    spans, offset = {}, 0
    for line in text.split("\n"):
        if _CUE_PATTERN.search(line):
            line_spans = dict.fromkeys(find_pattern_spans(line), True)
            pattern_mask = bytearray(len(line))
            for span in line_spans:
                pattern_mask[span.start : span.end] = b"\1" * (span.end - span.start)
            for tokens in _iter_candidate_chunks(line):
                for (start, end), label in model.decode(
                    _build_lattice(line, tokens)
                ).items():
                    span = Span(
                        PII_KINDS[label - 1], tokens[start].start, tokens[end - 1].end
                    )
                    if not all(pattern_mask[span.start : span.end]):
                        line_spans[span] = False
            for (kind, start, end), by_pattern in line_spans.items():
                spans[Span(kind, offset + start, offset + end)] = by_pattern
        offset += len(line) + 1
    sorted_spans = sorted(
        spans, key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end)
    )
    return {span: spans[span] for span in sorted_spans}


def _mask_spans(text: str, spans: Iterable[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def _scan(model: SemiCrf, texts: pa.Array) -> ColumnBatch:
    spans = [[]] * len(texts)
    masked = [None] * len(texts)
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, _CUE_PATTERN.pattern)
    ).to_pylist():
        text = texts[row].as_py().decode(errors="replace")
        if row_spans := find_pii_spans(text, model):
            spans[row] = [(*span, by_pattern) for span, by_pattern in row_spans.items()]
            masked[row] = _mask_spans(text, row_spans)
    return {"pii": spans, "masked": masked}


def detect_pii(docs: DataFrame, model: SemiCrf) -> DataFrame:
    """Add the detected spans as `pii`, and the text redacted with tags like `[EMAIL]` as `masked`.

    A span has `kind`, `start` and exclusive `end` in code points, and `by_pattern`. All pattern
    spans are listed, even if they overlap, along with any model spans they don't fully cover.
    Overlapping spans get one tag. Rows are processed independently, and a text without spans,
    including a null or empty one, is copied to `masked` unchanged.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    span_type = "struct<kind: string, start: int, end: int, by_pattern: boolean>"
    schema = f"pii array<{span_type}>, masked string"
    annotated = with_computed_columns(
        docs,
        lambda texts: _scan(broadcast_model.value, texts),
        schema,
        bytes_or_empty(),
    )
    return annotated.withColumn("masked", coalesce("masked", "text"))
