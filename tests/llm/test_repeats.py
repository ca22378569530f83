"""Test byte and passage deduplication and suffix sorting against brute-force implementations."""

from __future__ import annotations

from hashlib import sha256
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cupel.llm import induced_sorting
from cupel.llm.arrays import RaggedArray, lengths_to_offsets
from cupel.llm.induced_sorting import sort_suffixes
from cupel.llm.reports import repeated_bytes_report, repeated_passage_report
from cupel.llm.spill_queue import SpillQueue
from cupel.llm.substring_dedup import remove_repeated_passages
from cupel.llm.suffix_dedup import remove_repeated_bytes
from cupel.llm.winnowing import winnow
from tests.llm.support import (
    assert_report_matches_sql,
    documents,
    make_edge_case_documents,
    generate_text,
    rank,
    results,
    find_true_runs,
)
from tests.support import assert_rows_equal, collect_rows


def make_overlapping_documents() -> list[tuple]:
    """Build rows with near-duplicates, overlapping excerpts, boilerplate and repetitive text."""
    rng = Random(7)
    base_words = generate_text(1, 150).split()
    boilerplate = generate_text(2, 11)
    texts = [" ".join(base_words)] * 3 + [
        "ab " * 400,
        "ba " * 90,
        "a" * 99,
        "a" * 100,
        "a" * 101,
    ]
    for n in range(25):
        words = list(base_words[rng.randrange(40) : rng.randrange(90, 151)])
        for _ in range(3):
            words[rng.randrange(len(words))] = rng.choice(["é", "zz"])
        texts.append(rng.choice([" ", " ", "\n", " \t"]).join(words))
        texts.append(
            f"{generate_text(n % 5, 6)} {boilerplate} {generate_text(n % 7, 8)} {generate_text(100 + n, 9)}"
        )
        texts.append(" ".join(rng.choices(["no", "yes"], [6, 1], k=120)))
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_documents()]


def brute_force_byte_repeats(rows: list[tuple], length: int) -> list[tuple]:
    seen, expected = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: rank(row[0])):
        data = (text or "").encode()
        removal_mask = [False] * len(data)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removal_mask[start : start + length] = [True] * length
            seen.add(data[start : start + length])
        expected[doc_id, text] = find_true_runs(removal_mask), bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )
    return [(*row, *expected[row]) for row in rows]


def brute_force_word_repeats(rows: list[tuple], length: int) -> list[tuple]:
    def extract_ngrams(text: str | None) -> list[tuple]:
        words = (text or "").encode().split()
        return [
            tuple(words[start : start + length])
            for start in range(len(words) - length + 1)
        ]

    first_seen_rank, expected = {}, []
    for doc_id, text in sorted(rows, key=lambda row: rank(row[0])):
        words = (text or "").encode().split()
        removal_mask = [False] * len(words)
        for start, ngram in enumerate(extract_ngrams(text)):
            if first_seen_rank.setdefault(ngram, rank(doc_id)) < rank(doc_id):
                removal_mask[start : start + length] = [True] * length
        deduped_text = b" ".join(
            word for word, removed in zip(words, removal_mask) if not removed
        )
        expected.append(
            (
                doc_id,
                text,
                len(words),
                find_true_runs(removal_mask),
                deduped_text.decode(),
            )
        )
    return expected


@pytest.mark.parametrize(
    "length, limits",
    [
        (100, {}),
        (100, {"max_pieces": 2, "queue_capacity": 500}),
        (12, {"max_pieces": 40}),
    ],
)
def test_byte_dedup_matches_brute_force(spark, length, limits):
    rows = make_overlapping_documents()
    deduped_df = remove_repeated_bytes(documents(spark, rows), length, **limits)
    assert_rows_equal(
        results(deduped_df, "removed", "kept"), brute_force_byte_repeats(rows, length)
    )


@pytest.mark.parametrize(
    "length, max_pieces", [(13, 4096), (13, 2), (4, 30), (1, 4096)]
)
def test_passage_dedup_matches_brute_force(spark, length, max_pieces):
    rows = make_overlapping_documents()
    deduped_df = remove_repeated_passages(
        documents(spark, rows), length, single_spaces=True, max_pieces=max_pieces
    )
    assert_rows_equal(
        results(deduped_df, "n_words", "removed", "kept"),
        brute_force_word_repeats(rows, length),
    )


def test_passage_dedup_preserves_surrounding_whitespace(spark):
    docs = documents(spark, [(1, "a b c"), (2, "x\n\na  b\tc\ny z")])
    actual = results(remove_repeated_passages(docs, 3), "kept")
    assert_rows_equal([row[::2] for row in actual], [(1, "a b c"), (2, "x\n\n\ny z")])


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_passages])
def test_empty_input_returns_no_rows(spark, remove):
    assert results(remove(documents(spark, [], "kept int")), "removed", "kept") == []


def test_byte_report_matches_brute_force(spark, data_root):
    data_dir = data_root / "sf0.001"
    rows = collect_rows(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    )
    expected = [
        (
            doc_id,
            size := len(text.encode()),
            size - len(deduped),
            len(spans),
            sha256(deduped).hexdigest(),
        )
        for doc_id, text, spans, deduped in brute_force_byte_repeats(rows, 100)
    ]
    assert_rows_equal(repeated_bytes_report(spark, str(data_dir)), expected)


def test_passage_report_matches_sql(spark, data_root):
    assert_report_matches_sql(spark, repeated_passage_report, data_root / "sf0.01")


def assert_suffixes_sorted(data: bytes, max_lcp: int, queue_factory) -> None:
    batches = list(sort_suffixes(np.frombuffer(data, np.uint8), max_lcp, queue_factory))
    starts, lcp_lengths = (np.concatenate(column).tolist() for column in zip(*batches))
    assert starts == sorted(
        range(len(data) + 1), key=lambda start: data[start:], reverse=True
    )
    prefixes = [
        commonprefix([data[a : a + max_lcp], data[b:]])
        for a, b in zip(starts, starts[1:])
    ]
    assert lcp_lengths == [0, *map(len, prefixes)]


@settings(deadline=None, max_examples=120)
@given(
    data=st.binary(max_size=60) | st.text("abc", max_size=120).map(str.encode),
    copies=st.integers(1, 4),
    cap=st.sampled_from([1, 5, 100]),
    capacity=st.sampled_from([16, 10_000]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(
    tmp_path_factory, data, copies, cap, capacity
):
    spill_dir = str(tmp_path_factory.getbasetemp() / "queues")
    assert_suffixes_sorted(data * copies, cap, lambda: SpillQueue(spill_dir, capacity))


def test_induced_sort_truncates_pages_exceeding_look_ahead(tmp_path, monkeypatch):
    monkeypatch.setattr(induced_sorting, "_LOOK_AHEAD", 3)
    assert_suffixes_sorted(
        b"zzzzzyyyxxcbaaaab" * 9, 20, lambda: SpillQueue(str(tmp_path), 64)
    )


def test_spill_queue_returns_sorted_rows_and_deletes_spill_files(tmp_path):
    keys = np.random.default_rng(1).permutation(5_000)
    popped = []
    with SpillQueue(str(tmp_path), capacity=300) as queue:
        for batch in map(np.sort, np.split(keys, 50)):
            queue.push(np.column_stack([batch, -batch]))
        assert len(list(tmp_path.iterdir())) > 10
        while len(head := queue.peek()):
            assert len(head) <= 600
            popped += head[:70].tolist()
            queue.pop(70)
    assert popped == [[key, -key] for key in range(5_000)]
    assert not any(tmp_path.iterdir())


def test_winnow_assigns_one_consistent_anchor_per_window():
    lengths = np.array([0, 50_000, 9, 10, 30_000])
    texts = RaggedArray(
        np.random.default_rng(2).integers(0, 2, lengths.sum()),
        lengths_to_offsets(lengths),
    )
    anchors, starts = {}, []
    for _, first, stop, anchor_pos, key in zip(*winnow(texts, 10, 4)):
        for start in range(first, stop):
            window = texts.values[start : start + 10].tobytes()
            assert anchors.setdefault(window, (anchor_pos - start, key)) == (
                anchor_pos - start,
                key,
            )
            starts.append(start)
    assert starts == [*range(49_991), 50_009, *range(50_019, 80_010)]
