from __future__ import annotations

import math
import re
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from cupel.llm import deadlines
from cupel.llm.mixing import mix, compute_tempered_weights
from cupel.session import settings
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    get_executed_plan,
    results,
)

SIZES = {"big": 300, "mid": 60, "rare": 7, "small": 20, "tiny": 1}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (doc_id, f"text {doc_id}", source)
        for doc_id, source in enumerate(Counter(SIZES).elements())
    ]
    return documents(spark, rows, "source string")


def collect_in_order(mixture, *columns: str) -> list[tuple]:
    rows = sorted(results(mixture, "position", *columns), key=lambda row: row[2])
    assert [row[2] for row in rows] == list(range(len(rows)))
    return [row[3:] for row in rows]


def reference_schedule(weights: dict[str, int], num_slots: int) -> list[tuple]:
    shares = {
        source: Fraction(weight, sum(weights.values()))
        for source, weight in weights.items()
    }
    scheduled_counts, schedule = Counter(), []
    for slot in range(num_slots):
        next_blocks = [
            (
                math.ceil((scheduled_counts[name] + 1) / share),
                name,
                scheduled_counts[name] // share,
            )
            for name, share in shares.items()
        ]
        deadline, source, release = min(
            block for block in next_blocks if block[2] <= slot
        )
        schedule.append((source, slot, release, deadline))
        scheduled_counts[source] += 1
        assert slot < deadline
        assert all(
            abs(scheduled_counts[name] - share * (slot + 1)) < 1
            for name, share in shares.items()
        )
    return schedule


@pytest.mark.parametrize(
    "weights, block_size",
    [
        (dict.fromkeys(SIZES, 1) | {"big": 12}, 1),
        ({"big": 7, "mid": 13, "small": 5}, 4),
    ],
)
def test_order_matches_reference_schedule(docs, weights, block_size):
    mixture = mix(docs, weights, total=333, block_size=block_size)
    expected = [
        block for block in reference_schedule(weights, 333) for _ in range(block_size)
    ]
    assert (
        collect_in_order(mixture, "source", "slot", "release", "deadline")
        == expected[:333]
    )
    assert not re.search(
        "Python|Arrow|SinglePartition|NestedLoop", get_executed_plan(mixture)
    )


def test_small_weights_are_preserved(docs):
    weights = {"big": 1997.1, "mid": 1.4, "small": 1.5}
    mixture = mix(docs, weights, total=10_000)
    rows = collect_in_order(
        mixture, "source", "slot", "release", "deadline", "target_weight"
    )
    exact_weights = {source: Fraction(weight) for source, weight in weights.items()}
    assert {row[0]: 2000 * row[-1] for row in rows} == pytest.approx(weights, rel=1e-12)
    assert [row[:-1] for row in rows] == reference_schedule(exact_weights, 10_000)


def test_supports_weighting_by_token_count(docs):
    token_count = when(col("source") == "big", 5).when(col("doc_id") % 2 == 0, 0)
    mixture = mix(docs, {"big": 1, "mid": 1}, size=token_count, total=40, block_size=10)
    source_by_position = {
        position: source
        for *_, position, source in results(mixture, "position", "source")
    }
    big_positions = [0, 5, 20, 25]
    mid_positions = [*range(10, 20), *range(30, 40)]
    assert source_by_position == dict.fromkeys(big_positions, "big") | dict.fromkeys(
        mid_positions, "mid"
    )


def test_source_repeats_only_after_full_epoch(docs):
    rows = collect_in_order(
        mix(docs, {"big": 1, "rare": 1}, total=40), "source", "doc_id", "epoch"
    )
    rare_rows = [row[1:] for row in rows if row[0] == "rare"]
    assert [epoch for _, epoch in rare_rows] == [n // 7 for n in range(20)]
    assert len(set(rare_rows[:7])) == 7 and len(set(rows)) == 40


def test_upsampled_row_is_spread_across_partitions(docs):
    weights = {"big": 1, "rare": 2, "tiny": 5}
    mixture = mix(docs, weights, total=4_000).withColumn("task", spark_partition_id())
    rows = collect_in_order(mixture, "source", "epoch", "task")
    assert [row[0] for row in rows] == [
        block[0] for block in reference_schedule(weights, 4_000)
    ]
    for name in weights:
        epochs = [epoch for source, epoch, _ in rows if source == name]
        assert epochs == [
            sample_index // SIZES[name] for sample_index in range(500 * weights[name])
        ]
    assert (
        max(
            Counter(
                partition_id for source, _, partition_id in rows if source == "tiny"
            ).values()
        )
        < 1_000
    )


def test_small_sources_keep_their_weight_and_are_not_overrepresented(docs):
    weights = compute_tempered_weights(docs, 1)
    assert dict(weights.collect()) == SIZES
    sample_counts = Counter(
        collect_in_order(mix(docs, weights, total=10 * 388), "source")
    )
    assert sample_counts == {(source,): 10 * size for source, size in SIZES.items()}


def test_many_equal_sources_sample_each_document_once(spark):
    docs = documents(
        spark, [(n, "", f"s{n % 1000}") for n in range(2000)], "source string"
    )
    rows = collect_in_order(
        mix(docs, compute_tempered_weights(docs)), "doc_id", "target_weight"
    )
    assert sorted(rows) == [(n, pytest.approx(0.001)) for n in range(2000)]


def test_blocks_deferred_across_spans_match_reference_schedule(spark, monkeypatch):
    monkeypatch.setattr(deadlines, "_FIRST_LEVELS", 3)
    monkeypatch.setattr(deadlines, "_FURTHER_LEVELS", 3)
    weights = {f"s{n}": 1 + 900 // (n + 1) ** 2 + n % 3 for n in range(60)}
    docs = documents(
        spark,
        [(doc_id, "", source) for doc_id, source in enumerate(weights)],
        "source string",
    )
    rows = collect_in_order(
        mix(docs, weights, total=511), "source", "slot", "release", "deadline"
    )
    assert rows == reference_schedule(weights, 511)


def test_order_depends_on_seed_not_partitioning(spark, docs):
    weights = compute_tempered_weights(docs)
    baseline = collect_in_order(mix(docs, weights), "doc_id")
    assert len(baseline) == sum(SIZES.values())
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        assert collect_in_order(mix(docs.repartition(5), weights), "doc_id") == baseline
        assert collect_in_order(mix(docs, weights, seed=1), "doc_id") != baseline


def test_unlisted_sources_share_weight_and_missing_sources_are_ignored(spark):
    sources = ["a"] * 6 + ["b", "b", "c", None, None, None]
    edge_case_rows = [
        (*row, source, 0) for row, source in zip(make_edge_case_documents(), sources)
    ]
    docs = documents(spark, edge_case_rows, "source string, slot int")
    rows = collect_in_order(
        mix(docs, {"a": 1, "absent": 5, "c": 0, None: 1}), "source", "target_weight"
    )
    assert Counter(rows) == {("a", 0.5): 6, ("b", 0.5): 2, (None, 0.5): 3}
    assert dict(compute_tempered_weights(docs, 1).collect()) == {
        "a": 6,
        "b": 2,
        "c": 1,
        None: 3,
    }


def test_empty_input_returns_no_rows(docs):
    empty_docs = docs.limit(0)
    assert (
        results(mix(empty_docs, compute_tempered_weights(empty_docs)))
        == results(mix(empty_docs, {"a": 1}))
        == []
    )


def test_rejects_non_finite_weights(docs):
    with pytest.raises(ValueError, match="finite"):
        mix(docs, {"big": math.nan})
