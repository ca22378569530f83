from __future__ import annotations

from functools import cache
from itertools import combinations
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from cupel.llm.bit_slices import find_near_pairs
from cupel.llm.reports import near_duplicate_report
from cupel.llm.simhash import drop_near_duplicates, group_near_duplicates
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    rank,
    results,
)
from tests.support import assert_rows_equal, collect_rows


@cache
def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_clusters(rows: list[tuple], radius: int = 3) -> list[tuple]:
    fingerprints = [fingerprint(text) for _, text in rows]
    cluster_ids = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius:
            cluster_ids = [
                cluster_ids[i] if c == cluster_ids[j] else c for c in cluster_ids
            ]
    return [
        (
            *row,
            fingerprints[n],
            min(
                (r[0] for r, c in zip(rows, cluster_ids) if c == cluster_ids[n]),
                key=rank,
            ),
        )
        for n, row in enumerate(rows)
    ]


def make_near_duplicate_chains() -> list[tuple]:
    """Build long chains of near-duplicates by changing one word of the previous text at a time."""
    rng = Random(3)
    words = generate_text(1, 400).split()
    texts = ["Two Words", "two\nwords", "one"]
    for n in range(90):
        words[rng.randrange(len(words))] = f"w{n}"
        texts.append(" ".join(words))
    rng.shuffle(texts)
    return [*enumerate(texts), *make_edge_case_documents()]


@pytest.mark.parametrize("radius, max_bucket", [(3, 2048), (3, 12), (0, 2048)])
def test_clusters_match_brute_force_regardless_of_bucket_size(
    spark, radius, max_bucket
):
    rows = make_near_duplicate_chains()
    actual = group_near_duplicates(
        documents(spark, rows), radius=radius, max_bucket=max_bucket
    )
    actual = results(actual, "fingerprint", "component_id")
    unsigned_rows = [
        (doc_id, text, bits % 2**64, component_id)
        for doc_id, text, bits, component_id in actual
    ]
    assert_rows_equal(unsigned_rows, brute_force_clusters(rows, radius))


def test_drop_near_duplicates_keeps_one_row_per_cluster(spark):
    rows = make_near_duplicate_chains()
    expected = {
        (doc_id, text)
        for doc_id, text, _, component_id in brute_force_clusters(rows)
        if doc_id == component_id
    }
    assert_rows_equal(results(drop_near_duplicates(documents(spark, rows))), expected)


def test_empty_input_returns_no_rows(spark):
    assert results(group_near_duplicates(documents(spark, [], "fingerprint int"))) == []


def test_report_matches_brute_force(spark, data_root):
    data_dir = data_root / "sf0.001"
    rows = collect_rows(
        spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    )
    expected = [
        (doc_id, f"{bits:016x}", component_id)
        for doc_id, _, bits, component_id in brute_force_clusters(rows)
    ]
    assert_rows_equal(near_duplicate_report(spark, str(data_dir)), expected)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 6, 9])
def test_bit_sliced_comparison_matches_brute_force_within_buckets(radius):
    rng = Random(radius)
    base_fingerprint = rng.getrandbits(64)
    fingerprints = [
        base_fingerprint
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(7)))
        for _ in range(400)
    ]
    buckets = np.repeat(np.arange(6), [1, 63, 64, 2, 200, 70])
    batches = find_near_pairs(np.array(fingerprints, np.uint64), buckets, radius)
    actual = sorted(pair for later, earlier in batches for pair in zip(earlier, later))
    assert actual == [
        (a, b)
        for a, b in combinations(range(400), 2)
        if buckets[a] == buckets[b]
        and (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]
