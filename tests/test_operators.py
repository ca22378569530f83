"""Tests that compare skew-safe operators with plain Python on random data, with and without hot keys."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, xxhash64

from cupel.operators import skew
from cupel.operators.components import find_component_roots
from cupel.operators.latest import latest, get_latest_with_counts
from cupel.operators.ranks import median, quantile, compute_value_ranks
from cupel.operators.sequences import compute_state_runs, with_history
from cupel.operators.skew import find_hot_keys, salted_left_join, split_hot_keys
from cupel.schemas import ORDERS
from cupel.session import settings
from tests.support import (
    NO_BROADCAST_NO_AQE_CONF,
    INF,
    NAN,
    assert_rows_equal,
    at,
    create_df,
    collect_rows,
)

STEPS_SCHEMA = "key string, time bigint, level bigint"


def generate_steps(layout: str) -> list[tuple]:
    """Generate short and long runs of levels, including duplicate timestamps and null levels."""
    rng = random.Random(layout)
    rows = [(f"k{rng.randrange(400)}", rng.randrange(40) * 50) for _ in range(1_500)]
    if layout == "spread":
        rows += [
            (key, rng.randrange(2_000)) for key in ("hot", None) for _ in range(800)
        ]
    if layout == "burst":
        rows += [("hot", 10_000 + i) for i in range(900)] + [
            ("hot", i * 90) for i in range(25)
        ]
    run_durations = {True: 1, False: 300}
    return [
        (
            key,
            time,
            random.Random(time // run_durations[time % 1_000 < 400]).choice(
                [0, 1, None]
            ),
        )
        for key, time in rows
    ]


def group_and_sort_steps(steps: list[tuple]) -> dict[str | None, list[tuple]]:
    levels_by_key = defaultdict(dict)
    for key, time, level in steps:
        levels_by_key[key][time] = level
    return {key: sorted(levels.items()) for key, levels in levels_by_key.items()}


@pytest.fixture(params=["even", "spread", "burst"])
def steps(request):
    return generate_steps(request.param)


def test_state_runs_group_consecutive_equal_values(spark, steps):
    expected = []
    for key, rows in group_and_sort_steps(steps).items():
        runs = [list(run) for _, run in groupby(rows, lambda row: row[1])]
        for run_number, (run, next_run) in enumerate(
            pairwise([*runs, [None]]), start=1
        ):
            expected.append((key, run_number, len(run), run[0], run[-1], next_run[0]))
    df = create_df(spark, steps, STEPS_SCHEMA)
    aggregations = {"level": F.max("level")}
    actual = collect_rows(
        compute_state_runs(df, ["key"], ["time"], aggregations, col("level"))
    )
    assert_rows_equal(
        [
            (*row[:3], *[boundary and tuple(boundary) for boundary in row[3:]])
            for row in actual
        ],
        expected,
    )


@pytest.mark.parametrize("depth", [1, 7])
def test_with_history_collects_preceding_values(spark, steps, depth):
    expected = [
        (key, time, [prev_time for prev_time, _ in rows[max(i - depth, 0) : i]])
        for key, rows in group_and_sort_steps(steps).items()
        for i, (time, _) in enumerate(rows)
        if time % 3
    ]
    output_filter = col("time") % 3 != 0
    df = create_df(spark, steps, STEPS_SCHEMA)
    aggregations = {"level": F.max("level")}
    actual_df = with_history(
        df, ["key"], ["time"], aggregations, col("time"), depth, output_filter
    )
    assert_rows_equal(actual_df.drop("level"), expected)


@pytest.mark.parametrize("small_groups", [False, True])
def test_exact_medians_and_quantiles(spark, steps, small_groups):
    rows = [
        (key, None if level is None else float(time // 7)) for key, time, level in steps
    ]
    groups = defaultdict(list)
    for key, value in rows:
        groups[key] += [] if value is None else [value]
    expected = [
        (
            (
                key,
                statistics.median(values),
                sorted(values)[-(-len(values) * 95 // 100) - 1],
            )
            if values
            else (key, None, None)
        )
        for key, values in groups.items()
    ]
    df = create_df(spark, rows, "key string, value double")
    ranked_df = compute_value_ranks(df, ["key"], "value", small_groups=small_groups)
    assert_rows_equal(
        ranked_df.groupBy("key").agg(median("value"), quantile("value", 95, 100)),
        expected,
    )


@pytest.mark.parametrize("layout", ["spread", "burst"])
def test_hot_keys_are_split_into_small_blocks(spark, layout):
    steps = generate_steps(layout)
    split = split_hot_keys(create_df(spark, steps, STEPS_SCHEMA), ["key"], "time")
    block_sizes = [
        row["count"] for row in split.hot.groupBy("key", split.block).count().collect()
    ]
    assert max(block_sizes) < len(steps) / 20
    assert sum(block_sizes) + split.ordinary.count() == len(steps)


def test_uniformly_distributed_keys_are_not_split(spark):
    assert (
        split_hot_keys(
            create_df(spark, generate_steps("even"), STEPS_SCHEMA), ["key"], "time"
        ).hot
        is None
    )


def test_salted_join_distributes_hot_and_null_keys_and_preserves_all_rows(spark):
    fact_rows = [(i, ("hot", None, f"k{i % 200}")[i % 3]) for i in range(6_000)]
    lookup = {"hot": -1, **{f"k{i}": i for i in range(100)}}
    fact_df = create_df(spark, fact_rows, "id bigint, key string")
    lookup_df = create_df(spark, lookup.items(), "key string, detail bigint")
    with settings(spark, NO_BROADCAST_NO_AQE_CONF):
        joined_df = salted_left_join(
            fact_df, lookup_df, "key", find_hot_keys(fact_df, "key"), spread_by="id"
        )
        actual = collect_rows(
            joined_df.select("id", "key", "detail", spark_partition_id())
        )
    assert_rows_equal(
        [row[:3] for row in actual],
        [(row_id, key, lookup.get(key)) for row_id, key in fact_rows],
    )
    assert max(Counter(row[3] for row in actual).values()) < len(fact_rows) / 4


def test_connected_components_of_long_chain_large_star_and_random_edges(spark):
    rng = random.Random(5)
    nodes = rng.sample(range(10_000), 1_500)
    edges = [*pairwise(nodes[:300]), *[(nodes[300], leaf) for leaf in nodes[301:900]]]
    edges += [tuple(rng.choices(nodes[900:], k=2)) for _ in range(350)] + [
        (1, 1),
        edges[0],
    ]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_rows_equal(
        find_component_roots(create_df(spark, edges, "a bigint, b bigint"), "a", "b"),
        expected,
    )


ORDER_VERSIONS = [
    ("later", "c", 100.0, "PENDING", 1, at(0)),
    ("later", None, None, "COMPLETED", None, at(5)),
    ("copy", "c", 1.0, "PENDING", 1, at(0)),
    ("copy", "c", 1.0, "PENDING", 1, at(0)),
    ("tie", None, 9.0, "PENDING", 1, at(0)),
    ("tie", "c", INF, "PENDING", 1, at(0)),
    ("tie", "c", NAN, "CANCELLED", 1, at(0)),
    ("Tie", "\uffff", 1.0, "PENDING", 1, at(0)),
    ("Tie", "😀", 1.0, "PENDING", 1, at(0)),
    ("", "c", 1.0, "PENDING", 1, at(0)),
    (None, "c", 1.0, "PENDING", 1, at(9)),
]
EXPECTED_LATEST_VERSIONS = [ORDER_VERSIONS[i] for i in (1, 2, 6, 8, 9)]


@pytest.mark.parametrize("step", [1, -1])
def test_latest_keeps_entire_row_and_breaks_ties_by_greatest_value(spark, step):
    latest_df = latest(
        create_df(spark, ORDER_VERSIONS[::step], ORDERS.schema), "order_id"
    )
    assert_rows_equal(latest_df, EXPECTED_LATEST_VERSIONS)
    assert_rows_equal(latest(latest_df, "order_id"), EXPECTED_LATEST_VERSIONS)


def test_column_projection_does_not_change_latest_row(spark):
    latest_df = latest(
        create_df(spark, ORDER_VERSIONS, ORDERS.schema), "order_id", "status", "amount"
    )
    assert_rows_equal(
        latest_df, [(row[0], row[3], row[2]) for row in EXPECTED_LATEST_VERSIONS]
    )


def test_latest_counts_versions_and_handles_empty_input(spark):
    counts_df = get_latest_with_counts(
        create_df(spark, ORDER_VERSIONS, ORDERS.schema), "order_id"
    )
    assert_rows_equal(
        counts_df.select("order_id", "versions"),
        Counter(row[0] for row in ORDER_VERSIONS).items(),
    )
    assert latest(create_df(spark, [], ORDERS.schema), "order_id").isEmpty()


def test_key_above_row_limit_is_hot_regardless_of_relative_frequency(
    spark, monkeypatch
):
    df = spark.range(20_000).select(greatest("id", lit(59)).alias("key"))
    assert find_hot_keys(df, "key") == []
    monkeypatch.setattr(skew, "MAX_KEY_ROWS", 50)
    assert find_hot_keys(df, "key") == [df.select(xxhash64("key")).first()[0]]
