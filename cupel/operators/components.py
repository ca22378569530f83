"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is roughly logarithmic in the length of the longest path, and the edge count never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    when,
)

from cupel.operators.skew import salted_left_join, sketch_hot_keys
from cupel.sources.scratch import materialize, release


def _get_min_parent(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("child").alias(join_key)).agg(
        F.min("parent").alias("least")
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy("child", "parent").agg(F.max("moved").alias("moved"))


def _large_star(edges: DataFrame, hot_keys: list[int]) -> DataFrame:
    """Reattach each node's children to its minimum parent."""
    joined = salted_left_join(
        edges, _get_min_parent(edges, "parent"), "parent", hot_keys, spread_by="child"
    )
    changed = col("least").isNotNull().alias("moved")
    return _deduplicate_edges(
        joined.select("child", coalesce("least", "parent").alias("parent"), changed)
    )


def _small_star(edges: DataFrame, hot_keys: list[int]) -> DataFrame:
    """Keep only each node's minimum parent, and attach the node's other parents to that parent."""
    joined = salted_left_join(
        edges, _get_min_parent(edges, "child"), "child", hot_keys, spread_by="parent"
    )
    is_other_parent = col("parent") != col("least")
    return _deduplicate_edges(
        joined.select(
            when(is_other_parent, col("parent")).otherwise(col("child")).alias("child"),
            col("least").alias("parent"),
            (col("moved") | is_other_parent).alias("moved"),
        )
    )


def find_component_roots(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each linked non-root `node` with its `root`, the minimum node of its connected component."""
    edges = links.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("child"),
        least(src_col, dst_col).alias("parent"),
        lit(True).alias("moved"),
    )
    edges = materialize(edges, "components")
    while True:
        endpoints = edges.select(
            "moved", explode(array("child", "parent")).alias("node")
        )
        hot_keys, changed = sketch_hot_keys(endpoints, ["node"], F.max("moved"))
        if not changed:
            return edges.select(col("child").alias("node"), col("parent").alias("root"))
        previous = edges
        edges = materialize(
            _small_star(_large_star(edges, hot_keys), hot_keys), "components"
        )
        release(previous)
