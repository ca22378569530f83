"""Maintain Gold totals incrementally from Silver changes, avoiding a full recompute.

A changed order is subtracted from its old group and added to its new one. With doubles, rounding
errors would accumulate permanently, and one extreme amount, later corrected, would corrupt a
total. Each Gold row therefore also stores its revenue as `parts`: exact integer sums, one per range
of binary exponents. They support exact retraction, and `total_revenue` is derived from them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    floor,
    greatest,
    inline,
    isnotnull,
    lit,
    log2,
    some,
    sort_array,
    struct,
    when,
)

from cupel.functions.values import finite
from cupel.operators.merge import changes, greater, merge
from cupel.plans.gold import order_day
from cupel.sources.lake import Layer
from cupel.sources.table import DELETED, STORED, Batch, Table

_UPSTREAM_WRITER = "silver"

# A double has 53 significant bits and none below 2^-1074. With eight exponents per part, it is an
# integer multiple of the part's unit, and that multiple fits in 64 bits.
_SIGNIFICANT_BITS = 53
_MIN_SCALE = -1074
_EXPONENTS_PER_PART = 8


def _compute_partial_sums(
    orders: DataFrame, group_keys: Sequence[str], sign: Column
) -> DataFrame:
    """Return the signed order count and amount sum, in `units` of 2^scale, per group and `scale`."""
    amount = finite("amount")
    lsb_exponent = coalesce(log2(F.abs(amount)), lit(0)) - _SIGNIFICANT_BITS
    scale = floor(lsb_exponent / _EXPONENTS_PER_PART) * _EXPONENTS_PER_PART
    scale = when(amount.isNotNull(), greatest(scale, lit(_MIN_SCALE)))
    units = (amount / F.pow(2, "scale")).cast("bigint") * sign
    return (
        orders.withColumns({"day": order_day(), "scale": scale})
        .groupBy(*group_keys, "scale")
        .agg(
            F.sum(units.cast("decimal(38,0)")).alias("units"),
            F.sum(sign).alias("orders"),
        )
    )


def _totals(
    partial_sums: DataFrame, group_keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    def add_part(acc: Column, part: Column) -> Column:
        revenue = part["units"].cast("double") * F.pow(2, part["scale"])
        return coalesce(acc + revenue, revenue)

    # At most 264 parts per group. The part for non-finite amounts has a null scale and sorts first.
    part = when(col("orders") != 0, struct("scale", "units", "orders"))
    sorted_parts = sort_array(collect_list(part))
    return partial_sums.groupBy(*group_keys).agg(
        aggregate(sorted_parts, lit(None).cast("double"), add_part).alias(
            "total_revenue"
        ),
        F.sum("orders").alias("order_count"),
        sorted_parts.alias("parts"),
        *extra_aggs,
    )


def rebuild_totals(silver: Layer, gold: Table) -> Table:
    """Recompute totals from all of Silver. Gold may be keyed by any order columns and by `day`."""
    totals = _totals(_compute_partial_sums(silver.read(), gold.key, lit(1)), gold.key)
    return gold.replace(totals, Batch(_UPSTREAM_WRITER, silver.version))


def _compute_updated_totals(gold: Table, changed_orders: DataFrame) -> DataFrame:
    """Return updated totals for the groups affected by `changed_orders`."""
    addition = struct(*changed_orders.drop(STORED).columns, lit(1).alias("sign"))
    old_columns = [
        col(STORED)[name].alias(name) for name in changed_orders.drop(STORED).columns
    ]
    retraction = when(isnotnull(STORED), struct(*old_columns, lit(-1).alias("sign")))
    deltas = changed_orders.select(inline(array(addition, retraction)))
    delta_sums = _compute_partial_sums(
        deltas.filter(isnotnull("sign")), gold.key, col("sign")
    )
    existing_sums = gold.read().select(
        *gold.key, inline("parts"), lit(False).alias("touched")
    )
    partial_sums = (
        existing_sums.unionByName(delta_sums.withColumn("touched", lit(True)))
        .groupBy(*gold.key, "scale")
        .agg(
            F.sum("units").alias("units"),
            F.sum("orders").alias("orders"),
            some("touched").alias("touched"),
        )
    )
    totals = _totals(partial_sums, gold.key, some("touched").alias("touched"))
    updated_totals = totals.filter("touched").drop("touched")
    return updated_totals.withColumn(DELETED, col("order_count") == 0)


def apply_increment(
    silver: Layer, gold: Table, records: DataFrame, batch: Batch | None = None
) -> None:
    """Merge order records into Silver and incrementally update Gold from the old and new rows.

    Redelivery is a no-op. Gold records the Silver version it reflects, and is rebuilt if that
    differs from the version being merged into, for example after a crash or another job's write.
    """
    if gold.last_batch(_UPSTREAM_WRITER) != silver.version:
        rebuild_totals(merge(silver, records, greater, batch), gold)
    elif not silver.has(batch):
        with changes(silver, records, greater) as changed_orders:
            silver.upsert(changed_orders, batch, grouped=True)
            gold.upsert(
                _compute_updated_totals(gold, changed_orders),
                Batch(_UPSTREAM_WRITER, silver.version),
                grouped=True,
            )


def read_totals(gold: Table) -> DataFrame:
    return gold.read().drop("parts")


def get_current_totals(silver: Layer, gold: Table) -> DataFrame:
    """Return totals for the current Silver version, scanning Silver only if `gold` is stale."""
    is_up_to_date = gold.last_batch(_UPSTREAM_WRITER) == silver.version
    return read_totals(gold if is_up_to_date else rebuild_totals(silver, gold))
