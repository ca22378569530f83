"""Parallel earliest-deadline-first scheduling, without a slot-by-slot pass (Dekel and Sahni, 1984).

The timeline is recursively halved into spans. A bottom-up pass computes the `fits` bitmask: bit `n`
is set if the block fits in the span of `2**n` slots containing its release, assuming no backlog of
earlier blocks. A top-down pass then fills each span's first half with the most urgent blocks that
are backlogged or fit in it, and assigns the rest to the second half.

A block that is due within its span never leaves it. Levels are therefore processed in batches, and
only the remaining blocks, at most one per stream and span, carry over to longer spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftleft, shiftright, when

from cupel.sources.scratch import materialize

# Number of levels processed per shuffle. These control task size and never affect the schedule.
_FIRST_LEVELS = 12
_FURTHER_LEVELS = 6


def schedule_earliest_deadline_first(blocks: DataFrame, num_slots: int) -> DataFrame:
    """Return the blocks scheduled in the first `num_slots` slots, each with its assigned `slot`.

    `blocks` must have `stream`, `block`, `release` and `deadline` columns, and a schedule meeting
    every deadline must exist. Deadline ties are broken by lowest stream.
    """
    columns = blocks.columns
    blocks = blocks.withColumns(
        {"count": lit(1).cast("long"), "fits": lit(0).cast("long")}
    )
    scheduled = _assign_slots(blocks, 0, num_slots.bit_length())
    return scheduled.filter(col("slot") < num_slots).select(*columns, "slot")


def _assign_slots(blocks: DataFrame, low: int, top: int) -> DataFrame:
    """Add `slot`, the start of the span of `2**low` slots in which each block is scheduled."""
    high = min(low + (_FURTHER_LEVELS if low else _FIRST_LEVELS), top)
    release = col("release")
    slot = col("slot")
    fits = col("fits")

    def is_bit_set(value: Column, level: int) -> Column:
        return value.bitwiseAND(1 << level) != 0

    blocks = blocks.withColumn("span", shiftright(release, high)).repartition("span")
    for level in range(low + 1 if low else 0, high + 1):
        subspan = shiftright(release, level)
        if level:
            # Candidates for the second half are the blocks that fit it and the first half's overflow.
            fits_half = is_bit_set(fits, level - 1)
            is_candidate = fits_half == is_bit_set(release, level - 1)
            fits_level = (fits_half & ~is_candidate) | _is_within_capacity(
                is_candidate, subspan, 1 << (level - 1)
            )
        else:
            fits_level = _is_within_capacity(lit(True), subspan, 1)
        blocks = blocks.withColumn(
            "fits", fits + shiftleft(fits_level.cast("long"), level)
        )

    blocks = blocks.withColumn("slot", shiftleft("span", high))
    if high < top:
        blocks = materialize(blocks, "spans")
        is_due_in_span = col("deadline") <= slot + (1 << high)
        # Reserve capacity for the blocks due in each span with one top-priority, null-stream row.
        reserved = blocks.filter(is_due_in_span).groupBy(slot.alias("release"))
        reserved = reserved.agg(F.sum("count").alias("count"))
        reserved = reserved.withColumns({"deadline": lit(0), "fits": lit(1 << high)})
        carryover = blocks.filter(~is_due_in_span).unionByName(
            reserved, allowMissingColumns=True
        )
        reassigned = _assign_slots(carryover, high, top).filter("stream IS NOT NULL")
        blocks = blocks.filter(is_due_in_span).unionByName(reassigned)

    blocks = blocks.withColumn("span", shiftright(slot, high)).repartition("span")
    for level in reversed(range(low, high)):
        midpoint = slot + (1 << level)
        is_candidate = (release < slot) | (
            (release < midpoint) & is_bit_set(fits, level)
        )
        half_start = when(
            _is_within_capacity(is_candidate, slot, 1 << level), slot
        ).otherwise(midpoint)
        blocks = blocks.withColumn("slot", half_start)
    return blocks


def _is_within_capacity(is_candidate: Column, subspan: Column, capacity: int) -> Column:
    """Check whether a block is among the `capacity` most urgent candidates in its `subspan`."""
    deadline_window = Window.partitionBy("span", subspan).orderBy("deadline", "stream")
    running_window = deadline_window.rowsBetween(Window.unboundedPreceding, 0)
    return is_candidate & (
        F.sum(when(is_candidate, col("count"))).over(running_window) <= capacity
    )
