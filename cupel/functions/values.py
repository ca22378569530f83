"""Column expression helpers for numbers, bytes and labels."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    make_valid_utf8,
    try_divide,
    when,
    xxhash64,
)

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_BITS = 14


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(column: Column | str) -> Column:
    """Return false for NaN and +/-infinity, and null for null. Spark sorts NaN above infinity."""
    return F.abs(_to_column(column).cast("double")) < float("inf")


def finite(column: Column | str) -> Column:
    """Replace non-finite values with null so that one bad value cannot corrupt an aggregate."""
    return when(is_finite(column), _to_column(column))


def sum_or_zero(column: Column | str) -> Column:
    return coalesce(F.sum(column), lit(0))


def percent(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, or 0 if `total` is zero or either is null."""
    return coalesce(try_divide(part * 100.0, total), lit(0.0))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, avoiding the precision loss of dividing doubles."""
    return call_function("div", dividend, lit(divisor))


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(data.cast("string"))


def holds(condition: Column) -> Column:
    """Coalesce a null condition to false so that it can be safely negated."""
    return coalesce(condition, lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, falling back to `otherwise`."""
    labels = [when(condition, label) for label, condition in conditions.items()]
    return coalesce(*labels, lit(otherwise).cast("string"))


def distinct_sketch(column: str, *extra_columns: str) -> Column:
    """Aggregate the rows where `column` is not null into a mergeable HyperLogLog sketch.

    Values are hashed first to support any type, and empty strings, which the sketch would skip.
    """
    hashed = when(col(column).isNotNull(), xxhash64(column, *extra_columns))
    return hll_sketch_agg(hashed, SKETCH_BITS)


def distinct_estimate(column: str, *extra_columns: str) -> Column:
    return hll_sketch_estimate(distinct_sketch(column, *extra_columns))


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression in a select so that it is evaluated only once per row.

    Predicate pushdown inlines a projected expression into every filter pushed below the projection,
    but Catalyst never pushes a filter through the generator that produces its input.
    """
    return explode(array(expression))
