"""Suggest an initial data quality suite from constraints that nearly all rows already satisfy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import reduce
from math import ceil, floor

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StringType, StructField

from cupel.functions.values import distinct_estimate, finite
from cupel.operators.skew import frequent_items, compute_sketches
from cupel.quality.checks import (
    ERROR,
    WARN,
    Check,
    InRange,
    Matches,
    NotNull,
    OneOf,
    Unique,
    qualified_check_name,
)
from cupel.quality.suites import EMAIL, NOT_EMPTY, STOCK_CODE, UUID_V4
from cupel.schemas import INGESTED_AT
from cupel.sources.datasets import load

# The data is dirty, so a rule is suggested if at least this fraction of rows satisfies it.
MIN_SUPPORT = 0.95
# Limits for allowed-value sets. Values rarer than the minimum share are treated as invalid.
MAX_ALLOWED_VALUES = 10
MIN_ALLOWED_VALUE_SHARE = 0.02
# Ranges trim this fraction of values from each tail, then widen by a fraction of the trimmed range.
TAIL_SHARE = 0.02
RANGE_MARGIN = 0.1
# Ordered from most to least specific.
KNOWN_FORMATS = (UUID_V4, STOCK_CODE, EMAIL, NOT_EMPTY)

_SUGGESTION_SCHEMA = "check_name string, rule string, columns string, definition string, violations bigint"


def _summarize_column(column: StructField) -> Column:
    name = column.name
    aggregates = {"present": count(name), "distinct": distinct_estimate(name)}
    if isinstance(column.dataType, StringType):
        mismatch_counts = [
            count_if(Matches(name, pattern).is_broken()) for pattern in KNOWN_FORMATS
        ]
        aggregates["misfits"] = array(*mismatch_counts)
        aggregates["common"] = frequent_items(col(name), MIN_ALLOWED_VALUE_SHARE)
    elif isinstance(column.dataType, NumericType):
        aggregates["bulk"] = percentile_approx(
            finite(name), [TAIL_SHARE, 1 - TAIL_SHARE], 1_000
        )
    return struct(
        *[agg_expr.alias(label) for label, agg_expr in aggregates.items()]
    ).alias(name)


def _suggest_text_check(name: str, stats: Row) -> Check | None:
    value_counts = dict(stats.common)
    is_categorical = (
        len(value_counts) <= MAX_ALLOWED_VALUES and stats.present >= 2 * stats.distinct
    )
    if is_categorical and sum(value_counts.values()) >= MIN_SUPPORT * stats.present:
        return OneOf(name, sorted(value_counts))
    for pattern, mismatch_count in zip(KNOWN_FORMATS, stats.misfits):
        if mismatch_count <= (1 - MIN_SUPPORT) * stats.present:
            return Matches(name, pattern)
    return None


def _suggest_range_check(name: str, stats: Row) -> Check | None:
    if not stats.bulk:
        return None
    low, high = stats.bulk
    margin = RANGE_MARGIN * high - RANGE_MARGIN * low
    lower = low - margin if low < 0 else max(low - margin, 0)
    upper = high + margin
    # Bounds beyond 64 bits are meaningless. Timestamps keep increasing, so they get no upper bound.
    minimum = floor(lower) if abs(lower) < 2**63 else None
    maximum = ceil(upper) if abs(upper) < 2**63 and not name.endswith("_at") else None
    return (
        None if minimum is None and maximum is None else InRange(name, minimum, maximum)
    )


def suggest_checks(df: DataFrame, version_column: str | None = None) -> list[Check]:
    """Suggest not-null, uniqueness, range, allowed-value and format checks.

    Suggestions are based on sketches computed in a single scan. If the table holds several
    versions of each entity, pass the `version_column` that distinguishes them: an ID that is not
    unique on its own is then tested as a composite key with that column.
    """
    string_columns = [
        column.name for column in df.schema if isinstance(column.dataType, StringType)
    ]
    composite_keys = [
        [name, version_column] for name in string_columns if version_column
    ]
    row_count, composite_counts, *column_stats = compute_sketches(
        df,
        count("*"),
        array(*[distinct_estimate(*key) for key in composite_keys]),
        *map(_summarize_column, df.schema),
    )
    composite_cardinality = dict(zip(string_columns, composite_counts))
    min_rows = MIN_SUPPORT * row_count

    def suggest_column_checks(name: str, stats: Row) -> Iterator[Check | None]:
        if stats.present >= min_rows:
            yield NotNull(name)
        if "bulk" in stats:
            yield _suggest_range_check(name, stats)
        if "common" in stats:
            yield (text_check := _suggest_text_check(name, stats))
            if stats.distinct >= min_rows:
                yield Unique([name])
            elif (
                text_check == Matches(name, UUID_V4)
                and composite_cardinality.get(name, 0) >= min_rows
            ):
                yield Unique([name, version_column])

    populated_columns = [
        (name, stats) for name, stats in zip(df.columns, column_stats) if stats.present
    ]
    return [
        check
        for name, stats in populated_columns
        for check in suggest_column_checks(name, stats)
        if check
    ]


def build_suggestion_report(
    df: DataFrame, table_name: str, checks: list[Check]
) -> DataFrame:
    """Report each check as code to paste into a suite, with its exact violation count and support.

    A check that already fails on the current data is suggested as a warning, so that adopting the
    suite does not immediately halt the pipeline.
    """
    entries = [
        struct(
            lit(qualified_check_name(check, table_name)),
            lit(type(check).__name__),
            lit(",".join(check.needs)),
            when(check.count(df) == 0, repr(check)).otherwise(
                repr(replace(check, severity=WARN))
            ),
            check.count(df),
        )
        for check in checks
    ]
    suggestions = (
        array(*entries).cast(f"array<struct<{_SUGGESTION_SCHEMA}>>").alias("entries")
    )
    metrics = df.agg(suggestions, count("*").alias("row_count"))
    violations = col("violations")
    return metrics.select(
        lit(table_name).alias("table_name"), inline("entries"), "row_count"
    ).withColumns(
        {
            "support": 1 - violations / col("row_count"),
            "severity": when(violations == 0, ERROR).otherwise(WARN),
        }
    )


def dq_rule_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest initial quality suites for customers, inventory and payments, which have none."""
    reports = []
    for name in ("customer_records", "inventory_records", "payment_records"):
        df = load(spark, data_dir, name)
        reports.append(
            build_suggestion_report(df, name, suggest_checks(df, INGESTED_AT))
        )
    return reduce(DataFrame.union, reports)
