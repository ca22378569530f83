"""Declarative data quality checks. All checks on a table run in a single aggregation.

Each check contributes one count to that aggregation, and defines how it maps to a result row
of `check_name`, `passed`, `metric_value`, `threshold`, `message` and `severity`.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    rint,
    struct,
    when,
)

from cupel.functions.values import any_of, is_finite, percent, integer_divide

# A failed check blocks the pipeline at severity ERROR, and is only reported at WARN.
ERROR = "ERROR"
WARN = "WARN"


@dataclass(frozen=True)
class Check(ABC):
    severity: str = field(default=ERROR, kw_only=True)

    @property
    @abstractmethod
    def name(self) -> str:
        """The check name, without the table prefix."""

    @property
    def needs(self) -> Sequence[str]:
        """The required columns. If any is missing, the check fails without running."""
        return ()

    @property
    def threshold(self) -> float:
        return 0

    @abstractmethod
    def count(self, df: DataFrame) -> Column:
        """Return the aggregate expression used to evaluate the check."""

    def passes(self, count: Column) -> Column:
        return count == 0

    def metric(self, count: Column, row_count: Column) -> Column:
        return count

    @abstractmethod
    def message(
        self, df: DataFrame, count: Column, row_count: Column
    ) -> list[Column | str]:
        """Return the parts to concatenate into a human-readable message."""


@dataclass(frozen=True)
class NotEmpty(Check):
    min_rows: int = 1
    name = "not_empty"

    @property
    def threshold(self):
        return self.min_rows

    def count(self, df):
        return F.count("*")

    def passes(self, count):
        return count >= self.min_rows

    def message(self, df, count, row_count):
        return ["Row count is ", count, f", with a minimum of {self.min_rows}"]


@dataclass(frozen=True)
class HasColumns(Check):
    """Check that the expected columns exist, matching names exactly. Extra columns are allowed."""

    expected: Sequence[str]
    name = "schema_check"

    def _absent(self, df: DataFrame) -> list[str]:
        return sorted(set(self.expected) - set(df.columns))

    def count(self, df):
        return lit(len(self._absent(df)))

    def message(self, df, count, row_count):
        return [f"Absent columns: {', '.join(self._absent(df)) or 'none'}"]


@dataclass(frozen=True)
class Unique(Check):
    """Check key uniqueness, treating nulls as equal. Counts the rows beyond the first per key."""

    key: Sequence[str]

    @property
    def name(self):
        return "no_duplicates_on_" + "_".join(self.key)

    @property
    def needs(self):
        return self.key

    def count(self, df):
        if len(self.key) > 1:
            # Use a struct so that keys containing nulls are counted too.
            return F.count("*") - count_distinct(struct(*self.key))
        # Use the column directly to avoid a shuffle when the table is bucketed by it.
        has_null = F.count(*self.key) < F.count("*")
        return F.count("*") - count_distinct(*self.key) - has_null.cast("int")

    def message(self, df, count, row_count):
        return ["Found ", count, f" duplicate rows on key {list(self.key)}"]


@dataclass(frozen=True)
class RowCheck(Check):
    """Base class for row-level checks on a single column."""

    column: str

    @property
    def needs(self):
        return (self.column,)

    @property
    @abstractmethod
    def expectation(self) -> str:
        """A human-readable description of the valid values."""

    @abstractmethod
    def is_broken(self) -> Column:
        """Return a predicate that is true for rows violating the check; false or null otherwise."""

    def count(self, df):
        return count_if(self.is_broken())

    def message(self, df, count, row_count):
        return [count, f" values of '{self.column}' are not {self.expectation}"]


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Check for nulls, which other row checks ignore. The metric is the null percentage."""

    expectation = "present"

    @property
    def name(self):
        return f"{self.column}_no_nulls"

    def is_broken(self):
        return col(self.column).isNull()

    def metric(self, count, row_count):
        return percent(count, row_count)

    def message(self, df, count, row_count):
        # Round half up with integer arithmetic, since floating-point error can round a tie down.
        basis_points = integer_divide(
            count * 20_000 + row_count, greatest(row_count * 2, lit(1))
        )
        null_pct = (basis_points / 100).cast("decimal(5,2)")
        return [f"Column '{self.column}' has ", count, " nulls (", null_pct, "%)"]


@dataclass(frozen=True)
class InRange(RowCheck):
    """Check that values are within the bounds, strictly if `exclusive`. NaN exceeds every bound."""

    minimum: float | None = None
    maximum: float | None = None
    exclusive: bool = False

    @property
    def name(self):
        return f"{self.column}_in_range"

    @property
    def expectation(self):
        labels = ("above", "below") if self.exclusive else ("at least", "at most")
        bounds = zip(labels, (self.minimum, self.maximum))
        return (
            " and ".join(
                f"{label} {bound}" for label, bound in bounds if bound is not None
            )
            or "numbers"
        )

    def is_broken(self):
        value = col(self.column)
        low = lit(self.minimum)
        high = lit(self.maximum)
        if self.exclusive:
            return (value <= low) | (value >= high)
        return (value < low) | (value > high)


@dataclass(frozen=True)
class OneOf(RowCheck):
    allowed: Sequence[object]

    @property
    def name(self):
        return f"{self.column}_allowed_values"

    @property
    def expectation(self):
        return f"one of {list(self.allowed)}"

    def is_broken(self):
        return col(self.column).isNotNull() & ~col(self.column).isin(*self.allowed)


@dataclass(frozen=True)
class Matches(RowCheck):
    """Check that values fully match a Java regex, in which `.` also matches line breaks."""

    pattern: str

    @property
    def name(self):
        return f"{self.column}_format"

    @property
    def expectation(self):
        return f"of the form {self.pattern}"

    def is_broken(self):
        return ~col(self.column).rlike(rf"\A(?s:{self.pattern})\z")


@dataclass(frozen=True)
class HasDecimals(RowCheck):
    """Check that values are finite and have at most `places` decimal places, within `tolerance`."""

    places: int
    tolerance: float = 1e-6

    @property
    def name(self):
        return f"{self.column}_format"

    @property
    def expectation(self):
        return f"finite with at most {self.places} decimals"

    def is_broken(self):
        fraction = col(self.column) % 1
        scale_factor = 10**self.places
        rounding_error = F.abs(fraction - rint(fraction * scale_factor) / scale_factor)
        return ~is_finite(self.column) | (rounding_error > self.tolerance)


def qualified_check_name(check: Check, table_name: str = "") -> str:
    return f"{table_name}_{check.name}" if table_name else check.name


def build_result_struct(
    name: Column | str,
    passed: Column | bool,
    metric: Column | float,
    threshold: float,
    message: Sequence[Column | str],
    severity: Column | str = ERROR,
) -> Column:
    """Build a struct column holding one check result."""
    return struct(
        lit(name).alias("check_name"),
        lit(passed).alias("passed"),
        lit(metric).cast("double").alias("metric_value"),
        lit(float(threshold)).alias("threshold"),
        concat(*map(lit, message)).alias("message"),
        lit(severity).alias("severity"),
    )


def run_checks(
    df: DataFrame,
    checks: Sequence[Check],
    table_name: str = "",
    by: Sequence[Column | str] = (),
) -> DataFrame:
    """Return one row per check and optional `by` group, with `row_count` before the result columns.

    A check whose column is missing fails with a metric of 0, and the others still run.
    """
    row_count = col("row_count")
    count_exprs, results = {}, []
    for check in checks:
        if missing_columns := [name for name in check.needs if name not in df.columns]:
            passed, metric = False, 0
            message = [
                f"Column '{missing_columns[0]}' does not exist in '{table_name}'"
            ]
        else:
            alias = f"_count_{len(count_exprs)}"
            count_exprs[alias], count = check.count(df).alias(alias), col(alias)
            passed = check.passes(count)
            metric = check.metric(count, row_count)
            message = check.message(df, count, row_count)
        name = qualified_check_name(check, table_name)
        results.append(
            build_result_struct(
                name, passed, metric, check.threshold, message, check.severity
            )
        )
    aggregated_df = df.groupBy(*by).agg(
        F.count("*").alias("row_count"), *count_exprs.values()
    )
    return aggregated_df.select("*", inline(array(*results))).drop(*count_exprs)


def check_tables(tables: Mapping[str, tuple[DataFrame, Sequence[Check]]]) -> DataFrame:
    """Run each named table's checks and union the results."""
    results = [run_checks(df, checks, name) for name, (df, checks) in tables.items()]
    return reduce(DataFrame.union, results).drop("row_count")


def get_row_checks(checks: Sequence[Check]) -> list[RowCheck]:
    return [check for check in checks if isinstance(check, RowCheck)]


def violates_any_check(checks: Sequence[Check]) -> Column:
    """Return a predicate for rows violating any row check. Supports Parquet predicate pushdown."""
    return any_of(check.is_broken() for check in get_row_checks(checks))


def broken_checks(checks: Sequence[Check], table_name: str = "") -> Column:
    """Return an array column with the names of the row checks that each row violates."""
    names = [
        when(check.is_broken(), qualified_check_name(check, table_name))
        for check in get_row_checks(checks)
    ]
    return array_compact(array(*names))
