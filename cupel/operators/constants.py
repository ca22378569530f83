"""Collect table-wide aggregates as literals, so that filters using them can be pushed down to the scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit


def collect_as_literals(df: DataFrame, *aggregates: Column) -> list[Column]:
    """Evaluate the aggregates eagerly. Collect them as strings, as Python cannot represent every timestamp."""
    aggregated = df.agg(
        *[aggregate.alias(f"_{n}") for n, aggregate in enumerate(aggregates)]
    )
    string_values = aggregated.select(
        *[col(name).cast("string") for name in aggregated.columns]
    ).first()
    return [
        lit(value).cast(field.dataType)
        for value, field in zip(string_values, aggregated.schema)
    ]
