"""Upsert incremental batches into a keyed table without letting stale records overwrite newer ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnull, lit, struct, when

from cupel.functions.values import first_matching_label
from cupel.operators.latest import latest, get_version_columns
from cupel.schemas import INGESTED_AT
from cupel.sources.lake import Layer
from cupel.sources.scratch import temporarily
from cupel.sources.table import STORED, Batch, with_stored_row

# Takes the incoming and stored versions as structs and returns whether to update the stored row.
# Must always be true when the incoming version has a later timestamp.
MergeCondition = Callable[[Column, Column], Column]


def not_older(incoming: Column, stored: Column) -> Column:
    """Prefer the incoming row on timestamp ties, so a correction can reuse the original timestamp."""
    return incoming[INGESTED_AT] >= stored[INGESTED_AT]


def greater(incoming: Column, stored: Column) -> Column:
    """Prefer the greater row on timestamp ties, so the result is independent of batch order."""
    return incoming > stored


def _stored(stored_columns: Sequence[str], name: str) -> Column:
    """Return a column of the stored row, or null if it is not yet in the table schema."""
    return col(STORED)[name] if name in stored_columns else lit(None)


def _should_update(table: Layer, records: DataFrame, guard: MergeCondition) -> Column:
    version_columns = get_version_columns(records, *table.key)
    stored_columns = table.schema.names
    new = struct(*version_columns)
    old = struct(
        *[_stored(stored_columns, name).alias(name) for name in version_columns]
    )
    return guard(new, old) & (new != old)


@contextmanager
def changes(
    table: Layer, records: DataFrame, guard: MergeCondition
) -> Iterator[DataFrame]:
    """Yield each key's latest record and `_stored` row, for inserts and for updates passing `guard`."""
    should_upsert = isnull(STORED) | _should_update(table, records, guard)
    with (
        temporarily(latest(records, *table.key), "incoming") as incoming,
        temporarily(
            table.with_stored(incoming).filter(should_upsert), "changes"
        ) as changes_df,
    ):
        yield changes_df


def merge(
    table: Layer, records: DataFrame, guard: MergeCondition, batch: Batch | None = None
) -> Layer:
    """Upsert the `changes`. Only key columns are read from partitions with no matching keys."""
    if not table.exists or table.has(batch):
        return table.upsert(latest(records, *table.key), batch, grouped=True)
    with changes(table, records, guard) as changes_df:
        return table.upsert(changes_df, batch, grouped=True)


def preview_merge(stored: DataFrame, records: DataFrame, key: str) -> DataFrame:
    """Dry-run a `not_older` merge, returning each key's latest row, `_stored` row and `action`.

    The action is insert, stale, update or unchanged; an update lists its `changed_columns`.
    """
    changed_columns = _changed_columns(
        stored.columns, get_version_columns(records, key)[1:]
    )
    action = first_matching_label(
        {
            "insert": col(STORED).isNull(),
            "stale": col(INGESTED_AT) < col(STORED)[INGESTED_AT],
            "update": changed_columns != "",
        },
        otherwise="unchanged",
    )
    classified_df = with_stored_row(latest(records, key), stored, [key]).withColumn(
        "action", action
    )
    return classified_df.withColumn(
        "changed_columns", when(col("action") == "update", changed_columns)
    )


def _changed_columns(stored_columns: Sequence[str], columns: Sequence[str]) -> Column:
    changed_names = [
        when(~col(name).eqNullSafe(_stored(stored_columns, name)), name)
        for name in columns
    ]
    return concat_ws(",", *changed_names)
