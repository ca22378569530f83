"""Tests for table storage and conditional merges."""

from __future__ import annotations

import os
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, make_interval, raise_error, when

from cupel.operators.merge import greater, merge, not_older
from cupel.session import LAYER_FORMAT, SILVER_PERIOD, settings
from cupel.sources.datasets import read_table
from cupel.sources.delta import DeltaTable, build_merge_source, build_merge_statement
from cupel.sources.files import ConcurrentWriteError, Folder, Journal
from cupel.sources.lake import init_layer_from, silver_table, summary_table
from cupel.sources.scratch import materialize
from cupel.sources.table import (
    DELETED,
    PARTITION,
    STORED,
    Batch,
    DuplicateKeyError,
    SchemaConflictError,
    Table,
)
from tests.support import (
    assert_rows_equal,
    at,
    crash,
    list_data_files,
    create_df,
    order,
    orders,
    write_parquet,
)

ITEMS_SCHEMA = "key string, amount bigint"
MINUTES_PER_MONTH = 31 * 1_440


def items(spark, *rows):
    return create_df(spark, rows, ITEMS_SCHEMA)


def make_tombstones(spark, *keys):
    return items(spark, *[(key, None) for key in keys]).withColumn(DELETED, lit(True))


def with_ingested_at(df):
    """Set `ingested_at` to `amount` years after 2000, so a new amount changes the row's partition."""
    years = make_interval(col("amount").try_cast("int"))
    return df.withColumn("ingested_at", lit("2000-01-01").cast("timestamp_ntz") + years)


def read_without_ingested_at(table):
    return table.read().drop("ingested_at")


@pytest.fixture(params=[None, "year"], ids=["whole", "partitioned"])
def table(request, spark, tmp_path):
    new_table = Table(
        spark, str(tmp_path / "it's a table"), key=["key"], period=request.param
    )
    return new_table.upsert(
        with_ingested_at(items(spark, ("a", 1), ("b", 2), ("kept", 0)))
    )


def test_upsert_updates_inserts_and_deletes_in_plain_parquet(spark, table):
    table.upsert(with_ingested_at(items(spark, ("b", None), ("c", 3))))
    table.upsert(with_ingested_at(make_tombstones(spark, "a", "c")))
    table.upsert(with_ingested_at(items(spark, ("c", 4)))).upsert(
        with_ingested_at(items(spark))
    )
    expected = [("b", None), ("c", 4), ("kept", 0)]
    assert_rows_equal(read_without_ingested_at(table), expected)
    assert_rows_equal(spark.read.parquet(table.path).select("key", "amount"), expected)

    joined_df = table.with_stored(
        create_df(spark, zip(["a", "b", "c", "kept", "new"]), "key string")
    )
    assert_rows_equal(
        joined_df.select(f"{STORED}.key", f"{STORED}.amount"),
        [*expected, *[(None, None)] * 2],
    )
    assert_rows_equal(
        read_without_ingested_at(
            table.upsert(with_ingested_at(make_tombstones(spark, "b", "c", "kept")))
        ),
        [],
    )


def test_failed_write_preserves_existing_data(spark, table):
    amount = when(col("id") == 7, raise_error("made-up failure")).otherwise(col("id"))
    failing_df = spark.range(8).select(
        col("id").cast("string").alias("key"), amount.alias("amount")
    )
    for write in (table.upsert, table.replace):
        with pytest.raises(PySparkException, match="made-up failure"):
            write(with_ingested_at(failing_df))
    assert_rows_equal(
        read_without_ingested_at(Table(spark, table.path)),
        [("a", 1), ("b", 2), ("kept", 0)],
    )
    assert_rows_equal(
        read_without_ingested_at(
            table.replace(with_ingested_at(items(spark, ("z", 9))))
        ),
        [("z", 9)],
    )


@pytest.mark.parametrize("renames", [1, 2])
def test_reopened_table_completes_interrupted_commit(spark, table, renames):
    successful_moves = iter([Folder.move] * renames)
    updates_df = with_ingested_at(items(spark, ("a", 2), ("b", 1), ("c", 5)))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(
            Folder, "move", lambda *args: next(successful_moves, crash)(*args)
        )
        table.upsert(updates_df, Batch("writer", 0))
    reopened = Table(spark, table.path).upsert(
        with_ingested_at(items(spark, ("a", 9))), Batch("writer", 0)
    )
    assert_rows_equal(
        read_without_ingested_at(reopened), [("a", 2), ("b", 1), ("c", 5), ("kept", 0)]
    )


def test_reader_does_not_treat_newer_write_as_corruption(spark, tmp_path):
    writer = Table(spark, str(tmp_path)).append(items(spark, ("a", 1)))
    reader = Table(spark, str(tmp_path))
    writer.append(items(spark, ("b", 2)))
    assert_rows_equal(reader.read(), [("a", 1), ("b", 2)])


def test_upsert_rejects_duplicate_keys(spark, table, tmp_path):
    for target in (table, Table(spark, str(tmp_path / "new"), key=["key"])):
        version = target.version
        with pytest.raises(DuplicateKeyError, match="2 rows"):
            target.upsert(
                with_ingested_at(items(spark, (None, 1), ("a", 1), (None, 2)))
            )
        assert Table(spark, target.path).version == version


def test_schema_evolution_adds_columns_and_rejects_type_changes(spark, table):
    table.upsert(
        with_ingested_at(
            create_df(spark, [("a", 5, "EUR")], f"{ITEMS_SCHEMA}, currency string")
        )
    )
    with pytest.raises(SchemaConflictError, match="amount is bigint"):
        table.upsert(
            with_ingested_at(
                create_df(spark, [("b", "two")], "key string, amount string")
            )
        )
    assert_rows_equal(
        read_without_ingested_at(table),
        [("a", 5, "EUR"), ("b", 2, None), ("kept", 0, None)],
    )


def test_append_keeps_duplicate_rows_and_is_idempotent_per_batch(spark, tmp_path):
    for batch in (Batch("one", 0), Batch("one", 1), Batch("one", 1), Batch("other", 0)):
        Table(spark, str(tmp_path)).append(items(spark, ("a", 1)), batch)
    assert_rows_equal(read_table(spark, str(tmp_path)), [("a", 1)] * 3)


def test_upsert_matches_null_keys_and_leaves_imported_files_unchanged(spark, tmp_path):
    source_path = tmp_path / "export.parquet"
    write_parquet(
        source_path, [(None, 1), (None, 2), ("old", 3), ("old", 3)], ITEMS_SCHEMA
    )
    original_bytes = source_path.read_bytes()
    table = Table(spark, str(tmp_path / "table"), key=["key"])
    init_layer_from(table, str(source_path))
    table.upsert(items(spark, (None, 8))).upsert(items(spark, (None, 9)))
    assert_rows_equal(table.read(), [(None, 9), ("old", 3), ("old", 3)])
    assert source_path.read_bytes() == original_bytes


def test_small_merge_reads_and_rewrites_only_affected_partitions(spark, lake):
    stored_orders = [order(f"o{n}", minute=n * MINUTES_PER_MONTH) for n in range(4)]
    silver = silver_table(spark, lake.silver).upsert(orders(spark, *stored_orders))
    files_before = list_data_files(lake.silver)
    # Overwrite the June file with an incompatible schema so only order_id is readable.
    (june_file,) = Path(lake.silver, f"{PARTITION}=2024-06").glob("*.parquet")
    june_file.with_name(f".{june_file.name}.crc").unlink()
    write_parquet(
        june_file,
        [("o3", [1], [2])],
        "order_id string, amount array<int>, status array<int>",
    )

    updated_order = order("o1", 99.0, minute=5 * MINUTES_PER_MONTH)
    merge(silver, orders(spark, updated_order, order("o2", 7.0)), greater)
    files_after = list_data_files(lake.silver)
    assert [name.split("/")[0][-7:] for name in sorted(files_before ^ files_after)] == [
        "2024-04",
        "2024-08",
    ]
    assert_rows_equal(silver.read().select("order_id"), zip(["o0", "o1", "o2", "o3"]))


def test_session_config_sets_partition_period_of_new_silver_table(spark, lake):
    with settings(spark, {SILVER_PERIOD: "day"}):
        silver_table(spark, lake.silver).upsert(orders(spark, order("a")))
    silver_table(spark, lake.silver).upsert(orders(spark, order("b", minute=1_440)))
    partitions = {name.split("/")[0] for name in list_data_files(lake.silver)}
    assert partitions == {f"{PARTITION}={at(days=n):%F}" for n in (0, 1)}


def test_table_with_relative_path_writes_files_to_its_directory(spark, tmp_path):
    silver_table(spark, os.path.relpath(tmp_path)).upsert(orders(spark, order("a")))
    assert any(tmp_path.rglob("*.parquet"))
    assert_rows_equal(read_table(spark, str(tmp_path)), [order("a")])


def test_write_rejects_directory_with_unmanaged_data(spark, tmp_path):
    write_parquet(tmp_path / "theirs.parquet", [("a", 1)], ITEMS_SCHEMA)
    with pytest.raises(FileExistsError):
        Table(spark, str(tmp_path)).replace(items(spark, ("b", 2)))
    assert [path.name for path in tmp_path.iterdir()] == ["theirs.parquet"]


def test_concurrent_write_fails_without_changing_table(spark, tmp_path):
    first_writer = Table(spark, str(tmp_path))
    second_writer = Table(spark, str(tmp_path))
    first_writer.append(items(spark, ("a", 1)))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(items(spark, ("b", 2)))
    assert_rows_equal(read_table(spark, str(tmp_path)), [("a", 1)])


def test_journal_finds_last_entry(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    for number in range(10):
        assert journal.last_number() == number
        journal.add(number + 1, {"number": number + 1})
    assert [entry["number"] for entry in journal.entries()] == [*range(1, 11)]


@pytest.mark.parametrize("guard, amount_of_tie", [(not_older, 1.0), (greater, 5.0)])
def test_merge_ignores_stale_updates(spark, lake, guard, amount_of_tie):
    stored_orders = [
        order(order_id, 5.0, minute=10) for order_id in ("stale", "tie", "untouched")
    ]
    silver = silver_table(spark, lake.silver).upsert(
        orders(spark, *stored_orders, order("ancient", 5.0))
    )
    silver.upsert(orders(spark, order("changed", 5.0, minute=30)))
    ingestion_minutes = {"stale": 9, "tie": 10, "ancient": 20, "changed": 20, "new": 5}
    updates = [
        order(order_id, 1.0, minute=minute)
        for order_id, minute in ingestion_minutes.items()
    ]

    merged_df = merge(
        silver, orders(spark, *updates, order(None, minute=5)), guard
    ).read()
    expected = {
        "stale": 5.0,
        "untouched": 5.0,
        "changed": 5.0,
        "ancient": 1.0,
        "new": 1.0,
    }
    assert_rows_equal(
        merged_df.select("order_id", "amount"),
        [*expected.items(), ("tie", amount_of_tie)],
    )


def test_materialize_writes_to_session_checkpoint_directory(spark):
    (file,) = materialize(items(spark, ("a", 1)), "test").inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir.removeprefix("file:") in file


def test_session_format_applies_only_to_new_layers(spark, lake, tmp_path):
    Path(lake.gold, "_delta_log").mkdir(parents=True)
    assert summary_table(spark, lake.gold) == DeltaTable(
        spark, f"file:{lake.gold}", ["status"]
    )
    silver_table(spark, lake.silver).upsert(orders(spark, order("a")))
    with settings(spark, {LAYER_FORMAT: "delta"}):
        assert isinstance(silver_table(spark, lake.silver), Table)
        assert isinstance(silver_table(spark, str(tmp_path / "new")), DeltaTable)


def test_delta_merge_deduplicates_matched_keys_and_applies_deletes(spark):
    upserts_df = items(spark, (None, 9), ("new", 4)).withColumn(DELETED, lit(False))
    source_df = build_merge_source(
        upserts_df.union(make_tombstones(spark, "gone", "absent"))
    )
    statement = build_merge_statement("merge_target", ["key"], ["key", "amount"])
    # Without the Delta connector, Spark parses and resolves the statement but cannot execute it.
    spark.sql(f"CREATE TABLE merge_target ({ITEMS_SCHEMA}) USING parquet")
    with pytest.raises(PySparkException, match="does not support MERGE"):
        spark.sql(statement, rows=source_df)

    target_df = items(spark, (None, 1), (None, 2), ("old", 3), ("old", 3), ("gone", 5))
    with duckdb.connect() as conn:
        conn.from_arrow(target_df.toArrow()).create("merge_target")
        conn.from_arrow(source_df.toArrow()).create("changes")
        standard_sql = statement.replace(" WITH SCHEMA EVOLUTION", "").replace("`", '"')
        conn.execute(standard_sql.format(rows="changes"))
        merged_rows = conn.table("merge_target").fetchall()
    assert_rows_equal(merged_rows, [(None, 9), ("new", 4), ("old", 3), ("old", 3)])
