"""End-to-end tests that chain CLI commands into typical operational workflows."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from cupel import cli
from cupel.catalog import discover_jobs
from cupel.cli import main
from cupel.commands import COMMANDS
from cupel.logs import LOGGER
from cupel.schemas import (
    BRONZE_SCHEMA,
    INVENTORY,
    ORDERS,
    PAYMENTS,
    SALES_SUMMARY_SCHEMA,
)
from cupel.session import DELTA_SETTINGS, object_store_settings
from cupel.sources import bronze
from cupel.sources.datasets import read_table
from tests.support import (
    assert_rows_equal,
    at,
    crash,
    landed,
    order,
    collect_rows,
    write_parquet,
)


@pytest.fixture
def cupel(spark, tmp_path, monkeypatch):
    """Provide a CLI runner that expands `~` to `tmp_path` and returns the exit code."""
    monkeypatch.setattr(LOGGER, "handlers", [])
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()], spark
    )


@pytest.fixture
def table(spark, tmp_path):
    return lambda name, *columns: read_table(spark, str(tmp_path / name)).select(
        *columns or "*"
    )


def test_end_to_end_daily_batch_resumes_after_gate_failure(
    cupel, table, tmp_path, capsys
):
    write_parquet(
        tmp_path / "orders.parquet", [order("a", 2.5), order("b", -1.0)], ORDERS.schema
    )
    assert cupel("publish --table ~/orders.parquet --broker ~/broker") == 0
    assert (
        cupel("ingest --broker ~/broker --bronze ~/bronze --checkpoint ~/ingest") == 0
    )
    assert cupel("compact --bronze ~/bronze") == 0
    assert (
        cupel("archive --bronze ~/bronze --output ~/archive --before 2024-04-01") == 0
    )
    assert cupel("covered --bronze ~/bronze --output ~/retirable") == 0

    daily_command = "daily --bronze ~/bronze --silver ~/silver --gold ~/gold --work ~/work --run-id one"
    assert cupel(daily_command) == 1
    assert cupel("set-aside --silver ~/silver --output ~/rejected") == 0
    assert cupel(f"{daily_command} --run-time 2024-03-01T02:00:00+02:00") == 0
    assert_rows_equal(table("gold"), [("PENDING", 2.5, 1, at())])

    log_entries = [json.loads(line) for line in capsys.readouterr().err.splitlines()]
    suite_logs = [
        (entry["layer"], entry["level"])
        for entry in log_entries
        if entry["event"] == "suite"
    ]
    assert suite_logs == [("silver", "ERROR"), ("silver", "INFO"), ("gold", "INFO")]


def test_existing_tables_are_imported_aggregated_and_validated(cupel, table, tmp_path):
    write_parquet(tmp_path / "orders.parquet", [order("a", 2.5)], ORDERS.schema)
    write_parquet(
        tmp_path / "summary.parquet", [("GONE", -1.0, 0, at())], SALES_SUMMARY_SCHEMA
    )
    gate_command = "gate --silver ~/silver --gold ~/gold --check-log ~/log"
    assert cupel("adopt-silver --table ~/orders.parquet --silver ~/silver") == 0
    assert cupel(gate_command) == 1
    assert cupel("adopt-gold --table ~/summary.parquet --gold ~/gold") == 0
    assert cupel("aggregate --silver ~/silver --gold ~/gold --full-refresh") == 0
    assert cupel(gate_command) == 0
    check_counts_df = (
        table("log").groupBy("run_id", "layer", "passed").count().drop("run_id")
    )
    assert_rows_equal(
        check_counts_df,
        [*[("silver", True, 9)] * 2, ("gold", False, 1), ("gold", True, 7)],
    )


def test_quarantined_orders_are_repaired_unless_they_would_fail_quality_gate(
    cupel, table, tmp_path
):
    messages = landed(
        order("tidy", 1.0), order("quoted", "2.50"), order("negative", "-3")
    )
    write_parquet(tmp_path / "bronze" / "landed.parquet", messages, BRONZE_SCHEMA)
    triage_command = "triage --bronze ~/bronze --output ~/accepted --quarantine ~/bad --checkpoint ~/triage"
    assert cupel(triage_command) == 0
    assert cupel("repair --quarantine ~/bad --silver ~/silver --output ~/unsound") == 0
    assert_rows_equal(table("accepted"), [order("tidy", 1.0)])
    assert_rows_equal(table("silver"), [order("quoted", 2.5)])


@pytest.mark.parametrize(
    "line, column, expected",
    [
        ("refine --topic payments --silver ~/out", "payment_id", ["p"]),
        ("live-totals --by-day --silver ~/silver --gold ~/out", "order_count", [1, 1]),
        (
            "hourly-sales --state ~/open --late ~/late --output ~/out",
            "record_count",
            [2],
        ),
        ("drop-copies --late ~/late --output ~/out", "order_id", ["a", "b"]),
        ("count-violations --output ~/copy --counters ~/out", "row_count", [3] * 6),
        (
            "match-payments --state ~/open --late ~/late --output ~/out",
            "payment_id",
            ["p"],
        ),
        (
            "stock-alerts --low-below 50 --state ~/in --late ~/old --output ~/out",
            "alert",
            ["low"],
        ),
    ],
)
def test_streams_read_their_topics_from_bronze(
    cupel, table, tmp_path, line, column, expected
):
    messages = [
        *landed(order("a"), order("a"), order("b", minute=2 * 1_440, day=2)),
        *landed(("p", "a", "PAYPAL", "SUCCESS", 0, at(1)), topic=PAYMENTS),
        *landed(("i", None, 49, "Ash", 0, at()), topic=INVENTORY),
    ]
    write_parquet(tmp_path / "bronze" / "landed.parquet", messages, BRONZE_SCHEMA)
    assert cupel(f"{line} --bronze ~/bronze --checkpoint ~/checkpoint") == 0
    assert_rows_equal(table("out", column), zip(expected))


@pytest.mark.parametrize(
    "line",
    [
        "drop-copies",
        "hourly-sales --state @open",
        "match-payments --state @open",
        "stock-alerts --state @levels",
    ],
)
def test_stream_output_is_independent_of_micro_batch_size(
    cupel, table, tmp_path, monkeypatch, line
):
    for file_index, day in enumerate([9, 3, 12, 0, 6]):
        messages = [
            *landed(*[order(f"o{day}", minute=day * 1_440, day=day)] * 2),
            *landed(
                ("p", f"o{day}", "PAYPAL", "SUCCESS", 0, at(1, days=day)),
                topic=PAYMENTS,
            ),
            *landed(("i", None, day % 2 * 50, "Ash", 0, at(days=day)), topic=INVENTORY),
        ]
        write_parquet(
            tmp_path / "bronze" / f"{file_index}.parquet", messages, BRONZE_SCHEMA
        )
    for partition_bytes in (1, 2**30):
        monkeypatch.setattr(bronze, "BYTES_PER_PARTITION", partition_bytes)
        command = f"{line} --bronze ~/bronze --output @out --late @late --checkpoint @checkpoint"
        assert cupel(command.replace("@", f"~/{partition_bytes}/")) == 0
    assert table("1/out").count() == (4 if "hourly" in line else 5)
    assert_rows_equal(table("1/out"), collect_rows(table(f"{2**30}/out")))


def test_history_is_backfilled_from_multiple_tables(cupel, table, tmp_path):
    for name in ("a", "b"):
        write_parquet(tmp_path / f"{name}.parquet", [order(name)], ORDERS.schema)
    date_args = "--first-day 2024-03-01 --last-day 2024-03-02"
    assert (
        cupel(f"backfill --tables ~/a.parquet ~/b.parquet --gold ~/history {date_args}")
        == 0
    )
    assert_rows_equal(table("history", "order_count", "new_orders"), [(2, 2), (2, 0)])


def test_delta_option_configures_spark_session(monkeypatch):
    captured_conf = {}
    monkeypatch.setattr(LOGGER, "handlers", [])
    monkeypatch.setattr(
        cli, "build_session", lambda _, conf: crash(captured_conf.update(conf))
    )
    assert main(["--delta", "--conf", "spark.sql.extensions=both", "gate"]) == 3
    assert captured_conf == DELTA_SETTINGS | {"spark.sql.extensions": "both"}


def test_row_loss_fails_only_above_threshold(cupel, tmp_path):
    for name, row_count in (("before", 10), ("after", 9)):
        write_parquet(
            tmp_path / f"{name}.parquet", [order("a")] * row_count, ORDERS.schema
        )
    command = "row-loss --source ~/before.parquet --target ~/after.parquet"
    assert (cupel(command), cupel(f"{command} --max-loss-pct 10")) == (1, 0)


def test_error_is_logged_and_exit_code_differs_from_gate_failure(
    cupel, capsys, tmp_path
):
    assert cupel("transform --bronze ~/absent --silver ~/silver") == 3
    log_entry = json.loads(capsys.readouterr().err.splitlines()[-1])
    assert (
        log_entry["event"] == "transform_failed"
        and "PATH_NOT_FOUND" in log_entry["error"]
    )
    assert not (tmp_path / "silver").exists()
    with pytest.raises(SystemExit, match="2"):
        cupel("transform --bronze ~/absent")


def test_job_writes_result_and_does_not_overwrite_existing_output(
    cupel, table, data_sets
):
    command = f"job dq_suite_gold --data {data_sets['odd']} --output ~/results"
    assert (cupel(command), cupel(command)) == (0, 3)
    assert table("results").count() == 7


def test_jobs_read_tables_written_by_commands(cupel, table, tmp_path):
    write_parquet(tmp_path / "bronze.parquet", landed(order("a", 2.5)), BRONZE_SCHEMA)
    assert (
        cupel("transform --bronze ~/bronze.parquet --silver ~/stored_orders.parquet")
        == 0
    )
    assert (
        cupel("gate --silver ~/stored_orders.parquet --check-log ~/check_log.parquet")
        == 0
    )
    assert cupel("job dq_report --data ~ --output ~/verdicts") == 0
    assert cupel("job gold_sales_first_load --data ~ --output ~/totals") == 0
    assert_rows_equal(
        table("verdicts", "total_checks", "overall_status"), [(9, "PASS")]
    )
    assert_rows_equal(table("totals", "status", "total_revenue"), [("PENDING", 2.5)])


@pytest.mark.parametrize("line", ["", "job", *COMMANDS, "job approx_hot_keys"])
def test_help(cupel, line):
    with pytest.raises(SystemExit, match="0"):
        cupel(f"{line} --help")


def test_every_command_and_job_is_documented():
    root = Path(__file__).parents[1]
    for names, doc_path in ((COMMANDS, "README.md"), (discover_jobs(), "docs/jobs.md")):
        text = (root / doc_path).read_text(encoding="utf-8")
        assert [name for name in names if f"`{name}`" not in text] == []


def test_object_store_uses_tls_unless_endpoint_is_http():
    conf_key = "spark.hadoop.fs.s3a.connection.ssl.enabled"
    assert object_store_settings("http://store.example:9000")[conf_key] == "false"
    assert object_store_settings("store.example")[conf_key] == "true"
