"""Command-line interface with one subcommand per schedulable task.

Logs are written to stderr as JSON lines. The exit code is 0 on success, 1 when a quality gate
halts the run, 2 for a usage error, and 3 when a step fails with a retryable error.
"""

from __future__ import annotations

import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import SparkSession

from cupel.catalog import discover_jobs
from cupel.commands import COMMANDS
from cupel.logs import LOGGER, configure_json_logging
from cupel.plans.compaction import TARGET_FILE_BYTES
from cupel.quality.consistency import MAX_LOSS_PCT
from cupel.schemas import TOPICS
from cupel.session import (
    DELTA_SETTINGS,
    SILVER_PERIOD,
    build_session,
    object_store_settings,
)
from cupel.sources.table import PERIODS
from cupel.streaming.copies import DEDUP_WINDOW
from cupel.streaming.lag import MAX_LAG_SECONDS
from cupel.streaming.payments import MatchTimeBounds
from cupel.streaming.stock import LOW_STOCK_THRESHOLD

ERROR_EXIT_CODE = 3


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


_KEY_VALUE_ARG_SPEC = {
    "type": _parse_key_value,
    "action": "append",
    "default": [],
    "metavar": "NAME=VALUE",
}
_OPTIONS = {
    "broker": {"help": "kafka://host:port, or a folder of messages as Parquet"},
    "broker-option": {
        **_KEY_VALUE_ARG_SPEC,
        "help": "for the connector, such as maxOffsetsPerTrigger=50000",
    },
    "bronze": {"help": "location of the Bronze table"},
    "silver": {"help": "location of the Silver table"},
    "gold": {"help": "location of the Gold summary"},
    "work": {"help": "folder for quarantines, checkpoints and run journals"},
    "checkpoint": {"help": "folder in which the stream remembers what it has read"},
    "dead-letters": {"help": "location of the dead-letter table"},
    "quarantine": {"help": "location of the table of rejected messages"},
    "counters": {"help": "location of the table of violations per batch"},
    "state": {
        "help": "location of the table that carries over from one batch to the next"
    },
    "late": {
        "help": "location of the table of records that came too late or are unusable"
    },
    "check-log": {"help": "table to append the results to"},
    "table": {"help": "location of the rows to read"},
    "tables": {"nargs": "+", "help": "locations of the rows to read"},
    "source": {"help": "location of the earlier table"},
    "target": {"help": "location of the table made from it"},
    "data": {"help": "folder with one NAME.parquet per table"},
    "output": {"help": "location to write to"},
    "topic": {"choices": TOPICS, "default": "orders"},
    "topics": {"choices": TOPICS, "default": [*TOPICS], "nargs": "+"},
    "every": {
        "help": "keep running at this interval, such as '30 seconds', instead of draining"
    },
    "remember-minutes": {
        "type": _parse_minutes,
        "default": DEDUP_WINDOW,
        "help": "by default one day",
    },
    "late-minutes": {
        "type": _parse_minutes,
        "default": MatchTimeBounds.lateness,
        "help": "disorder to allow for",
    },
    "idle-minutes": {
        "type": _parse_minutes,
        "default": MatchTimeBounds.idle,
        "help": "wait for a silent stream",
    },
    "thin-first": {
        "action": "store_true",
        "help": "for a topic that one repeated row floods",
    },
    "before": {
        "type": datetime.fromisoformat,
        "help": "UTC time from which all messages stay",
    },
    "first-day": {"type": date.fromisoformat},
    "last-day": {"type": date.fromisoformat},
    "keep-offsets": {"action": "store_true", "help": "also store partition and offset"},
    "format": {"choices": ("parquet", "delta"), "default": "parquet"},
    "max-lag-seconds": {"type": float, "default": MAX_LAG_SECONDS},
    "max-backlog": {"type": int, "help": "unread offsets that a partition may have"},
    "max-loss-pct": {"type": float, "default": MAX_LOSS_PCT},
    "low-below": {"type": int, "default": LOW_STOCK_THRESHOLD},
    "target-bytes": {"type": int, "default": TARGET_FILE_BYTES},
    "run-id": {"help": "names the run, for example by its date"},
    "run-time": {
        "type": datetime.fromisoformat,
        "help": "stamps Gold's rows; by default UTC now",
    },
    "full-refresh": {
        "action": "store_true",
        "help": "delete the statuses that have left Silver",
    },
    "by-day": {
        "action": "store_true",
        "help": "total by order date as well as by status",
    },
}


def _add_options(
    parser: ArgumentParser, required: Sequence[str], optional: Sequence[str]
) -> None:
    for name in (*required, *optional):
        parser.add_argument(f"--{name}", required=name in required, **_OPTIONS[name])


def _job(spark: SparkSession, call: Namespace) -> None:
    """Run a built-in job on the tables in a data directory, and write or show its result."""
    result_df = discover_jobs()[call.name](spark, call.data)
    if call.output:
        result_df.write.parquet(call.output)
    else:
        result_df.show(truncate=False)


def _parser() -> ArgumentParser:
    parser = ArgumentParser(prog="cupel", description=__doc__)
    parser.add_argument("--conf", **_KEY_VALUE_ARG_SPEC, help="a Spark setting")
    parser.add_argument(
        "--s3-endpoint", help="address of an S3-compatible store for s3a:// paths"
    )
    parser.add_argument(
        "--delta", action="store_true", help="create Silver and Gold as Delta"
    )
    parser.add_argument(
        "--silver-period", choices=PERIODS, help="partitions of a new Silver table"
    )
    parser.add_argument(
        "--log-level", choices=("INFO", "WARNING", "ERROR"), default="INFO"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (action, required, optional) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        _add_options(subparser, required, optional)

    job_parser = subparsers.add_parser(
        "job", help=_job.__doc__, description=_job.__doc__
    )
    job_parser.set_defaults(action=_job)
    job_subparsers = job_parser.add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, func in discover_jobs().items():
        summary = func.__doc__.splitlines()[0]
        job_subparser = job_subparsers.add_parser(
            name, help=summary, description=func.__doc__
        )
        _add_options(job_subparser, ["data"], ["output"])
    return parser


def build_session_config(call: Namespace) -> dict[str, str]:
    return {
        **(object_store_settings(call.s3_endpoint) if call.s3_endpoint else {}),
        **(DELTA_SETTINGS if call.delta else {}),
        **({SILVER_PERIOD: call.silver_period} if call.silver_period else {}),
        **dict(call.conf),
    }


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run a command and return its exit code, creating a SparkSession if none is provided."""
    call = _parser().parse_args(arguments)
    configure_json_logging(sys.stderr, call.log_level)
    try:
        spark = spark or build_session(
            f"cupel {call.command}", build_session_config(call)
        )
        return call.action(spark, call) or 0
    except Exception:
        LOGGER.exception("%s_failed", call.command)
        return ERROR_EXIT_CODE
