"""Synthetic documents, including edge cases, for testing the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from pathlib import Path
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cupel.llm.reports import sql
from tests.support import assert_rows_equal, create_df

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "id",
        "version",
        "row",
        "start",
        "end",
        "key",
        "words",
        "spans",
        "first",
        "copy",
        "length",
    ),
    *("count", "size", "stream", "number", "hash", "bucket", "_salt", "a.b", "a`b"),
)


def generate_text(seed: int, num_words: int = 60) -> str:
    """Generate a text of synthetic words, deterministic for a given seed."""
    rng = Random(seed)
    syllables = ["ba", "ne", "li", "to", "ru", "sa", "ke", "mo", "di", "fu", "ga", "pe"]
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def make_edge_case_documents() -> list[tuple]:
    """Return rows with nulls, blanks, long text, a duplicate row, a reused id and extreme ids."""
    return [
        (900, None),
        (901, ""),
        (902, " \n\t "),
        (903, generate_text(903, 40_000)),
        (904, generate_text(904)),
        (904, generate_text(904)),
        (905, generate_text(905)),
        (905, generate_text(906)),
        (None, generate_text(904)),
        (None, None),
        (-(2**63), "Ünï cödé 😀 ΟΔΟΣ İ " * 12),
        (2**63 - 2, "x" * 5_000),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a 3-partition DataFrame of `doc_id`, `text`, extra and conflicting columns."""
    docs = create_df(
        spark, rows, ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    )
    return docs.repartition(3).select(
        "*", *[lit("own").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def results(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect `doc_id`, `text` and `columns`, asserting the conflicting columns are unchanged."""
    rows = df.toArrow().to_pylist()
    assert set(CONFLICTING_COLUMN_NAMES) <= set(df.columns) and len(
        set(df.columns)
    ) == len(df.columns)
    assert all(row[name] == "own" for row in rows for name in CONFLICTING_COLUMN_NAMES)
    return [tuple(row[name] for name in ("doc_id", "text", *columns)) for row in rows]


def rank(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def find_true_runs(flags: Sequence[bool]) -> list[dict]:
    """Return the start and exclusive end of each maximal run of true values."""
    boundaries = [
        i
        for i, (previous, current) in enumerate(zip([False, *flags], [*flags, False]))
        if previous != current
    ]
    return [
        {"start": start, "end": end}
        for start, end in zip(boundaries[::2], boundaries[1::2])
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_report_matches_sql(spark: SparkSession, report, data_dir: Path) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql(report.__name__))
        actual = report(spark, str(data_dir))
        assert actual.columns == expected.columns
        assert_rows_equal(actual, expected.fetchall())
