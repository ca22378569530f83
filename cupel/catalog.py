"""Discover the built-in jobs and load the DuckDB reference SQL available for most of them."""

from __future__ import annotations

import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("cupel.plans", "cupel.quality", "cupel.streaming", "cupel.models")


def discover_jobs() -> dict[str, Job]:
    """Return all functions with the signature `(spark, data_dir) -> DataFrame`, keyed by name."""
    jobs = {}
    for package in _PACKAGES:
        for module in pkgutil.iter_modules(
            import_module(package).__path__, f"{package}."
        ):
            for name, func in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                signature = inspect.signature(func)
                signature_parts = (*signature.parameters, signature.return_annotation)
                if signature_parts == ("spark", "data_dir", "DataFrame"):
                    jobs[name] = func
    return dict(sorted(jobs.items()))


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for file in (resources.files(package) / "sql").iterdir()
    }


def has_sql(name: str) -> bool:
    return name in _load_sql_files()


def expand_sql_references(query: str) -> str:
    """Replace each `${name}` placeholder with the parenthesized query from `sql/<name>.sql`."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{sql(match[1])})", query)


def sql(name: str) -> str:
    return expand_sql_references(_load_sql_files()[name])
