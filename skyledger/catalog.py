"""Catalog of named queries. Each takes a session and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

QUERY_PACKAGES = (
    "skyledger.plans.ingest",
    "skyledger.plans.outputs",
    "skyledger.streaming",
    "skyledger.plans.dashboard",
    "skyledger.plans.alerts",
    "skyledger.plans.series",
    "skyledger.plans.quality",
    "skyledger.plans.upkeep",
    "skyledger.plans.geo",
    "skyledger.plans.estimates",
    "skyledger.plans.models",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the functions defined in the `queries` modules that take `data_dir`, keyed by name."""
    modules = [import_module(f"{package}.queries") for package in QUERY_PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and "data_dir" in inspect.signature(function).parameters
    }


def plain_sql() -> dict[str, str]:
    """Return the reference DuckDB SQL for each query that has it, keyed by query name.

    The SQL expects the input tables as views and the time zone set to UTC. A streaming query
    without its own SQL falls back to that of the corresponding batch query, which it must match.
    """
    sql_by_name = {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for package in QUERY_PACKAGES
        for entry in resources.files(package).iterdir()
        if entry.name.endswith(".sql")
    }
    return {
        name: sql
        for name in discover_queries()
        if (
            sql := sql_by_name.get(name)
            or sql_by_name.get(name.removeprefix("stream_"))
        )
    }
