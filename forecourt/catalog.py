"""Discover the built-in queries and their independent reference SQL.

Each query package has a ``queries`` module of functions that take a session and a data directory.
If a query can be expressed in plain SQL, the package's ``sql`` directory holds an equivalent DuckDB
statement under the query's name. These statements favour readability over speed; the tests compare
the Spark results against them.
"""

import inspect
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

QUERY_PACKAGES = (
    "plans",
    "quality",
    "market",
    "procurement",
    "models",
    "feed",
    "streaming",
)

Query = Callable[[SparkSession, str], DataFrame]

# A statement declares its dependencies on a line such as "-- uses: clean_listings".
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def discover_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    modules = (
        import_module(f"forecourt.{package}.queries") for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def discover_sql_statements() -> dict[str, str]:
    """Return standalone SQL over the input tables for each query that has reference SQL."""
    sql_dirs = (
        resources.files(f"forecourt.{package}") / "sql" for package in QUERY_PACKAGES
    )
    files = (
        file for sql_dir in sql_dirs if sql_dir.is_dir() for file in sql_dir.iterdir()
    )
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }
    return {
        name: _build_standalone_sql(name, sql_by_name)
        for name in discover_queries()
        if name in sql_by_name
    }


def _build_standalone_sql(name: str, sql_by_name: dict[str, str]) -> str:
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for line in _USES_PATTERN.findall(sql_by_name[cte_name]):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql_by_name[cte_name]})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
