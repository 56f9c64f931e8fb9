"""Brute-force DuckDB reference SQL defining the expected results of the exact corpus queries."""

from importlib import resources


def get_sql_statement(query_name: str) -> str:
    """Return the reference SQL over the input tables for a ``forecourt.llm.queries`` function."""
    return (resources.files("forecourt.llm") / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )
