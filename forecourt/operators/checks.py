"""Data quality checks for constraints that Parquet does not enforce."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.aggregates import grouped_summary

_MAX_ERROR_EXAMPLES = 3


class DataCheckError(Exception):
    """Raised when a table violates one of its constraints."""


def unique_key_violations(frame: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each duplicate key with its ``row_count``. Nulls are treated as equal."""
    return grouped_summary(frame, keys, row_count=F.count("*")).filter(
        F.col("row_count") > 1
    )


def require_empty(violations: DataFrame, message: str) -> None:
    """Raise ``DataCheckError`` with a few example rows if ``violations`` is not empty."""
    examples = violations.take(_MAX_ERROR_EXAMPLES)
    if examples:
        raise DataCheckError(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )


def require_unique(frame: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``DataCheckError`` if there are duplicate keys."""
    require_empty(
        unique_key_violations(frame, keys), f"the key ({', '.join(keys)}) repeats"
    )


def require_referential_integrity(
    facts: DataFrame, dimension: DataFrame, key: str
) -> None:
    """Raise ``DataCheckError`` if a foreign key in ``facts`` has no match in ``dimension``."""
    orphan_keys = facts.select(key).distinct().join(dimension, key, "anti")
    require_empty(orphan_keys, f"some facts have an unknown {key}")
