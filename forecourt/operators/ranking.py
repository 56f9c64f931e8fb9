"""Top-k row selection, overall or per group.

For both ``limit`` and a filter on ``row_number`` (by default up to rank 1,000), Spark keeps only
the top rows of each input partition before the shuffle, so no single task receives all of a large
group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame, order_by: Column, k: int, tie_break: Sequence[str]
) -> DataFrame:
    """Return the first ``k`` rows, breaking ties by ``tie_break`` in ascending order."""
    return df.orderBy(order_by, *tie_break).limit(k)


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_column``."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_k_per_group(df, keys, order_by, 1, "_place").drop("_place")
