"""Aggregation helpers. All use map-side partial aggregation, so hot keys add no extra cost."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.numbers import safe_percent
from forecourt.operators.rows import alias_columns
from forecourt.scratch import checkpoint


def global_summary(df: DataFrame, /, **measures: Column) -> DataFrame:
    """Return one row of named aggregates, even for empty input."""
    return df.agg(*alias_columns(measures))


def grouped_summary(
    df: DataFrame, keys: Sequence[Column | str], /, **measures: Column
) -> DataFrame:
    """Group by ``keys`` and compute the named aggregates. Null keys form their own group."""
    return df.groupBy(*keys).agg(*alias_columns(measures))


def share_of_total(
    df: DataFrame, count_col: str, output_col: str, *, fixed_set: bool
) -> DataFrame:
    """Insert ``output_col`` after ``count_col`` with each row's percentage of the column total.

    Set ``fixed_set`` for a bounded set of groups, such as bands, to sum over a single-partition
    window. Otherwise the number of groups may grow with the data, so the input is checkpointed and
    read twice.
    """
    if fixed_set:
        total = F.sum(count_col).over(Window.partitionBy(F.lit(0)))
    else:
        df = checkpoint(df)
        total = df.agg(F.sum(count_col)).scalar()
    columns: list[Column | str] = list(df.columns)
    columns.insert(
        columns.index(count_col) + 1, safe_percent(count_col, total).alias(output_col)
    )
    return df.select(*columns)
