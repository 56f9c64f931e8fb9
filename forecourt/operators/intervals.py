"""Merging of overlapping intervals (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def assign_island_ids(
    intervals: DataFrame,
    keys: Sequence[str],
    start: Column,
    end: Column,
    output_col: str,
) -> DataFrame:
    """Assign the same island id to closed intervals that overlap or share an endpoint.

    Ids start at 1 in each group and follow time order. Each group is processed by a single task,
    so pre-aggregate the input to a bounded number of intervals per group.
    """
    window = Window.partitionBy(*keys).orderBy(start, end)
    max_previous_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_island_start = F.coalesce(start > max_previous_end, F.lit(True))
    return intervals.withColumn(output_col, F.count_if(is_island_start).over(window))
