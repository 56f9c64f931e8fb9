"""Iterative outlier removal using Tukey's fences."""

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.operators.aggregates import grouped_summary
from forecourt.operators.joins import Lookup, lookup_join
from forecourt.operators.quantiles import VALUE, WEIGHT, histogram_percentiles
from forecourt.operators.skew import has_hot_group, find_hot_groups
from forecourt.scratch import checkpoint, checkpoint_to_parquet

_RESULT_SCHEMA = """
    passes int, kept_count bigint, removed_count bigint, lowest bigint, highest bigint, mean double
"""


def trim_outliers(
    histogram: DataFrame, keys: Sequence[str], iqr_multiplier: float
) -> DataFrame:
    """Drop values more than ``iqr_multiplier`` IQRs outside the quartiles, until convergence.

    For each group, returns the number of ``passes`` that dropped values, ``kept_count``,
    ``removed_count``, and the ``lowest``, ``highest`` and ``mean`` of the remaining values.
    ``histogram`` must have integer values.
    """
    if iqr_multiplier < 0.5:
        raise ValueError("a fence below 0.5 could remove every value")
    histogram = checkpoint(histogram)
    if not has_hot_group(histogram, keys):
        return _trim_within_tasks(histogram, keys, iqr_multiplier)
    hot_groups = Lookup(find_hot_groups(histogram, keys), keys)
    small_group_stats = _trim_within_tasks(
        hot_groups.join(histogram, "anti"), keys, iqr_multiplier
    )
    return small_group_stats.unionByName(
        _trim_distributed(hot_groups.join(histogram, "semi"), keys, iqr_multiplier)
    )


def _trim_distributed(
    histogram: DataFrame, keys: Sequence[str], iqr_multiplier: float
) -> DataFrame:
    """Trim high-cardinality groups, running each pass as a Spark job."""
    histogram = histogram.withColumn("dropped_in", F.lit(0))
    is_kept = F.col("dropped_in") == 0
    value = F.col(VALUE)
    weight = F.col(WEIGHT)
    margin = iqr_multiplier * (F.col("p75") - F.col("p25"))
    is_outlier = is_kept & ~value.between(F.col("p25") - margin, F.col("p75") + margin)
    for pass_number in count(1):
        quartiles = histogram_percentiles(
            histogram.filter(is_kept), keys, {"p25": 25, "p75": 75}
        )
        dropped_in = F.when(is_outlier, pass_number).otherwise(F.col("dropped_in"))
        flagged = lookup_join(histogram, quartiles, keys).withColumn(
            "dropped_in", dropped_in
        )
        histogram = checkpoint_to_parquet(flagged.select(histogram.columns))
        if histogram.filter(F.col("dropped_in") == pass_number).isEmpty():
            break

    kept_weight = F.when(is_kept, weight).otherwise(0)
    return grouped_summary(
        histogram,
        keys,
        passes=F.max("dropped_in"),
        kept_count=F.sum(kept_weight),
        removed_count=F.sum(weight - kept_weight),
        lowest=F.min(F.when(is_kept, value)),
        highest=F.max(F.when(is_kept, value)),
        mean=F.sum(value.cast("double") * kept_weight) / F.sum(kept_weight),
    )


def _trim_within_tasks(
    histogram: DataFrame, keys: Sequence[str], iqr_multiplier: float
) -> DataFrame:
    """Trim low-cardinality groups in memory, using one shuffle for any number of passes.

    The remaining values always form a contiguous range, so each pass is a few binary searches.
    """

    # Nested so that Spark serialises it by value; executors do not need this package installed.
    def trim_group(group: pa.Table) -> pa.Table:
        order = np.argsort(group[VALUE].to_numpy())
        values = group[VALUE].to_numpy()[order]
        weights = group[WEIGHT].to_numpy()[order]
        cumulative_weights = np.concatenate([[0], np.cumsum(weights)])

        start, stop, passes = 0, len(values), 0
        while True:
            kept_count = cumulative_weights[stop] - cumulative_weights[start]
            ranks, remainders = np.divmod(np.array([1, 3]) * (kept_count - 1), 4)
            positions = cumulative_weights[start] + np.array(
                [ranks, ranks + (remainders > 0)]
            )
            lower, upper = values[
                np.searchsorted(cumulative_weights, positions, side="right") - 1
            ]
            p25, p75 = lower + (upper - lower) * remainders / 4
            margin = iqr_multiplier * (p75 - p25)
            new_start = max(start, np.searchsorted(values, p25 - margin, side="left"))
            new_stop = min(stop, np.searchsorted(values, p75 + margin, side="right"))
            if (new_start, new_stop) == (start, stop):
                break
            start = new_start
            stop = new_stop
            passes = passes + 1

        return pa.table(
            {
                **{key: group[key][:1] for key in keys},
                "passes": np.array([passes], np.int32),
                "kept_count": np.array([kept_count]),
                "removed_count": cumulative_weights[-1:] - kept_count,
                "lowest": values[[start]],
                "highest": values[[stop - 1]],
                "mean": np.array(
                    [
                        values[start:stop].astype(float)
                        @ weights[start:stop]
                        / kept_count
                    ]
                ),
            }
        )

    schema = StructType(
        [*histogram.select(*keys).schema, *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    return histogram.groupBy(*keys).applyInArrow(trim_group, schema)
