"""Exact percentiles and ranks, computed from counts of distinct values.

Rows are first aggregated into a histogram: one row per group and distinct value, with its
``WEIGHT``. That aggregation is partitioned by value, so large groups do not cause skew. Cumulative
weights over the histogram then locate any position in the sorted values.

If every group has few distinct values, a single window computes the cumulative weights. Otherwise,
values are pre-aggregated into narrow buckets, so a task only processes one bucket, or one row per
bucket. Choosing the strategy costs an extra scan of the histogram, so checkpoint it or its input.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.aggregates import grouped_summary
from forecourt.operators.joins import Lookup, join_on, lookup_join
from forecourt.operators.rows import alias_columns, filter_not_null
from forecourt.operators.skew import has_hot_group, find_hot_groups
from forecourt.scratch import checkpoint

VALUE = "value"
WEIGHT = "weight"
RUNNING_WEIGHT = "running_weight"
TOTAL_WEIGHT = "total_weight"

_BUCKET = "_range"
# A bucket's width is 1% of its values' magnitude, so under 9,000 buckets cover all 64-bit numbers.
_BUCKETS_PER_LOG_UNIT = 100


def build_histogram(
    frame: DataFrame,
    keys: Sequence[Column | str],
    value: Column,
    /,
    **aggregates: Column,
) -> DataFrame:
    """Count rows per group and non-null ``value``, along with other additive ``aggregates``."""
    return grouped_summary(
        frame, [*keys, value.alias(VALUE)], weight=F.count("*"), **aggregates
    )


def merge_histograms(histogram: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
    """Sum histogram weights by ``keys`` and distinct value."""
    return grouped_summary(histogram, [*keys, VALUE], weight=F.sum(WEIGHT))


def weighted_sum() -> Column:
    """Return an aggregate expression for the weighted sum of histogram values, as a double."""
    return F.sum(F.col(VALUE).cast("double") * F.col(WEIGHT))


def weighted_mean() -> Column:
    """Return an aggregate expression for the weighted mean of histogram values."""
    return weighted_sum() / F.sum(WEIGHT)


def with_running_weights(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each group's ``TOTAL_WEIGHT``, and the ``RUNNING_WEIGHT`` up to and including the row."""
    if has_hot_group(histogram, keys):
        return _with_cumulative_weights_by_bucket(
            histogram, _aggregate_buckets(histogram, keys), keys, wanted=F.lit(True)
        )
    return _with_cumulative_weights(histogram, keys, VALUE)


def histogram_percentiles(
    histogram: DataFrame, keys: Sequence[str], percents: Mapping[str, float]
) -> DataFrame:
    """Return each group's named percentiles, as doubles, and its ``TOTAL_WEIGHT``.

    The p-th percentile lies at the zero-based position p/100 * (n - 1) of the n sorted values,
    interpolated linearly. A value may occur in several rows of ``histogram``. If ``keys`` is empty,
    the result has one row, or none for empty input.
    """
    if has_hot_group(histogram, keys):
        contains_bound = reduce(or_, map(_is_percentile_bound, percents.values()))
        cumulative_histogram = _with_cumulative_weights_by_bucket(
            histogram, _aggregate_buckets(histogram, keys), keys, contains_bound
        )
    else:
        cumulative_histogram = _with_cumulative_weights(histogram, keys, VALUE)
    return _interpolate_percentiles(cumulative_histogram, keys, percents)


def trailing_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    step_col: str,
    lookback: int,
    percents: Mapping[str, float],
) -> DataFrame:
    """Return percentiles over the preceding ``lookback`` steps for each group and integer step.

    Uses a sliding window per group to avoid replicating rows to later steps. Hot groups are too
    large for that and are bucketed by value instead. Steps with no values in their lookback window
    are omitted, as are null keys and steps.
    """
    histogram = filter_not_null(histogram, [*keys, step_col])
    hot_keys = Lookup(find_hot_groups(histogram, keys).select(*keys), keys)
    window_percentiles = _trailing_percentiles_by_window(
        hot_keys.join(histogram, "anti"), keys, step_col, lookback, percents
    )
    bucket_percentiles = _trailing_percentiles_by_bucket(
        hot_keys.join(histogram, "semi"), keys, step_col, lookback, percents
    )
    return window_percentiles.unionByName(bucket_percentiles)


def summarise_histogram(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's ``mean``, exact ``median`` and the sums of its other columns.

    Intended for large groups, so it always buckets by value.
    """
    sums = {
        name: F.sum(name)
        for name in histogram.columns
        if name not in (*keys, VALUE, WEIGHT)
    }
    buckets = checkpoint(
        _aggregate_buckets(histogram, keys, value_sum=weighted_sum(), **sums)
    )
    mean = F.sum("value_sum") / F.sum(WEIGHT)
    totals = grouped_summary(buckets, keys, mean=mean, weight=F.sum(WEIGHT), **sums)

    median_candidates = _with_cumulative_weights_by_bucket(
        histogram, buckets, keys, wanted=_is_percentile_bound(50)
    )
    medians = _interpolate_percentiles(median_candidates, keys, {"median": 50}).drop(
        TOTAL_WEIGHT
    )
    return join_on(totals, medians, keys, "inner", nulls_match=True)


def _trailing_percentiles_by_window(
    histogram: DataFrame,
    keys: Sequence[str],
    step_col: str,
    lookback: int,
    percents: Mapping[str, float],
) -> DataFrame:
    """Compute trailing percentiles with a sliding window.

    Rows with the same step share a window frame, which Spark evaluates only once.
    """
    trailing_window = (
        Window.partitionBy(*keys).orderBy(step_col).rangeBetween(-lookback, -1)
    )
    percentiles = {
        name: F.percentile(VALUE, percent / 100, F.col(WEIGHT)).over(trailing_window)
        for name, percent in percents.items()
    }
    total_weight = F.sum(WEIGHT).over(trailing_window).alias(TOTAL_WEIGHT)
    result = histogram.select(
        *keys, step_col, *alias_columns(percentiles), total_weight
    )
    return filter_not_null(result, [TOTAL_WEIGHT]).distinct()


def _trailing_percentiles_by_bucket(
    histogram: DataFrame,
    keys: Sequence[str],
    step_col: str,
    lookback: int,
    percents: Mapping[str, float],
) -> DataFrame:
    """Compute trailing percentiles, replicating only bucket totals to later steps.

    The totals identify the one or two buckets that contain each percentile. Exact values are
    fetched only for those buckets.
    """
    step_keys = [*keys, step_col]
    buckets = checkpoint(_aggregate_buckets(histogram, step_keys))
    forward_window = (
        Window.partitionBy(*keys).orderBy(step_col).rangeBetween(1, lookback)
    )
    steps = buckets.select(step_keys).distinct()
    steps = steps.withColumn("_later", F.collect_list(step_col).over(forward_window))
    # Co-locate all steps of a bucket so the exploded rows are aggregated as they are produced.
    partitioned_buckets = lookup_join(buckets, steps, step_keys).repartition(
        *keys, _BUCKET
    )
    exploded_buckets = partitioned_buckets.withColumn(step_col, F.explode("_later"))
    trailing_totals = grouped_summary(
        exploded_buckets, [*step_keys, _BUCKET], weight=F.sum(WEIGHT)
    )

    preceding_weight = (F.col(RUNNING_WEIGHT) - F.col(WEIGHT)).alias("_before")
    target_buckets = _with_cumulative_weights(
        trailing_totals, step_keys, _BUCKET
    ).filter(reduce(or_, map(_is_percentile_bound, percents.values())))
    target_buckets = target_buckets.select(
        *step_keys, _BUCKET, preceding_weight, TOTAL_WEIGHT
    )

    # Include the period in the join key so values are not joined to distant steps.
    def get_period(value: Column) -> Column:
        return F.floor(value / lookback)

    target_step = F.col(step_col)
    source_step = F.col("_held_at")
    periods = F.sequence(
        get_period(target_step - lookback), get_period(target_step - 1)
    )
    bucket_lookup = target_buckets.withColumn("_period", F.explode(periods))
    values = _with_bucket(histogram).withColumnRenamed(step_col, "_held_at")
    values = values.withColumn("_period", get_period(source_step))
    matched_values = lookup_join(
        values, bucket_lookup, [*keys, _BUCKET, "_period"], "inner"
    )
    matched_values = merge_histograms(
        matched_values.filter((target_step - source_step).between(1, lookback)),
        target_buckets.columns,
    )
    running_weight = F.col("_before") + _cumulative_weight(
        Window.currentRow, [*step_keys, _BUCKET], VALUE
    )
    return _interpolate_percentiles(
        matched_values.withColumn(RUNNING_WEIGHT, running_weight), step_keys, percents
    )


def _aggregate_buckets(
    histogram: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    return grouped_summary(
        _with_bucket(histogram), [*keys, _BUCKET], weight=F.sum(WEIGHT), **aggregates
    )


def _with_bucket(histogram: DataFrame) -> DataFrame:
    signed_log = F.signum(VALUE) * F.log1p(F.abs(F.col(VALUE).cast("double")))
    return histogram.withColumn(_BUCKET, F.floor(signed_log * _BUCKETS_PER_LOG_UNIT))


def _cumulative_weight(frame_end: int, keys: Sequence[str], order_by: str) -> Column:
    window = Window.partitionBy(*keys).orderBy(order_by)
    return F.sum(WEIGHT).over(window.rowsBetween(Window.unboundedPreceding, frame_end))


def _with_cumulative_weights(
    histogram: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    return histogram.withColumns(
        {
            RUNNING_WEIGHT: _cumulative_weight(Window.currentRow, keys, order_by),
            TOTAL_WEIGHT: _cumulative_weight(Window.unboundedFollowing, keys, order_by),
        }
    )


def _with_cumulative_weights_by_bucket(
    histogram: DataFrame, buckets: DataFrame, keys: Sequence[str], wanted: Column
) -> DataFrame:
    """Compute cumulative weights across buckets, then within the buckets matching ``wanted``."""
    bucket_keys = [*keys, _BUCKET]
    preceding_weight = (F.col(RUNNING_WEIGHT) - F.col(WEIGHT)).alias("_before")
    offsets = (
        _with_cumulative_weights(buckets, keys, _BUCKET)
        .filter(wanted)
        .select(*bucket_keys, preceding_weight, TOTAL_WEIGHT)
    )
    matched_values = lookup_join(
        _with_bucket(histogram), offsets, bucket_keys, "inner", nulls_match=True
    )
    running_weight = F.col("_before") + _cumulative_weight(
        Window.currentRow, bucket_keys, VALUE
    )
    return matched_values.withColumn(RUNNING_WEIGHT, running_weight).drop(
        _BUCKET, "_before"
    )


def _percentile_position(percent: float) -> Column:
    """Return a percentile's position scaled by 100, which is exact for an integer ``percent``."""
    return (F.col(TOTAL_WEIGHT) - 1) * percent


def _is_percentile_bound(percent: float) -> Column:
    """Return whether a cumulative histogram row holds a percentile's lower or upper bound."""
    position = _percentile_position(percent)
    scaled_running_weight = F.col(RUNNING_WEIGHT) * 100
    return (scaled_running_weight > position) & (
        scaled_running_weight - F.col(WEIGHT) * 100 < position + 100
    )


def _interpolate_percentiles(
    cumulative_histogram: DataFrame, keys: Sequence[str], percents: Mapping[str, float]
) -> DataFrame:
    def interpolate(percent: float) -> Column:
        position = _percentile_position(percent)
        scaled_running_weight = F.col(RUNNING_WEIGHT) * 100
        lower = F.min(F.when(scaled_running_weight > position, F.col(VALUE))).cast(
            "double"
        )
        upper = F.min(
            F.when(scaled_running_weight >= position + 100, F.col(VALUE))
        ).cast("double")
        return lower + (upper - lower) * (position % 100) / 100

    percentiles = {name: interpolate(percent) for name, percent in percents.items()}
    summary = grouped_summary(
        cumulative_histogram, [*keys, TOTAL_WEIGHT], **percentiles
    )
    return summary.select(*keys, *percents, TOTAL_WEIGHT)
