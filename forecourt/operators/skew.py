"""Handle data skew by detecting and splitting groups that are too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.rows import alias_columns

HOT_GROUP_SETTING = "spark.forecourt.hotGroupRows"
_DEFAULT_HOT_GROUP_ROWS = 100_000
# One salt per bit of the 64-bit mask that records which salts a group's rows use.
_SALT_BUCKETS = 64
# Limits how much replication can grow a partition that was sized for the original rows.
_MAX_COPIES_WITHOUT_SHUFFLE = 8


def find_hot_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys of the hot groups and the number of ``tasks`` to spread each across."""
    num_tasks = F.ceil(F.count("*") / _get_hot_group_threshold(df)).alias("tasks")
    return df.groupBy(*keys).agg(num_tasks).filter(F.col("tasks") > 1)


def has_hot_group(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any group exceeds the hot group row threshold."""
    return find_hot_groups(df, keys).count() > 0


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column] | None = None,
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, keeping only the groups that satisfy ``having``.

    Acts as an unbounded window that scales to any number and size of groups, without a broadcast.
    Aggregates are computed first, then replicated only to the salts that the group's rows use, so
    small groups do not fan out. Adaptive query execution splits any salt that is still too large.
    Rows with a null key are dropped. ``df`` is read twice.
    """
    salted = df.withColumn("_salt", F.pmod(F.hash(*df.columns), F.lit(_SALT_BUCKETS)))
    group_totals = salted.groupBy(*keys).agg(
        F.bit_or(F.expr("shiftleft(1L, _salt)")).alias("_salts"),
        (F.lit(True) if having is None else having).alias("_wanted"),
        *alias_columns(aggregates or {}),
    )
    salted_totals = (
        group_totals.filter("_wanted")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1))))
        .filter(F.bit_get("_salts", "_salt") == 1)
        .drop("_salts", "_wanted")
    )
    joined = salted.join(salted_totals, [*keys, "_salt"])
    return joined.select(*df.columns, *(aggregates or {}))


def replicate_rows(df: DataFrame, count_column: str, index_column: str) -> DataFrame:
    """Replicate each row ``count_column`` times, numbering the copies from 0 in ``index_column``.

    Rows with few copies are not shuffled. The rest are first split into chunks of at most the hot
    group threshold and repartitioned, so no single task generates too many rows. ``df`` is read twice.
    """
    num_copies = F.col(count_column)
    start_index = F.col(index_column)
    chunk_size = _get_hot_group_threshold(df)
    low_fanout = df.filter(
        num_copies.between(1, _MAX_COPIES_WITHOUT_SHUFFLE)
    ).withColumn(index_column, F.lit(0))
    high_fanout = (
        df.filter(num_copies > _MAX_COPIES_WITHOUT_SHUFFLE)
        .withColumn(
            index_column,
            F.explode(F.sequence(F.lit(0), num_copies - 1, F.lit(chunk_size))),
        )
        .repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    )
    end_index = F.least(start_index + chunk_size, num_copies) - 1
    return low_fanout.union(high_fanout).withColumn(
        index_column, F.explode(F.sequence(start_index, end_index))
    )


def _get_hot_group_threshold(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(HOT_GROUP_SETTING, str(_DEFAULT_HOT_GROUP_ROWS))
    )
