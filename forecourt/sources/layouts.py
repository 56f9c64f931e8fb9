"""Table layouts that enable partition pruning and data skipping."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.sources.tables import Check, Table

_BUCKET_COLUMN = "key_bucket"
_NUM_BUCKETS = 32


def cluster_by_range(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows so each output file covers a narrow range of ``order_by``.

    Filters on those columns can then skip files using Parquet min/max statistics.
    """
    return df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)


def write_clustered(
    df: DataFrame, table: Table, order_by: Sequence[str], check: Check | None = None
) -> DataFrame:
    """Overwrite ``table`` with ``df``, clustered by ``order_by``."""
    return table.replace(cluster_by_range(df, order_by), check=check)


def write_partitioned(df: DataFrame, table: Table, column: str) -> DataFrame:
    """Overwrite ``table`` with ``df``, partitioned by a low-cardinality column."""
    return table.replace(df, partition_by=[column])


def write_bucketed(
    df: DataFrame, table: Table, keys: Sequence[str], id_column: str
) -> DataFrame:
    """Overwrite ``table`` with ``df``, bucketed by ``keys``.

    Each group is hashed to one of a fixed number of directories, so arbitrary text never ends up
    in a path. Rows are sorted by key within a bucket; ``id_column`` lets a large group span several
    files instead of being written by a single task.
    """
    clustered_df = cluster_by_range(
        df.withColumn(_BUCKET_COLUMN, _bucket_id(keys)),
        [_BUCKET_COLUMN, *keys, id_column],
    )
    return table.replace(clustered_df, partition_by=[_BUCKET_COLUMN]).drop(
        _BUCKET_COLUMN
    )


def read_bucketed_group(table: Table, key_values: Mapping[str, object]) -> DataFrame:
    """Read one group, scanning only its bucket. ``key_values`` must use the writer's key order."""
    df = table.read()
    literals = {
        key: F.lit(value).cast(df.schema[key].dataType)
        for key, value in key_values.items()
    }
    df = df.filter(F.col(_BUCKET_COLUMN) == _bucket_id(list(literals.values())))
    for key, value in literals.items():
        df = df.filter(F.col(key).eqNullSafe(value))
    return df.drop(_BUCKET_COLUMN)


def _bucket_id(keys: Sequence[Column | str]) -> Column:
    return F.pmod(F.hash(*keys), F.lit(_NUM_BUCKETS))
