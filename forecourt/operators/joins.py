"""Skew-resistant joins between a large table and a lookup table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from forecourt.operators.rows import unused_column_name
from forecourt.operators.skew import find_hot_groups
from forecourt.scratch import checkpoint

BROADCAST_LIMIT_SETTING = "spark.forecourt.broadcastLimitBytes"
_DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# Maximum number of hot keys to broadcast. Above this limit, or for a streaming fact table whose
# keys cannot be counted, every key gets the same number of salts.
_MOST_LISTED_KEYS = 250_000
_UNIFORM_SALTS = 16
_BYTES_PER_FIELD = 8


class Lookup:
    """A lookup table with few rows per key, for joining to potentially skewed fact tables.

    The table is checkpointed and sized once. If it fits the broadcast limit, it is broadcast to
    avoid shuffling the facts. Otherwise, a salted sort-merge join spreads hot keys across tasks.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], *, nulls_match: bool = False
    ) -> None:
        self.rows = checkpoint(rows)
        self.keys = list(keys)
        self.nulls_match = nulls_match
        self.is_broadcast = fits_broadcast(self.rows)

    def join(self, facts: DataFrame, how: str = "left") -> DataFrame:
        """Join ``facts`` to the lookup; ``how`` is ``left``, ``inner``, ``semi`` or ``anti``."""
        if self.is_broadcast:
            lookup = F.broadcast(self.rows)
            return join_on(facts, lookup, self.keys, how, nulls_match=self.nulls_match)

        salt_col, salt_count_col = (
            unused_column_name(facts, name) for name in ("_salt", "_salts")
        )
        facts, lookup = self._with_salt_counts(facts, salt_count_col)
        salt_count = F.coalesce(salt_count_col, F.lit(1))
        # Salt by input partition id rather than randomly, so a retried task gets the same salts.
        facts = facts.withColumn(salt_col, F.spark_partition_id() % salt_count)
        lookup = lookup.withColumn(
            salt_col, F.explode(F.sequence(F.lit(0), salt_count - 1))
        )
        join_keys = [*self.keys, salt_col]
        joined = join_on(
            facts, lookup.hint("merge"), join_keys, how, nulls_match=self.nulls_match
        )
        return joined.drop(salt_col, salt_count_col)

    def _with_salt_counts(
        self, facts: DataFrame, salt_count_col: str
    ) -> list[DataFrame]:
        """Add each key's salt count to both sides, at the cost of a scan of the fact keys."""
        sides = (facts, self.rows)
        if not facts.isStreaming:
            max_salts = 4 * int(
                facts.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            salt_count = (
                F.least("tasks", F.lit(max_salts)).cast("int").alias(salt_count_col)
            )
            hot_keys = checkpoint(
                find_hot_groups(facts, self.keys).select(*self.keys, salt_count)
            )
            if hot_keys.count() <= _MOST_LISTED_KEYS:
                hot_keys = F.broadcast(hot_keys)
                return [
                    join_on(side, hot_keys, self.keys, "left", nulls_match=True)
                    for side in sides
                ]
        return [
            side.withColumn(salt_count_col, F.lit(_UNIFORM_SALTS)) for side in sides
        ]


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``facts`` to ``lookup`` through a single-use ``Lookup``."""
    return Lookup(lookup, keys, nulls_match=nulls_match).join(facts, how)


def with_group_size(frame: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add the group's row count to each row without a window. The count is null if any key is."""
    return lookup_join(frame, frame.groupBy(*keys).agg(F.count("*").alias(name)), keys)


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join on columns with the same name, preserving the left side's keys and column order."""
    right_key_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        (
            F.col(key).eqNullSafe(F.col(right_key))
            if nulls_match
            else F.col(key) == F.col(right_key)
        )
        for key, right_key in right_key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_key_aliases), conditions, how).drop(
        *right_key_aliases.values()
    )


def fits_broadcast(frame: DataFrame) -> bool:
    """Check if a stored or checkpointed table's uncompressed size fits the broadcast limit."""
    row_bytes = sum(
        _size_in_bytes(F.col(field.name), field.dataType) for field in frame.schema
    )
    total_bytes = frame.agg(F.sum(row_bytes)).first()[0] or 0
    limit = frame.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(_DEFAULT_BROADCAST_LIMIT)
    )
    return total_bytes <= int(limit)


def _size_in_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate the size of a value within a row, in bytes."""
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = F.octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            _size_in_bytes(value[field.name], field.dataType) for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        payload_bytes = F.aggregate(
            value, F.lit(0), lambda acc, x: acc + _size_in_bytes(x, element_type)
        )
    else:
        return F.lit(_BYTES_PER_FIELD)
    return F.coalesce(payload_bytes, F.lit(0)) + _BYTES_PER_FIELD
