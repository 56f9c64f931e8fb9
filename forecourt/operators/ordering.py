"""Global row numbering and lag/lead without a single-partition window."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.packing import pack_texts, unpack_texts
from forecourt.operators.rows import alias_columns
from forecourt.scratch import checkpoint

SLICE = "_slice"
_BLOCK_ROWS = 4096
# Rows take several times more space during a sort than in a compressed file.
_SLICES_PER_SPLIT = 4


def estimate_slice_count(frame: DataFrame) -> int:
    """Estimate a fixed partition count for sorting ``frame``, based on its input splits.

    Use this when many rows may be identical. They compress so well that adaptive query execution,
    which uses compressed sizes, would coalesce their partitions into one task. There is at least
    one partition per input split, so partition size does not grow with the table if
    ``spark.sql.shuffle.partitions`` is too low.
    """
    input_splits = frame.rdd.getNumPartitions()
    shuffle_partitions = int(
        frame.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return max(
        1, input_splits, min(shuffle_partitions, _SLICES_PER_SPLIT * input_splits)
    )


def range_slices(
    frame: DataFrame,
    order_by: Sequence[str],
    slices: int | None = None,
    short_texts: Sequence[str] = (),
) -> DataFrame:
    """Sort a table into balanced range partitions and add the partition id as ``SLICE``.

    The input partition id is the last range key, so even large runs of identical rows are split.
    Range boundaries are sampled, so use the result only once or checkpoint it. Up to nine
    ``short_texts`` columns are packed into one value for the shuffle, which only affects its size.
    """
    partition_count_args = [slices] if slices else []
    columns = {name: F.col(name) for name in frame.columns} | unpack_texts(short_texts)
    if short_texts:
        frame = frame.select(*pack_texts(short_texts), "*").drop(*short_texts)
    return (
        frame.withColumn(SLICE, F.spark_partition_id())
        .repartitionByRange(
            *partition_count_args,
            *(columns.get(name, name) for name in order_by),
            SLICE
        )
        .select(*alias_columns(columns))
        .sortWithinPartitions(*order_by)
        .withColumn(SLICE, F.spark_partition_id())
    )


def assign_row_id(
    frame: DataFrame,
    order_by: Sequence[str],
    name: str,
    select: Sequence[Column | str] | None = None,
    slices: int | None = None,
    short_texts: Sequence[str] = (),
) -> DataFrame:
    """Assign consecutive row ids from 1 to N, ascending by ``order_by`` with nulls first.

    The table is sorted once and checkpointed, so the ids are stable even if executors are lost.
    Only one count per partition is collected. The result is ordered by id and contains the id
    followed by ``select`` (default: all columns); selecting fewer columns shrinks the checkpoint.
    """
    monotonic_id = F.monotonically_increasing_id().alias("_serial")
    columns = frame.columns if select is None else select
    sorted_frame = range_slices(frame, order_by, slices, short_texts)
    return _assign_global_ids(
        checkpoint(sorted_frame.select(SLICE, monotonic_id, *columns)), name
    )


def filter_and_renumber(frame: DataFrame, name: str, kept: Column) -> DataFrame:
    """Filter the output of ``assign_row_id`` by ``kept`` and reassign consecutive ids.

    The existing checkpoint fixes the partitioning and order, so no new sort or write is needed.
    """
    position_cols = F.spark_partition_id().alias(
        SLICE
    ), F.monotonically_increasing_id().alias("_serial")
    return _assign_global_ids(
        frame.filter(kept).select(*position_cols, "*").drop(name), name
    )


def _assign_global_ids(frame: DataFrame, name: str) -> DataFrame:
    """Replace the first two columns, ``SLICE`` and ``_serial``, with a consecutive global id."""
    partition_stats = sorted(
        frame.groupBy(SLICE).agg(F.count("*"), F.min("_serial")).collect()
    )
    offsets = [0] * (partition_stats[-1][SLICE] + 1 if partition_stats else 1)
    next_id = 1
    for partition_id, row_count, min_monotonic_id in partition_stats:
        offsets[partition_id] = next_id - min_monotonic_id
        next_id += row_count

    # Pass the offsets as one JSON literal to avoid a JVM call per partition.
    offset = F.get(F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), SLICE)
    return frame.select((F.col("_serial") + offset).alias(name), *frame.columns[2:])


def with_lag_lead(
    frame: DataFrame, row_id_col: str, value: Column, **offsets: int
) -> DataFrame:
    """Add a column of ``value`` per offset: ``previous=-1`` is a lag, ``following=1`` a lead.

    ``row_id_col`` must hold consecutive ids, as from ``assign_row_id``. Rows are windowed in small
    blocks of consecutive ids; rows near a block boundary are replicated to the adjacent block.
    """
    max_offset = max(abs(offset) for offset in offsets.values())
    block_size = max(_BLOCK_ROWS, max_offset)

    def get_block_id(offset: int) -> Column:
        return F.floor((F.col(row_id_col) + offset) / block_size)

    block_window = Window.partitionBy("_block").orderBy(row_id_col)
    lag_lead_cols = {
        name: (F.lead(value, offset) if offset > 0 else F.lag(value, -offset)).over(
            block_window
        )
        for name, offset in offsets.items()
    }
    return (
        frame.withColumn(
            "_block",
            F.explode(F.sequence(get_block_id(-max_offset), get_block_id(max_offset))),
        )
        .withColumns(lag_lead_cols)
        .filter(F.col("_block") == get_block_id(0))
        .drop("_block")
    )
