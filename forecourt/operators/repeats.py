"""Exact deduplication for batch and streaming DataFrames."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_rows(
    df: DataFrame, keys: Sequence[str], *, many_copies: bool = False
) -> DataFrame:
    """Drop duplicate rows, assuming rows with equal ``keys`` are equal in all columns.

    Streaming state stores only the keys. Spark shuffles all duplicates of a streaming row to one
    task, so ``many_copies`` adds map-side deduplication first, as Spark already does in batch mode.
    This requires a pass through Python, which is not worth the overhead for a few duplicates.
    """
    if not df.isStreaming:
        return df.distinct()
    if not many_copies:
        return df.dropDuplicates(list(keys))

    # Nested so that Spark serialises it by value; executors do not need this package installed.
    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(list(keys))
