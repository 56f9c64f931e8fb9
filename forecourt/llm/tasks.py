"""Apply Python functions to text in Spark tasks, using Arrow batches and bounded memory.

Text is passed as UTF-8 bytes, with nulls converted to empty bytes. A task processes one chunk at a
time, so it needs memory for ``CHUNK_BYTES`` of text or its longest document, whichever is larger.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from forecourt.llm.documents import text_or_empty

CHUNK_BYTES = 4 * 1024 * 1024


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to the non-null binary input that this module's functions expect."""
    return text_or_empty(column).cast("binary").alias(column)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices with total size at most ``limit``. An oversized element gets its own slice."""
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            np.searchsorted(ends, ends[start] - sizes[start] + limit, "right"),
        )
        yield slice(start, stop)
        start = stop


def make_chunk_udf(
    return_type: str, func: Callable[..., Sequence]
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that maps a list of texts to one result per text.

    Additional columns are passed as additional lists. Return struct values as tuples.
    """
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [
            pa.array(func(*chunk), arrow_type) for chunk in _iter_chunks(columns)
        ]
        return pa.concat_arrays(results or [pa.array([], arrow_type)])

    return F.arrow_udf(process_batch, data_type)


def make_text_udf(return_type: str, func: Callable[..., Any]) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that takes one row's text and any additional values."""
    return make_chunk_udf(return_type, lambda *columns: list(map(func, *columns)))


def map_chunks(
    df: DataFrame,
    output_schema: str,
    func: Callable[[Iterator[list[list]]], Iterable[Sequence]],
) -> DataFrame:
    """Map each partition's chunks to any number of rows, which ``func`` yields in columnar form.

    The first column of ``df`` must contain the text. Each chunk has one list per column.
    """
    arrow_schema = to_arrow_schema(DataType.fromDDL(output_schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in _iter_chunks(batch.columns))
        for columns in func(chunks):
            yield pa.record_batch(list(columns), arrow_schema)

    return df.mapInArrow(process_partition, output_schema)


def _iter_chunks(columns: Sequence[pa.Array]) -> Iterator[list[list]]:
    for row_slice in bounded_slices(
        pc.binary_length(columns[0]).to_numpy(), CHUNK_BYTES
    ):
        yield [column[row_slice].to_pylist() for column in columns]


def broadcast(spark: SparkSession, value: Any) -> Broadcast:
    """Broadcast an object of bounded size, along with its code, once to each Python worker."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Unpickles as the wrapped value. Spark's default broadcast pickles classes by reference."""

    def __init__(self, value: Any) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)
