"""Find duplicate hashes in a corpus where nearly all hashes are unique.

One Spark row per hash would cost several times the size of the hash. Instead, each task partitions
its hashes into buckets and shuffles each bucket's records as one packed value. Buckets are then
sorted in NumPy, and only duplicate hashes become rows. The bucket count scales with the corpus to
keep bucket size bounded. Two occurrences are enough to detect a duplicate, so a chunk sends at most
two to the hash's bucket and spreads the surplus evenly over all buckets, avoiding hot-key skew.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from forecourt.llm.tasks import map_chunks
from forecourt.llm.words import duplicate_mask

_HASHES_PER_BUCKET = 1_500_000
_PACKED_SCHEMA = "bucket int, n_surplus long, records binary"


def recurring_hashes(
    texts: DataFrame,
    hash_fn: Callable[[bytes], Sequence[np.ndarray]],
    expected_hashes: float,
    details: Sequence[str] = (),
) -> DataFrame:
    """Return ``hash``, ``owner`` and ``details`` for every occurrence of a duplicate hash.

    ``texts`` has two columns: the text as bytes and its non-null integer owner id.
    ``hash_fn`` returns a text's 64-bit hashes, followed by one integer array per detail column.
    ``expected_hashes`` is only used to size the buckets and does not affect the result.
    """
    return _filter_hashes(texts, hash_fn, expected_hashes, details, recurring=True)


def singleton_hashes(
    texts: DataFrame,
    hash_fn: Callable[[bytes], Sequence[np.ndarray]],
    expected_hashes: float,
) -> DataFrame:
    """Return ``hash`` and ``owner`` for hashes that occur only once. See ``recurring_hashes``."""
    return _filter_hashes(texts, hash_fn, expected_hashes, (), recurring=False)


def _filter_hashes(
    texts: DataFrame,
    hash_fn: Callable[[bytes], Sequence[np.ndarray]],
    expected_hashes: float,
    details: Sequence[str],
    *,
    recurring: bool,
) -> DataFrame:
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(n_partitions, math.ceil(expected_hashes / _HASHES_PER_BUCKET))
    column_names = ["hash", "owner", *details]

    def pack_chunks(chunks: Iterator[list[list]]) -> Iterator[tuple]:
        for chunk_texts, owner_ids in chunks:
            hashes, *detail_arrays = zip(*map(hash_fn, chunk_texts), strict=True)
            columns = [
                np.concatenate(hashes).view(np.int64),
                np.repeat(
                    np.array(owner_ids, np.int64),
                    [len(text_hashes) for text_hashes in hashes],
                ),
                *map(np.concatenate, detail_arrays),
            ]
            yield _pack_buckets(np.column_stack(columns), n_buckets)

    def process_bucket(packed_table: pa.Table) -> pa.Table:
        return pa.table(
            list(_filter_bucket(packed_table, len(column_names), recurring).T),
            column_names,
        )

    # Sort deterministically so a retried task produces the same chunks and surplus records.
    sorted_df = texts.sortWithinPartitions(*reversed(texts.columns))
    packed_df = map_chunks(sorted_df, _PACKED_SCHEMA, pack_chunks).repartitionById(
        n_partitions, "bucket"
    )
    output_schema = ", ".join(f"{name} long" for name in column_names)
    return packed_df.groupBy("bucket").applyInArrow(process_bucket, output_schema)


def _pack_buckets(
    records: np.ndarray, buckets: int
) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Serialize records by bucket, with surplus records first and the rest in input order."""
    hashes = records[:, 0]
    hash_order = np.argsort(hashes)
    sorted_hashes = hashes[hash_order]
    surplus_idx = hash_order[2:][sorted_hashes[2:] == sorted_hashes[:-2]]

    slots = 2 * (hashes % buckets) + 1
    slots[surplus_idx] = 2 * (
        (hashes[surplus_idx] + np.arange(len(surplus_idx))) % buckets
    )
    slot_order = np.argsort(
        slots.astype(np.min_scalar_type(2 * buckets)), kind="stable"
    )
    counts = np.bincount(slots, minlength=2 * buckets).reshape(buckets, 2)
    bucket_ids = np.flatnonzero(counts.any(axis=1))
    parts = np.split(records[slot_order], np.cumsum(counts[bucket_ids].sum(axis=1)))[
        :-1
    ]
    return (
        bucket_ids.astype(np.int32),
        counts[bucket_ids, 0],
        [part.tobytes() for part in parts],
    )


def _filter_bucket(
    packed_table: pa.Table, n_columns: int, recurring: bool
) -> np.ndarray:
    """Return a bucket's records with duplicate hashes if ``recurring``, else with unique hashes."""
    parts = [
        np.frombuffer(payload, np.int64)
        for payload in packed_table["records"].to_pylist()
    ]
    offsets = packed_table["n_surplus"].to_numpy() * n_columns
    splits = [
        (part[:offset], part[offset:])
        for part, offset in zip(parts, offsets, strict=True)
    ]
    surplus, records = (
        np.concatenate(arrays).reshape(-1, n_columns) for arrays in zip(*splits)
    )
    hash_order = np.argsort(records[:, 0])
    is_duplicate = duplicate_mask(records[hash_order, 0])
    if recurring:
        return np.concatenate([surplus, records[hash_order[is_duplicate]]])
    return records[hash_order[~is_duplicate]]
