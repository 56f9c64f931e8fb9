"""A merge-on-read table with one row per key, updated incrementally by numbered batches.

The table is partitioned by a hash of some key columns or by day. Each batch writes a change set,
sorted by key, to the affected partitions, and key lookups scan only the matching partitions. A
partition that has accumulated many change sets is compacted by the next batch that writes to it,
so compaction never requires a full table rewrite.

    <table>/v00000007-3fa9c2d1/_part=12/part-*.parquet
    <table>/v00000007-3fa9c2d1/_state.json
"""

import json
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.operators.joins import Lookup
from forecourt.operators.ranking import first_per_group
from forecourt.scratch import checkpoint
from forecourt.sources.files import Folder
from forecourt.sources.tables import VersionedFolder

_PARTITION_COLUMN = "_part"
_STATE_FILE = "_state.json"

# Takes the table's bucket count and returns a partition expression over some of its key columns.
Partitioner = Callable[[int], Column]


def partition_by_hash(*columns: str) -> Partitioner:
    """Partition by hash. The first batch fixes the bucket count at the shuffle partition count."""
    return lambda num_buckets: F.pmod(F.xxhash64(*columns), F.lit(num_buckets))


def partition_by_day(column: str) -> Partitioner:
    """Partition by the value of a date column."""
    return lambda _: F.coalesce(F.unix_date(column), F.lit(0))


class BatchOrderError(Exception):
    """Raised when an unapplied batch arrives after a later batch has been applied."""


class _TableState(NamedTuple):
    """Table metadata after a batch: version directories per partition and applied batch ranges."""

    buckets: int
    parts: dict[str, list[str]]
    applied: list[list[int]]


class KeyedTable(VersionedFolder):
    """Reads the latest row per key from at most ``most_change_sets`` change sets per partition."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        keys: Sequence[str],
        partitioner: Partitioner | None = None,
        most_change_sets: int = 16,
    ) -> None:
        super().__init__(spark, location)
        self.keys = list(keys)
        self.columns = StructType.fromDDL(schema).names
        self._layout = partitioner or partition_by_hash(*keys)
        self._most_change_sets = most_change_sets
        self._stored_schema = StructType.fromDDL(
            f"{schema}, _deleted boolean, _batch bigint"
        )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch was applied. Raise if it was not, but a later batch was."""
        applied = self._state().applied
        if any(first <= batch_id <= last for first, last in applied):
            return True
        if applied and batch_id < (latest := applied[-1][1]):
            raise BatchOrderError(
                f"batch {batch_id} comes after batch {latest} at {self.location}"
            )
        return False

    def apply(
        self, batch_id: int, upserts: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Delete the keys in ``deletes``, then upsert the rows in ``upserts``.

        Batch IDs must increase but may have gaps. Reapplying a batch is a no-op.
        """
        if self.has_batch(batch_id):
            return
        state = self._state()
        changes_df = upserts.select(*self.columns, F.lit(False).alias("_deleted"))
        if deletes is not None:
            tombstones_df = deletes.select(*self.keys, F.lit(True).alias("_deleted"))
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        changes_df = changes_df.withColumn("_batch", F.lit(batch_id)).to(
            self._stored_schema
        )

        to_compact = {
            partition
            for partition, change_sets in state.parts.items()
            if len(change_sets) >= self._most_change_sets
        }
        if to_compact:
            changes_df = checkpoint(changes_df)
            to_compact &= self._parts_of(changes_df, state)
            changes_df = changes_df.unionByName(
                self._newest(self._stored(to_compact, state))
            )

        partitioned_df = changes_df.withColumn(
            _PARTITION_COLUMN, self._layout(state.buckets)
        ).hint("rebalance", _PARTITION_COLUMN)
        version_dir = self.draft(
            batch_id,
            partitioned_df.sortWithinPartitions(_PARTITION_COLUMN, *self.keys),
            [_PARTITION_COLUMN],
        ).name
        new_state = self._advance(state, batch_id, version_dir, rewritten=to_compact)
        self.folder.create_file(
            f"{version_dir}/{_STATE_FILE}", json.dumps(new_state._asdict())
        )
        self.publish(version_dir)

    def read(
        self, *, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally as it was ``before`` a given batch.

        ``matching`` holds values for a subset of the key columns, which must include those used by
        the partitioner. Only matching rows are returned, and all other partitions are pruned.
        """
        state = self._state(before)
        if matching is None or not state.parts:
            return self._newest(self._stored(state.parts, state)).select(self.columns)
        keys_df = matching.to(
            StructType([self._stored_schema[name] for name in matching.columns])
        )
        key_lookup = Lookup(keys_df.distinct(), matching.columns)
        changes_df = self._stored(self._parts_of(key_lookup.rows, state), state)
        return self._newest(key_lookup.join(changes_df, "semi")).select(self.columns)

    def live_folders(self) -> list[str]:
        """List the directories of the last two states, since a restart may need the earlier one."""
        live_dirs = set()
        for batch_id, version_dir in sorted(self.versions().items())[-2:]:
            live_dirs.update(
                [version_dir], *self._state(before=batch_id + 1).parts.values()
            )
        return sorted(live_dirs)

    def _state(self, before: int | None = None) -> _TableState:
        versions = self.versions()
        batch_ids = [
            batch_id for batch_id in versions if before is None or batch_id < before
        ]
        if not batch_ids:
            return _TableState(
                int(self.spark.conf.get("spark.sql.shuffle.partitions")), {}, []
            )
        latest_dir = versions[max(batch_ids)]
        return _TableState(
            **json.loads(self.folder.read_file(f"{latest_dir}/{_STATE_FILE}"))
        )

    def _advance(
        self, state: _TableState, batch_id: int, version_dir: str, rewritten: set[str]
    ) -> _TableState:
        partitions = {
            partition: change_sets
            for partition, change_sets in state.parts.items()
            if partition not in rewritten
        }
        for partition in Folder(self.spark, f"{self.location}/{version_dir}").names():
            if partition.startswith(f"{_PARTITION_COLUMN}="):
                partitions[partition] = [*partitions.get(partition, []), version_dir]
        applied = [*state.applied, [batch_id, batch_id]]
        if state.applied and state.applied[-1][1] + 1 == batch_id:
            applied[-2:] = [[state.applied[-1][0], batch_id]]
        return _TableState(state.buckets, partitions, applied)

    def _parts_of(self, df: DataFrame, state: _TableState) -> set[str]:
        partitions = df.select(self._layout(state.buckets)).distinct().collect()
        return {f"{_PARTITION_COLUMN}={partition}" for (partition,) in partitions}

    def _stored(self, partitions: Iterable[str], state: _TableState) -> DataFrame:
        partition_dirs = (
            f"{version_dir}/{partition}"
            for partition in partitions
            for version_dir in state.parts.get(partition, ())
        )
        return self.read_folders(partition_dirs, self._stored_schema)

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        latest_df = first_per_group(
            changes_df, self.keys, [F.desc("_batch"), F.asc("_deleted")]
        )
        return latest_df.filter(~F.col("_deleted"))
