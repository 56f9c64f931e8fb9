"""An LSM-style index of line hashes, stored as levels of sorted runs on shared storage.

A run is a Parquet table of ``line_hash`` and ``owner``, bucketed and sorted by hash. Each batch is
deduplicated against every run with a sort-merge anti join, which shuffles the batch once and never
shuffles the runs. The remaining entries are written as a level 0 run. When a level reaches
``fanout`` runs, they are compacted into one run at the next level. The run count and write
amplification therefore grow logarithmically with the number of batches.

Runs are immutable, are never deleted, and become visible only once Spark writes ``_SUCCESS``, so an
interrupted job can safely retry its batch. Concurrent writers are not supported.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.sources.files import Folder

_RUN_FOLDER = re.compile(r"level(\d+)-batches(\d+)to(\d+)-buckets(\d+)-[0-9a-f]+")


class IndexRun(NamedTuple):
    """Metadata for a sorted run covering batches ``first`` to ``last``, inclusive."""

    level: int
    first: int
    last: int
    buckets: int
    folder: str


class LineIndex:
    """Maps each line hash to its owner: the largest id with that line in its earliest batch."""

    def __init__(self, spark: SparkSession, location: str, fanout: int = 4) -> None:
        if fanout < 2:
            raise ValueError("fanout must be at least 2")
        self._spark = spark
        self._location = location
        self._fanout = fanout

    def runs(self) -> list[IndexRun]:
        """List the committed runs that have not been superseded by compaction, oldest first."""
        folder = Folder(self._spark, self._location)
        committed_runs = [
            IndexRun(*map(int, match.groups()), name)
            for name in folder.names()
            if (match := _RUN_FOLDER.fullmatch(name)) and folder.has(f"{name}/_SUCCESS")
        ]
        active_runs: list[IndexRun] = []
        for run in sorted(committed_runs, key=lambda run: (run.first, -run.last)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``line_hash`` and ``doc_id`` rows. Existing entries keep their owner.

        The first batch fixes the bucket count at the session's ``spark.sql.shuffle.partitions``.
        """
        runs = self.runs()
        n_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        batch_id, n_buckets = (
            (runs[-1].last + 1, runs[-1].buckets) if runs else (0, n_partitions)
        )
        new_entries = lines.groupBy("line_hash").agg(F.max("doc_id").alias("owner"))
        for run in runs:
            new_entries = new_entries.join(
                self._read(run).hint("merge"), "line_hash", "anti"
            )
        self._write(new_entries, 0, batch_id, batch_id, n_buckets)
        self._compact()

    def entries(self) -> DataFrame:
        """Return every ``line_hash`` with its ``owner``. Requires at least one added batch."""
        return reduce(DataFrame.union, map(self._read, self.runs()))

    def _compact(self) -> None:
        while len(latest_runs := self.runs()[-self._fanout :]) == self._fanout:
            first_run = latest_runs[0]
            last_run = latest_runs[-1]
            if first_run.level != last_run.level:
                break
            paths = (f"{self._location}/{run.folder}" for run in latest_runs)
            merged = self._spark.read.schema("line_hash binary, owner long").parquet(
                *paths
            )
            self._write(
                merged,
                first_run.level + 1,
                first_run.first,
                last_run.last,
                first_run.buckets,
            )

    def _write(
        self,
        entries: DataFrame,
        level: int,
        first_batch: int,
        last_batch: int,
        n_buckets: int,
    ) -> None:
        folder = f"level{level}-batches{first_batch}to{last_batch}-buckets{n_buckets}-{uuid.uuid4().hex}"
        writer = entries.repartition(n_buckets, "line_hash").write
        writer = writer.bucketBy(n_buckets, "line_hash").sortBy("line_hash")
        with self._passing_name() as table:
            writer.saveAsTable(
                table, format="parquet", path=f"{self._location}/{folder}"
            )

    def _read(self, run: IndexRun) -> DataFrame:
        path = f"{self._location}/{run.folder}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        with self._passing_name() as table:
            self._spark.sql(
                f"CREATE TABLE {table} (line_hash binary, owner long) USING parquet "
                f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {run.buckets} BUCKETS "
                f"LOCATION '{path}'"
            )
            return self._spark.table(table)

    @contextmanager
    def _passing_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark supports bucketing only for catalog tables. Dropping an external table keeps its files.
        """
        table = f"line_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")
