"""Shared streaming job infrastructure: file source, checkpointing and query lifecycle."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from forecourt.rules import DEFAULT_RULES, Rules
from forecourt.schema import FEED_SCHEMA
from forecourt.scratch import checkpoint
from forecourt.session import clone_session
from forecourt.sources.files import Folder
from forecourt.sources.keyed import KeyedTable, Partitioner

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_POLL_SECONDS = 1


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a streaming job.

    Without a ``trigger_interval``, the job processes all available files and stops.
    ``state_partitions`` defaults to the session's shuffle partitions and is fixed by the first run.
    """

    trigger_interval: str | None = None
    files_per_batch: int | None = None
    state_partitions: int | None = None


DEFAULT_OPTIONS = StreamOptions()


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoints under one shared storage location.

    Rerunning the job with the same location resumes from its checkpoints.
    """

    input_schema: ClassVar[str] = FEED_SCHEMA

    def __init__(
        self, spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self.rules = rules

    @abstractmethod
    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return one writer per sink, by name. Names identify checkpoints and must never change."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the current contents of the job's main output table."""

    def run(self, landing_dir: str, options: StreamOptions = DEFAULT_OPTIONS) -> None:
        """Process the Parquet files under ``landing_dir``. If one query fails, all are stopped."""
        queries: list[StreamingQuery] = []
        try:
            for name, writer in self.writers(self._read(landing_dir, options)).items():
                queries.append(self._start(name, writer, options))
            running = list(queries)
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            for query in queries:
                query.stop()

    def keyed_table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str],
        partitioner: Partitioner | None = None,
    ) -> KeyedTable:
        """Return a ``KeyedTable`` under the job's location."""
        return KeyedTable(
            self.spark, f"{self.location}/{name}", schema, keys, partitioner
        )

    def append_to(self, name: str, df: DataFrame) -> DataStreamWriter:
        """Return a writer that appends each row to the named table exactly once."""
        return df.writeStream.format("parquet").option(
            "path", f"{self.location}/{name}"
        )

    def read_appended(self, name: str) -> DataFrame:
        """Read the committed batches of a table written by ``append_to``."""
        return self.spark.read.parquet(f"{self.location}/{name}")

    def _read(self, landing_dir: str, options: StreamOptions) -> DataFrame:
        # A streaming query inherits its configuration from its source's session.
        settings = dict(_STATE_SETTINGS)
        if options.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
        reader = clone_session(self.spark, settings).readStream.schema(
            self.input_schema
        )
        # The default maxFileAge would skip files much older than the newest one seen.
        reader = reader.options(recursiveFileLookup=True, maxFileAge="36500d")
        if options.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", options.files_per_batch)
        return reader.parquet(landing_dir)

    def _start(
        self, name: str, writer: DataStreamWriter, options: StreamOptions
    ) -> StreamingQuery:
        # If the checkpoint is lost, batch IDs restart at 0 and the tables would skip those batches.
        folder = Folder(self.spark, self.location)
        start_marker = f"_started/{name}"
        if folder.has(start_marker) and not folder.has(f"_progress/{name}/metadata"):
            raise RuntimeError(
                f"the progress of {name} is lost; restore it or use a new location"
            )
        writer = writer.option(
            "checkpointLocation", f"{self.location}/_progress/{name}"
        )
        if options.trigger_interval:
            query = writer.trigger(processingTime=options.trigger_interval).start()
        else:
            query = writer.trigger(availableNow=True).start()
        if not folder.has(start_marker):
            folder.create_file(start_marker, query.id)
        return query


def upsert_into(table: KeyedTable, aggregated_df: DataFrame) -> DataStreamWriter:
    """Return a writer that upserts only the groups updated by each micro-batch into ``table``."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialise the batch to commit its streaming state, even if the table already applied it.
        table.apply(batch_id, checkpoint(batch_df))

    return aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
