"""Load CSV files into the raw schema of 21 string columns."""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.aggregates import grouped_summary
from forecourt.operators.joins import lookup_join
from forecourt.schema import RAW_COLUMNS, RAW_SCHEMA
from forecourt.sources.csv_lines import (
    HEADER,
    LOADED,
    MALFORMED,
    SKIPPED,
    parse_csv_lines,
)
from forecourt.sources.csv_records import read_csv_records
from forecourt.sources.tables import VersionedFolder

_STORED_SCHEMA = (
    f"load_id bigint, file_id bigint, line_no bigint, line_text string, {RAW_SCHEMA}"
)
_MANIFEST_FILE = "_live_loads.json"
_FILE_LOAD_KEYS = ["file_id", "load_id"]


class CsvReadResult(NamedTuple):
    """Parsed ``listings``, plus ``malformed`` records with their file, line number and text."""

    listings: DataFrame
    malformed: DataFrame


def read_listings_csv(
    spark: SparkSession, path: str, encoding: str = "UTF-8"
) -> CsvReadResult:
    """Read standard CSV files using each file's own header. Only empty lines are skipped."""
    records = read_csv_records(spark, path, encoding)
    parsed = parse_csv_lines(records, RAW_COLUMNS, skip_headers=False)
    status = F.col("line_status")
    return CsvReadResult(
        parsed.filter(status == LOADED).select(*RAW_COLUMNS),
        parsed.filter(status == MALFORMED).select(records.columns),
    )


class CsvLoads(VersionedFolder):
    """Incrementally loaded raw listings table with a quarantine for malformed lines.

    Each load writes both in one step without modifying earlier loads. Each file is read from the
    latest load that contained it, so reloading a file replaces its rows in both. A load whose
    files have all been reloaded is obsolete and is no longer read.
    """

    def load(self, lines: DataFrame) -> None:
        """Load complete files from rows of ``file_id``, ``line_no`` and ``line_text``."""
        status = F.col("line_status")
        self._add(
            parse_csv_lines(lines, RAW_COLUMNS)
            .filter(status != SKIPPED)
            .select(
                F.col("file_id").cast("bigint"),
                F.col("line_no").cast("bigint"),
                F.when(status != LOADED, F.col("line_text")).alias("line_text"),
                *RAW_COLUMNS,
                status,
            )
        )

    def raw_listings(self) -> DataFrame:
        """Read the loaded rows with their source ``file_id``."""
        return self._current(LOADED).select("file_id", *RAW_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Read the malformed lines."""
        return self._current(MALFORMED).select("file_id", "line_no", "line_text")

    def live_folders(self) -> list[str]:
        """List the folders of the latest load and of any load holding a file's latest version."""
        latest_folders = super().live_folders()
        return (
            json.loads(self.folder.read_file(f"{latest_folders[0]}/{_MANIFEST_FILE}"))
            if latest_folders
            else []
        )

    def purge(self) -> list[str]:
        """Compact partially superseded loads into a new load, making them obsolete, then purge."""
        live_loads = self.live_folders()
        superseded_files = self._lines(HEADER, live_loads).join(
            self._last_loads(live_loads), _FILE_LOAD_KEYS, "anti"
        )
        if load_ids_to_compact := _collect_load_ids(superseded_files):
            header, loaded, malformed = (
                self._current(status).withColumn("line_status", F.lit(status))
                for status in (HEADER, LOADED, MALFORMED)
            )
            self._add(
                header.union(loaded)
                .union(malformed)
                .filter(F.col("load_id").isin(load_ids_to_compact))
            )
        return super().purge()

    def _add(self, lines: DataFrame) -> None:
        load_id = self.next_version()
        previous_loads = self.live_folders()
        versioned_lines = lines.withColumn("load_id", F.lit(load_id).cast("bigint"))
        draft_name = self.draft(
            load_id, versioned_lines, partition_by=["line_status"]
        ).name
        live_load_ids = (
            _collect_load_ids(self._last_loads([*previous_loads, draft_name]))
            if previous_loads
            else []
        )
        live_loads = [
            folder
            for version, folder in self.versions().items()
            if version in live_load_ids
        ]
        self.folder.create_file(
            f"{draft_name}/{_MANIFEST_FILE}", json.dumps([*live_loads, draft_name])
        )
        self.publish(draft_name)

    def _current(self, status: str) -> DataFrame:
        live_loads = self.live_folders()
        lines = self._lines(status, live_loads)
        return (
            lookup_join(lines, self._last_loads(live_loads), _FILE_LOAD_KEYS, "semi")
            if live_loads[1:]
            else lines
        )

    def _last_loads(self, loads: Sequence[str]) -> DataFrame:
        # Every file has a header line, so the headers record which loads contained it.
        return grouped_summary(
            self._lines(HEADER, loads), ["file_id"], load_id=F.max("load_id")
        )

    def _lines(self, status: str, loads: Sequence[str]) -> DataFrame:
        partition_paths = [f"{name}/line_status={status}" for name in loads]
        return self.read_folders(
            filter(self.folder.has, partition_paths), _STORED_SCHEMA
        )


def _collect_load_ids(df: DataFrame) -> list[int]:
    return [row.load_id for row in df.select("load_id").distinct().collect()]
