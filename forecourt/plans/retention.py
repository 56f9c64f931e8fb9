"""Inspect warehouse storage and purge superseded data."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.plans.publishing import PUBLISHED_TABLES
from forecourt.plans.star_schema import FACT_TABLE
from forecourt.plans.warehouse import (
    BENCHMARK_TABLE,
    CHANGES_TABLE,
    CLEAN_TABLE,
    FLAG_LOOKUP_TABLE,
    LOADS_TABLE,
    OPPORTUNITY_TABLE,
    PEER_LOOKUP_TABLE,
    QUARANTINE_TABLE,
    REPORTS_FOLDER,
    Warehouse,
)
from forecourt.sources.csv_lines import LOADED
from forecourt.sources.files import Folder
from forecourt.sources.tables import VersionedFolder

_TABLES = (
    *PUBLISHED_TABLES,
    FACT_TABLE,
    QUARANTINE_TABLE,
    PEER_LOOKUP_TABLE,
    FLAG_LOOKUP_TABLE,
    CHANGES_TABLE,
)


def list_stored_tables(warehouse: Warehouse) -> list[VersionedFolder]:
    """Return only the warehouse tables and reports that the batch jobs maintain."""
    reports = Folder(warehouse.spark, f"{warehouse.location}/{REPORTS_FOLDER}").names()
    return [
        warehouse.loads(),
        *map(warehouse.table, _TABLES),
        *map(warehouse.report, reports),
    ]


def purge_superseded(warehouse: Warehouse) -> list[str]:
    """Delete this run's superseded versions, superseded loads and incomplete writes.

    Returns the deleted paths. The purge is idempotent and never changes live rows, even if it is
    interrupted. Call it only when no job is writing and the catalog points to the current versions.
    """
    return [path for table in list_stored_tables(warehouse) for path in table.purge()]


def describe_storage(warehouse: Warehouse) -> DataFrame:
    """Compare live row counts with the row counts across all stored files, from any run."""

    def describe_table(
        name: str, live_rows: DataFrame, path_substring: str = ""
    ) -> DataFrame:
        reader = warehouse.spark.read.schema("brand string").option(
            "recursiveFileLookup", True
        )
        all_rows = reader.parquet(f"{warehouse.location}/{name}")
        stored_rows = all_rows.filter(
            F.col("_metadata.file_path").contains(path_substring)
        )
        return live_rows.agg(
            F.count("*").alias("live_rows"),
            F.count_distinct("brand").alias("distinct_brands"),
        ).select(
            F.lit(name).alias("table_name"),
            "live_rows",
            stored_rows.agg(F.count("*")).scalar().alias("stored_rows"),
            "distinct_brands",
        )

    loads = describe_table(
        LOADS_TABLE, warehouse.loads().raw_listings(), f"/line_status={LOADED}/"
    )
    table_names = (CLEAN_TABLE, BENCHMARK_TABLE, OPPORTUNITY_TABLE)
    summaries = (
        describe_table(name, warehouse.table(name).read()) for name in table_names
    )
    return reduce(DataFrame.unionByName, summaries, loads)
