"""Pipeline job entry points. Each reads a data directory and writes to a new scratch location."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.checks import require_empty
from forecourt.plans import (
    benchmarks,
    changes,
    cleaning,
    opportunities,
    publishing,
    rebuild,
    retention,
    star_schema,
)
from forecourt.plans.csv_load import CsvLoads, read_listings_csv
from forecourt.plans.datasets import load_listings, load_numbered, load_scored_numbered
from forecourt.plans.warehouse import PEER_LOOKUP_COLUMNS, Warehouse
from forecourt.schema import LISTING_COLUMNS, OPPORTUNITY_COLUMNS
from forecourt.scratch import create_scratch_dir, checkpoint_to_parquet
from forecourt.sources.csv_records import CsvExport
from forecourt.sources.inputs import read_csv_lines, read_raw_listings

_OPPORTUNITY_INPUT = [name for name in OPPORTUNITY_COLUMNS if name in LISTING_COLUMNS]


def _create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, create_scratch_dir(spark, "warehouse"))


def rebuild_market_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full batch job and return reconciliation totals for its three output tables."""
    raw = read_raw_listings(spark, data_dir)
    return rebuild.rebuild_market_tables(raw, create_scratch_dir(spark, "warehouse"))


def load_listing_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the incoming CSV files as raw listings, quarantining malformed lines."""
    loads = CsvLoads(spark, create_scratch_dir(spark, "csv-loads"))
    loads.load(read_csv_lines(spark, data_dir))
    return loads.raw_listings()


def typed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw listings with standardized column names and types."""
    return cleaning.typed_listings(read_raw_listings(spark, data_dir))


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the clean table: valid, translated and segmented listings with IDs."""
    clean = cleaning.clean_listings(read_raw_listings(spark, data_dir))
    return _create_scratch_warehouse(spark).write_clean(clean)


def rejected_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows that fail a cleaning rule, with their rejection reasons."""
    return _create_scratch_warehouse(spark).write_quarantine(
        read_raw_listings(spark, data_dir)
    )


def peer_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and write exact price quartiles by brand, model and registration year."""
    quartiles = benchmarks.peer_price_percentiles(load_listings(spark, data_dir))
    return _create_scratch_warehouse(spark).write_benchmarks(quartiles)


def approx_peer_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each peer group's price quartiles from sketches."""
    return benchmarks.approx_peer_percentiles(load_listings(spark, data_dir))


def procurement_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the opportunity table, which flags listings priced below their peers."""
    clean = load_numbered(spark, data_dir, *_OPPORTUNITY_INPUT)
    quartiles = benchmarks.peer_price_percentiles(clean)
    return _create_scratch_warehouse(spark).write_opportunities(clean, quartiles)


def model_level_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each listing against all cars of its model, regardless of registration year."""
    clean = load_numbered(spark, data_dir, *_OPPORTUNITY_INPUT)
    return opportunities.model_level_opportunities(clean)


def pricing_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reporting star schema and list its dimension members."""
    clean = load_numbered(spark, data_dir, *_OPPORTUNITY_INPUT)
    warehouse = _create_scratch_warehouse(spark)
    star_schema.publish_star_schema(
        opportunities.procurement_opportunities(clean), warehouse
    )
    return star_schema.describe_star_schema(warehouse)


def peer_lookup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean listings bucketed by peer group for single-group lookups."""
    clean = load_numbered(spark, data_dir, *PEER_LOOKUP_COLUMNS)
    return _create_scratch_warehouse(spark).write_peer_lookup(clean)


def flagged_lookup_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scored listings partitioned by flag, and read back the underpriced ones."""
    warehouse = _create_scratch_warehouse(spark)
    warehouse.write_flag_lookup(load_scored_numbered(spark, data_dir, "listing_days"))
    return warehouse.read_flagged()


def publish_market_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish catalog tables from the CSV files, then from the snapshot, and summarize each run."""
    warehouse = _create_scratch_warehouse(spark)
    database = f"market_{uuid.uuid4().hex}"

    def publish_and_describe(run_number: int, raw: DataFrame) -> DataFrame:
        publishing.publish_market_catalog(raw, warehouse, database)
        summary = publishing.describe_catalog(spark, database)
        return checkpoint_to_parquet(
            summary.select(F.lit(run_number).alias("run_no"), "*")
        )

    first_run = publish_and_describe(1, load_listing_csv(spark, data_dir))
    return first_run.union(publish_and_describe(2, read_raw_listings(spark, data_dir)))


def purge_superseded_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and rebuild twice, purge superseded outputs, and compare stored and live row counts."""
    warehouse = _create_scratch_warehouse(spark)
    lines = read_csv_lines(spark, data_dir)
    warehouse.loads().load(lines)
    warehouse.write_market_tables(warehouse.loads().raw_listings())
    warehouse.loads().load(lines)
    warehouse.write_market_tables(read_raw_listings(spark, data_dir))
    retention.purge_superseded(warehouse)
    return retention.describe_storage(warehouse)


def opportunity_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the CSV delivery to the snapshot, and return the listings that gain or lose the flag."""
    raw = read_raw_listings(spark, data_dir)
    lines = read_csv_lines(spark, data_dir)
    return changes.apply_delivery(raw, lines, _create_scratch_warehouse(spark))


def csv_snapshot_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the snapshot as standard CSV and read it back, failing on any malformed record."""
    export = CsvExport(spark, create_scratch_dir(spark, "csv-export"))
    parsed = read_listings_csv(
        spark, export.replace(read_raw_listings(spark, data_dir))
    )
    require_empty(parsed.malformed, "some exported records are malformed")
    return parsed.listings
