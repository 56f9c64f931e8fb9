"""Publish the market tables as catalog tables for SQL and reporting tools."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans.star_schema import DIMENSION_KEYS, stage_dimensions
from forecourt.plans.warehouse import (
    BENCHMARK_TABLE,
    CLEAN_TABLE,
    OPPORTUNITY_TABLE,
    Warehouse,
)
from forecourt.schema import MONEY_TOTAL_TYPE
from forecourt.sources.tables import Table

DIMENSION_TABLES = {
    f"dim_{dimension}": key for dimension, key in DIMENSION_KEYS.items()
}
PUBLISHED_TABLES = (CLEAN_TABLE, BENCHMARK_TABLE, OPPORTUNITY_TABLE, *DIMENSION_TABLES)


def publish_market_catalog(raw: DataFrame, warehouse: Warehouse, database: str) -> None:
    """Build the three market tables and two dimensions, and register them in ``database``.

    All five are staged and validated before the catalog changes, so a failed check leaves the
    previous run in place. Catalog entries are then updated one at a time; if the job is interrupted
    partway through, rerunning it points all five at the same run.
    """
    staged = warehouse.draft_market_tables(warehouse.number_listings(raw))
    warehouse.publish(
        staged | stage_dimensions(staged[OPPORTUNITY_TABLE].rows, warehouse)
    )
    register_tables(warehouse, database, *PUBLISHED_TABLES)


def register_tables(warehouse: Warehouse, database: str, *table_names: str) -> None:
    """Register the current version of each given warehouse table as an external catalog table."""
    warehouse.spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database) LOCATION :location",
        {"database": database, "location": f"{warehouse.location}/_catalog"},
    )
    for name in table_names:
        _register_external_table(f"{database}.{name}", warehouse.table(name))


def describe_catalog(spark: SparkSession, database: str) -> DataFrame:
    """Return each published table's row count and price checksum, queried through the catalog."""
    fact_table = f"{database}.{OPPORTUNITY_TABLE}"

    def describe_table(name: str, price_col: str, join_clause: str) -> DataFrame:
        return spark.sql(
            f"""
            SELECT :name AS table_name, (SELECT count(*) FROM IDENTIFIER(:table)) AS total_rows,
                   CAST(coalesce(sum({price_col}), 0) AS {MONEY_TOTAL_TYPE}) AS price_checksum
            FROM IDENTIFIER(:table) {join_clause}
            """,
            {"name": name, "table": f"{database}.{name}", "facts": fact_table},
        )

    summaries = [
        describe_table(CLEAN_TABLE, "price", ""),
        describe_table(BENCHMARK_TABLE, "model_price_median", ""),
        describe_table(OPPORTUNITY_TABLE, "price", ""),
    ]
    for name, key in DIMENSION_TABLES.items():
        summaries.append(
            describe_table(name, "price", f"JOIN IDENTIFIER(:facts) USING ({key})")
        )
    return reduce(DataFrame.unionByName, summaries)


def _register_external_table(name: str, table: Table) -> None:
    spark, df, (location,) = table.spark, table.read(), table.live_paths()
    sql_params = {"name": name, "location": location}
    if spark.catalog.tableExists(name):
        # Dropping a managed table would also delete its data files.
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        if spark.table(name).dtypes == df.dtypes:
            spark.sql(
                "ALTER TABLE IDENTIFIER(:name) SET LOCATION :location", sql_params
            )
            return
        spark.sql("DROP TABLE IDENTIFIER(:name)", sql_params)
    spark.catalog.createTable(name, location, "parquet", df.schema)
