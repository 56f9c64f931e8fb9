"""Readers for the four input tables, each stored as ``<table>.parquet`` in one data directory."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.schema import RAW_COLUMNS


def scan_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Raise ``ValueError`` listing any missing columns, ignoring the case of ``df``'s columns."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in columns if name not in present]
    if missing:
        raise ValueError(f"the input lacks these columns: {', '.join(missing)}")


def conform_raw(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Select ``keep`` and the 21 raw columns by name, casting the raw columns to string."""
    keep = list(keep)
    require_columns(df, [*keep, *RAW_COLUMNS])
    is_string = {name.lower(): data_type == "string" for name, data_type in df.dtypes}
    casts = {
        name: F.col(name).cast("string") for name in RAW_COLUMNS if not is_string[name]
    }
    return df.select(*keep, *RAW_COLUMNS).withColumns(casts)


def read_raw_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawl snapshot: one row of 21 string columns per listing, with no primary key."""
    return conform_raw(scan_table(spark, data_dir, "raw_used_car_listings"))


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recrawl feed: one row per delivery of a sighting (a crawler visit to an ad)."""
    feed_df = scan_table(spark, data_dir, "listing_recrawls")
    return conform_raw(feed_df, keep=("sighting_id", "ad_id", "sent_at"))


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw CSV lines, stored as ``file_id``, ``line_no`` and ``line_text``."""
    return scan_table(spark, data_dir, "listing_csv_lines")


def read_postal_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the postal code lookup table: one row per code, with its region and centre."""
    return scan_table(spark, data_dir, "postal_areas")
