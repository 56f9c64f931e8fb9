"""Pipeline stages computed directly from a data directory using the default rules."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans.cleaning import clean_listings, get_valid_listings
from forecourt.plans.opportunities import SCORING_COLUMNS, score_listings
from forecourt.sources.inputs import read_raw_listings


def load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean listings without ids, which avoids the sort."""
    return get_valid_listings(read_raw_listings(spark, data_dir))


def load_numbered(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Return the clean listings with ``listing_id`` and the requested columns."""
    return clean_listings(
        read_raw_listings(spark, data_dir), columns=list(dict.fromkeys(columns))
    )


def load_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scored listings without ids."""
    return score_listings(load_listings(spark, data_dir))


def load_scored_numbered(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Return the scored listings with ``listing_id``, the scoring inputs and the requested columns."""
    return score_listings(load_numbered(spark, data_dir, *SCORING_COLUMNS, *columns))
