"""Duplicate detection and optional deduplication. Cleaning does not remove duplicates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.aggregates import grouped_summary
from forecourt.schema import ID_SORT_KEYS, PEER_KEYS, SOURCE_COLUMNS

# Deduplication key: the columns that stay the same when an advert is recrawled.
ADVERT_KEYS = ("name", "date_created", *PEER_KEYS, "postal_code")


def find_duplicate_keys(
    listings: DataFrame, keys: Sequence[str] = ID_SORT_KEYS
) -> DataFrame:
    """Find keys shared by multiple listings. ``distinct_rows`` is 1 for exact duplicates."""
    # Derived columns are determined by the source columns, so they need not be shuffled.
    variants = grouped_summary(listings, SOURCE_COLUMNS, copies=F.count("*"))
    counts = grouped_summary(
        variants, keys, row_count=F.sum("copies"), distinct_rows=F.count("*")
    )
    return counts.filter(F.col("row_count") > 1)


def latest_row_per_advert(clean: DataFrame) -> DataFrame:
    """Return each advert's latest listing and row count, breaking ties by highest listing ID."""
    latest = F.max(F.struct("last_seen", "listing_id", "price", "listing_days"))
    return grouped_summary(
        clean, ADVERT_KEYS, latest=latest, row_count=F.count("*")
    ).select(
        "latest.listing_id",
        *PEER_KEYS,
        "latest.price",
        "latest.last_seen",
        "latest.listing_days",
        "row_count",
    )
