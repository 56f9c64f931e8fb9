"""Named aggregates shared across reports. Means are unrounded and ignore nulls."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.listing import is_flagged
from forecourt.functions.numbers import conditional_count, mean_money


def total_listings() -> Column:
    """Count the listings."""
    return F.count("*").alias("total_listings")


def average_price() -> Column:
    """Return the mean asking price in euros."""
    return mean_money("price").alias("average_price")


def average_listing_days() -> Column:
    """Return the mean number of days online."""
    return F.avg("listing_days").alias("average_listing_days")


def average_mileage() -> Column:
    """Return the mean mileage, ignoring nulls."""
    return F.avg("kilometer").alias("average_mileage")


def underpriced_count() -> Column:
    """Count listings flagged as underpriced; null for empty input."""
    return conditional_count(is_flagged()).alias("underpriced_count")
