"""Summary statistics and significance tests for the marketplace's A/B experiment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.measures import (
    average_listing_days,
    average_price,
    total_listings,
)
from forecourt.functions.numbers import cents
from forecourt.operators.rows import explode_rows


def abtest_summary(listings: DataFrame) -> DataFrame:
    """Return the listing count, mean price and mean days online per distinct ``abtest`` value."""
    return listings.groupBy("abtest").agg(
        total_listings(), average_price(), average_listing_days()
    )


def abtest_significance(listings: DataFrame) -> DataFrame:
    """Compare price and days online between the test and control groups with Welch's t-test."""
    return listings.agg(
        explode_rows(
            _welch_test("price", cents("price"), per_unit=100),
            _welch_test("listing_days", F.col("listing_days"), per_unit=1),
        )
    )


def _welch_test(metric: str, value: Column, per_unit: int) -> dict[str, object]:
    test, control = (
        F.when(F.col("abtest") == group, value) for group in ("test", "control")
    )
    standard_error = F.sqrt(_variance_of_mean(test) + _variance_of_mean(control))
    return {
        "metric": metric,
        "test_count": F.count(test),
        "control_count": F.count(control),
        "test_mean": F.avg(test) / per_unit,
        "control_mean": F.avg(control) / per_unit,
        "standard_error": standard_error / per_unit,
        "welch_t": F.try_divide(F.avg(test) - F.avg(control), standard_error),
    }


def _variance_of_mean(value: Column) -> Column:
    # Merging partial variances can leave floating-point error even when all values are equal.
    has_variance = (F.min(value) < F.max(value)).cast("int")
    return F.try_divide(F.var_samp(value) * has_variance, F.count(value))
