"""Money and ratio arithmetic.

Money is computed in integer cents. Cents are exact in doubles, so half cents round correctly, equal
ratios compare equal, and aggregates avoid the cost of wide decimals.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.schema import MONEY_TYPE, MONEY_TOTAL_TYPE


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def cents(amount: Column | str) -> Column:
    """Convert a decimal amount of euros to integer cents."""
    return (as_column(amount) * 100).cast("bigint")


def to_money(amount_in_cents: Column | str) -> Column:
    """Convert cents to a decimal amount of euros, rounding half cents up."""
    rounded_cents = F.floor(as_column(amount_in_cents) + 0.5)
    return (rounded_cents.cast("decimal(18,0)") / 100).cast(MONEY_TYPE)


def mean_money(amount: Column | str) -> Column:
    """Return the unrounded mean of an amount as a double. The aggregate cannot overflow."""
    return F.avg(cents(amount)) / 100


def total_money(amount: Column | str) -> Column:
    """Return the exact sum of an amount, or 0 if there are no non-null values."""
    return F.coalesce(
        F.sum(as_column(amount).cast(MONEY_TOTAL_TYPE)), F.lit(0).cast(MONEY_TOTAL_TYPE)
    )


def conditional_count(condition: Column) -> Column:
    """Count rows where ``condition`` is true. Unlike ``count_if``, returns null for empty input."""
    return F.sum(F.coalesce(condition, F.lit(False)).cast("bigint"))


def safe_percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``; null if ``total`` is null or 0."""
    return F.try_divide(
        (as_column(part) * 100).cast("double"), as_column(total).cast("double")
    )


def discount_percent(price: Column | str, baseline: Column | str) -> Column:
    """Return the percentage discount from ``baseline``; negative if ``price`` is higher."""
    return safe_percent(cents(baseline) - cents(price), cents(baseline))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
