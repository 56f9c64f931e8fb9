"""The business rules as expressions over a listing's columns."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions.labels import band, first_match, recode
from forecourt.rules import (
    HIGH_MILEAGE_RISK,
    HIGH_RISK,
    NORMAL,
    SLOW_MOVING_RISK,
    UNDAMAGED,
    UNDERPRICED,
    UNKNOWN,
    Rules,
)

# Staged columns used by the validation rules.
CHECKED_COLUMNS = (
    "price",
    "registration_year",
    "power_ps",
    "date_created",
    "last_seen",
)


def days_online() -> Column:
    """Count calendar days from creation to the last sighting, ignoring time of day."""
    return F.datediff("last_seen", "date_created")


def _range_checks(rules: Rules) -> dict[str, Column]:
    return {
        "price": F.col("price").between(*rules.price_range),
        "registration_year": F.col("registration_year").between(*rules.year_range),
        "power": F.col("power_ps").between(*rules.power_range),
    }


def is_valid(rules: Rules) -> Column:
    """Return whether a staged row passes all validation rules. Never null."""
    has_valid_dates = days_online() >= 0
    return F.coalesce(
        reduce(and_, _range_checks(rules).values()) & has_valid_dates, F.lit(False)
    )


def rule_violations(rules: Rules) -> dict[str, Column]:
    """Map each validation rule, in reporting order, to whether a staged row violates it."""
    return {
        **{
            rule: F.coalesce(~check, F.lit(True))
            for rule, check in _range_checks(rules).items()
        },
        "date_created": F.isnull("date_created"),
        "last_seen": F.isnull("last_seen"),
        "date_order": F.coalesce(days_online() < 0, F.lit(False)),
    }


def violation_categories(rules: Rules) -> dict[str, Column]:
    """Group rule violations into four categories, combining the three date rules."""
    violations = rule_violations(rules)
    return {
        "bad_price": violations["price"],
        "bad_year": violations["registration_year"],
        "bad_power": violations["power"],
        "bad_dates": violations["date_created"]
        | violations["last_seen"]
        | violations["date_order"],
    }


def english_labels(rules: Rules) -> dict[str, Column]:
    """Return the English gearbox, fuel and damage labels for a staged row."""
    return {
        attribute: recode(F.col(f"{attribute}_raw"), labels, UNKNOWN)
        for attribute, labels in rules.translations.items()
    }


def is_slow(rules: Rules) -> Column:
    """Return whether ``listing_days`` is in the slowest speed band."""
    return F.col("listing_days") >= rules.slow_from_days


def is_fast_mover(rules: Rules) -> Column:
    """Return whether ``listing_days`` is in the fastest speed band."""
    return F.col("listing_days") < rules.speed_bands.edges[0]


def risk_segment(days: Column, kilometer: Column, rules: Rules) -> Column:
    """Classify a car's inventory risk. Unknown mileage never counts as high mileage."""
    slow_moving = days >= rules.slow_from_days
    high_mileage = kilometer >= rules.high_mileage_from
    return first_match(
        [
            (slow_moving & high_mileage, HIGH_RISK),
            (slow_moving, SLOW_MOVING_RISK),
            (high_mileage, HIGH_MILEAGE_RISK),
        ],
        NORMAL,
    )


def derived_columns(rules: Rules) -> dict[str, Column]:
    """Return the age, duration and segment columns. Unknown mileage falls in the top band."""
    days = days_online()
    kilometer = F.col("kilometer")
    mileage = rules.mileage_bands
    power = rules.power_bands
    speed = rules.speed_bands
    return {
        "vehicle_age": rules.snapshot_year - F.col("registration_year"),
        "listing_days": days,
        "mileage_band": band(kilometer, mileage.edges, mileage.labels),
        "mileage_band_sort": band(
            kilometer, mileage.edges, range(1, len(mileage.labels) + 1)
        ),
        "power_band": band(F.col("power_ps"), power.edges, power.labels),
        "inventory_speed_segment": band(days, speed.edges, speed.labels),
        "inventory_risk_segment": risk_segment(days, kilometer, rules),
    }


def underpriced_conditions(threshold: Column, rules: Rules) -> dict[str, Column]:
    """Map each condition of the underpriced flag to whether a listing meets it. Never null."""
    conditions = {
        "recent": F.col("registration_year") >= rules.opportunity_min_year,
        "undamaged": F.col("damage_status") == UNDAMAGED,
        "low mileage": F.col("kilometer") < rules.opportunity_kilometer_limit,
        "cheap": F.col("price") < threshold,
    }
    return {
        name: F.coalesce(condition, F.lit(False))
        for name, condition in conditions.items()
    }


def meets_underpriced_criteria(threshold: Column, rules: Rules) -> Column:
    """Return whether a listing is eligible and priced strictly below ``threshold``. Never null."""
    return reduce(and_, underpriced_conditions(threshold, rules).values())


def is_flagged() -> Column:
    """Return whether a scored listing is flagged as underpriced."""
    return F.col("underpriced_flag") == UNDERPRICED
