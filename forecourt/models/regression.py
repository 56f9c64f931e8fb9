"""Exact least-squares regressions of log price."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.least_squares import fit_linear, fit_two_way_effects
from forecourt.operators.rows import filter_not_null, create_literal_df
from forecourt.rules import AUTOMATIC, DAMAGED, DEFAULT_RULES, DIESEL, Rules
from forecourt.schema import MODEL_KEYS

_COEFFICIENTS_SCHEMA = (
    "term string, coefficient double, total_listings bigint, r_squared double"
)


def price_driver_regression(
    listings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Regress log price on age, power, mileage, gearbox, fuel and damage.

    Returns one row per term. A coefficient of 0.1 means a price increase of about 10% per unit of
    the term. The lowest mileage band is the reference category.
    """
    age = F.col("vehicle_age")
    higher_bands = range(2, len(rules.mileage_bands.labels) + 1)
    terms = {
        "vehicle_age": age,
        "vehicle_age_squared": age * age,
        "power_ps": F.col("power_ps"),
        **{
            f"mileage_band_{band}": F.col("mileage_band_sort") == band
            for band in higher_bands
        },
        "automatic": F.col("gearbox") == AUTOMATIC,
        "diesel": F.col("fuel_type") == DIESEL,
        "damaged": F.col("damage_status") == DAMAGED,
    }
    fit = fit_linear(listings, F.log("price"), terms)
    coefficients = {"intercept": fit.intercept, **fit.coefficients} if fit else {}
    rows = [
        (term, coef, fit.rows, fit.r_squared) for term, coef in coefficients.items()
    ]
    return create_literal_df(listings.sparkSession, rows, _COEFFICIENTS_SCHEMA)


def model_age_price_effects(listings: DataFrame) -> DataFrame:
    """Return the fitted price per model and age: a model effect times a market-wide age effect.

    Pooling the age effect across models gives usable estimates even for models with few listings.
    """
    valid_df = filter_not_null(listings, MODEL_KEYS)
    return fit_two_way_effects(
        valid_df, F.log("price"), MODEL_KEYS, "vehicle_age"
    ).select(
        *MODEL_KEYS,
        "vehicle_age",
        F.col("rows").alias("total_listings"),
        F.exp("fitted").alias("fitted_price"),
    )
