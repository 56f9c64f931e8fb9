"""Predict a fair asking price from vehicle attributes."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.numbers import clamp
from forecourt.models.effects import ModelEffects
from forecourt.models.holdout import is_held_out
from forecourt.operators.least_squares import LinearFit, fit_linear
from forecourt.operators.rows import alias_columns
from forecourt.rules import AUTOMATIC, DAMAGED, DEFAULT_RULES, DIESEL, UNDAMAGED, Rules
from forecourt.schema import MODEL_KEYS
from forecourt.scratch import checkpoint

FEATURE_COLUMNS = (
    *MODEL_KEYS,
    "name",
    "seller",
    "vehicle_age",
    "power_ps",
    "kilometer",
    "gearbox",
    "fuel_type",
    "damage_status",
)

# Knots of the piecewise linear depreciation curve; old cars appreciate again.
_AGE_KNOTS = (10, 20, 25, 40)
_PLAUSIBLE_KILOMETER_RANGE = (0, 500_000)
# German title keywords for poor condition: project car, export, rust, faulty, not inspected.
_WARNING_WORDS = ("bastler", "export", "rost", "defekt", "ohne.prüfung")

_PRIOR_LISTINGS = 3.0


def price_features() -> dict[str, Column]:
    """Return non-null feature expressions that distinguish cars of the same model."""
    age = F.col("vehicle_age")
    kilometer = F.col("kilometer")
    mileage = F.when(
        kilometer.between(*_PLAUSIBLE_KILOMETER_RANGE), kilometer / 100_000
    )
    warning_pattern = f"(?i)(?:{'|'.join(_WARNING_WORDS)})(?![a-z])"
    return {
        "age": age,
        **{f"age_over_{knot}": F.greatest(age - knot, F.lit(0)) for knot in _AGE_KNOTS},
        "log_power": F.log("power_ps"),
        "mileage": F.coalesce(mileage, F.lit(0.0)),
        "mileage_unknown": mileage.isNull(),
        "automatic": F.col("gearbox") == AUTOMATIC,
        "diesel": F.col("fuel_type") == DIESEL,
        "damaged": F.col("damage_status") == DAMAGED,
        "undamaged": F.col("damage_status") == UNDAMAGED,
        "dealer": F.col("seller").eqNullSafe("gewerblich"),
        "title_warns": F.coalesce(F.col("name").rlike(warning_pattern), F.lit(False)),
    }


def _prefixed_features() -> dict[str, Column]:
    return {f"_{name}": feature for name, feature in price_features().items()}


@dataclass(frozen=True)
class FairPriceModel:
    """Linear model of log price on ``price_features``, plus brand and model effects."""

    attributes: LinearFit
    effects: ModelEffects
    price_range: tuple[int, int]

    @classmethod
    def fit(
        cls,
        listings: DataFrame,
        rules: Rules = DEFAULT_RULES,
        outlier_threshold: float = 1.0,
    ) -> Self | None:
        """Fit the model, or return None if ``listings`` is empty.

        The linear terms and the effects are backfitted, each on the other's residuals. The model is
        then refitted without prices more than ``outlier_threshold`` log units from the initial fit,
        which are assumed to be bait offers or typos. Pass infinity to disable outlier removal.
        """
        train_df = checkpoint(
            listings.select(*MODEL_KEYS, "price", *alias_columns(_prefixed_features()))
        )
        initial_fit = cls._backfit(train_df.withColumn("_effect", F.lit(0.0)), rules)
        if initial_fit is None:
            return None
        residual = (
            F.log("price") - initial_fit.attributes.prediction() - F.col("_effect")
        )
        inliers = initial_fit.effects.attach(train_df, "_effect").filter(
            F.abs(residual) <= outlier_threshold
        )
        return cls._backfit(inliers, rules) or initial_fit

    def transform(self, listings: DataFrame) -> DataFrame:
        """Add ``predicted_price``, clamped to the valid price range."""
        features_df = self.effects.attach(listings, "_effect").withColumns(
            _prefixed_features()
        )
        price = F.exp(self.attributes.prediction() + F.col("_effect"))
        clamped_price = clamp(F.col("_price"), *self.price_range).alias(
            "predicted_price"
        )
        return features_df.withColumn("_price", price).select(
            *listings.columns, clamped_price
        )

    @classmethod
    def _backfit(cls, listings: DataFrame, rules: Rules) -> Self | None:
        features = {name: F.col(name) for name in _prefixed_features()}
        linear_fit = fit_linear(
            listings, F.log("price") - F.col("_effect"), features, ridge=1
        )
        if linear_fit is None:
            return None
        residual = F.log("price") - linear_fit.prediction()
        effects = ModelEffects(listings, residual, F.lit(1), _PRIOR_LISTINGS)
        return cls(linear_fit, effects, rules.price_range)


def with_fair_price(
    listings: DataFrame, train_df: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``predicted_price`` from a model fitted on ``train_df``; null if that is empty."""
    model = FairPriceModel.fit(train_df, rules)
    if model is None:
        return listings.withColumn("predicted_price", F.lit(None).cast("double"))
    return model.transform(listings)


def value_held_out_listings(
    clean: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the actual and predicted price of each held-out listing."""
    predictions = with_fair_price(
        clean.filter(is_held_out()), clean.filter(~is_held_out()), rules
    )
    return predictions.select("listing_id", "price", "predicted_price")
