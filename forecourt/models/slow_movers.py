"""Predict the probability that a new listing will be a slow mover."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.listing import is_slow
from forecourt.functions.numbers import clamp
from forecourt.models.effects import ModelEffects
from forecourt.models.fair_price import FairPriceModel, price_features
from forecourt.models.holdout import is_held_out
from forecourt.rules import DEFAULT_RULES, Rules
from forecourt.schema import MODEL_KEYS
from forecourt.scratch import checkpoint

# In log units. Larger deviations from the fair price add little signal, so they are clamped.
_MAX_MARKUP = 0.8
# Prior precision (inverse variance) of a car model's effect on the log odds.
_EFFECT_PRECISION = 4.0


@dataclass(frozen=True)
class SlowMoverModel:
    """Logistic regression on vehicle features and markup over fair price, plus a car model effect.

    No feature is derived from listing timestamps; only the training label is.
    """

    fair_price: FairPriceModel
    log_odds: Column
    effects: ModelEffects

    @classmethod
    def fit(cls, listings: DataFrame, rules: Rules = DEFAULT_RULES) -> Self | None:
        """Fit on listings observed long enough to be labelled, or return None if there are none."""
        price_model = FairPriceModel.fit(listings, rules)
        if price_model is None:
            return None
        label = is_slow(rules).cast("double").alias("label")
        train_df = _with_features(listings, price_model).select(
            *MODEL_KEYS, "features", label
        )
        train_df = checkpoint(train_df)

        lr = LogisticRegression(family="binomial", regParam=1e-4, tol=1e-5)
        lr_model = lr.fit(
            train_df.withColumn("features", array_to_vector(F.col("features")))
        )
        terms = (
            F.col("features")[i] * w
            for i, w in enumerate(lr_model.coefficients.toArray())
        )
        log_odds = sum(terms, F.lit(lr_model.intercept))

        # Estimate each car model's offset with a single Newton step.
        probability = _sigmoid(log_odds)
        residual = F.col("label") - probability
        variance = probability * (1 - probability)
        effects = ModelEffects(train_df, residual, variance, _EFFECT_PRECISION)
        return cls(price_model, log_odds, effects)

    def transform(self, listings: DataFrame) -> DataFrame:
        """Add ``slow_probability``."""
        features_df = self.effects.attach(
            _with_features(listings, self.fair_price), "_effect"
        )
        probability = _sigmoid(self.log_odds + F.col("_effect"))
        return features_df.select(
            *listings.columns, probability.alias("slow_probability")
        )


def score_held_out_listings(
    clean: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the actual label and predicted slow-mover probability of each held-out listing.

    Listings created too late to become slow before the crawl ended are excluded from both splits.
    """
    days_observed = F.datediff(F.lit(rules.crawl_final_day), "date_created")
    eligible = clean.filter(days_observed >= rules.slow_from_days)
    model = SlowMoverModel.fit(eligible.filter(~is_held_out()), rules)

    held_out = eligible.filter(is_held_out())
    if model is None:
        predictions = held_out.withColumn(
            "slow_probability", F.lit(None).cast("double")
        )
    else:
        predictions = model.transform(held_out)
    return predictions.select(
        "listing_id", is_slow(rules).alias("is_slow"), "slow_probability"
    )


def _with_features(listings: DataFrame, price_model: FairPriceModel) -> DataFrame:
    markup = clamp(F.log("price") - F.log("predicted_price"), -_MAX_MARKUP, _MAX_MARKUP)
    exprs = price_features()
    vehicle_cols = (
        exprs[name].cast("double") for name in ("age", "mileage", "damaged", "dealer")
    )
    features = F.array(F.log("price"), markup, *vehicle_cols)
    return price_model.transform(listings).withColumn("features", features)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
