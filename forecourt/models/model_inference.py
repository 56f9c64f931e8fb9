"""Infer a listing's car model from its title and attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.labels import ascii_lower, composite_key
from forecourt.models.holdout import is_held_out
from forecourt.operators.aggregates import grouped_summary
from forecourt.operators.joins import Lookup
from forecourt.operators.rows import filter_not_null
from forecourt.schema import MODEL_KEYS

FEATURE_COLUMNS = ("name", "vehicle_type", "power_ps", "vehicle_age")

_WORD = r"[\p{L}\p{N}.]++"
# Pseudocount added to the denominator so that rare features get lower confidence.
_CONFIDENCE_SMOOTHING = 1.0


def title_features() -> Column:
    """Tokenise the title into an array of words."""
    return F.regexp_extract_all(
        ascii_lower(F.coalesce("name", F.lit(""))), F.lit(_WORD), 0
    )


def vehicle_features() -> Column:
    """Return increasingly specific attribute keys, prefixed to avoid collisions with title words.

    The first key is the prefix alone and matches every vehicle.
    """
    power_bucket = F.floor(F.log("power_ps") * 4).cast("string")
    age_bucket = F.floor(F.col("vehicle_age") / 5).cast("string")
    key_parts = [F.lit("#"), F.col("vehicle_type"), power_bucket, age_bucket]
    return F.array(
        *(composite_key(key_parts[: i + 1], " ") for i in range(len(key_parts)))
    )


class CarModelClassifier:
    """Per-brand decision list (Yarowsky, 1994) that predicts from the highest-confidence feature.

    ``features`` is a string array column. Each feature maps to its most frequent car model, so
    prediction takes one lookup per feature, regardless of how many models a brand has.
    """

    def __init__(self, train_df: DataFrame, features: Column) -> None:
        self._clue = F.explode(F.array_distinct(features)).alias("clue")
        occurrences = filter_not_null(train_df, MODEL_KEYS).select(
            *MODEL_KEYS, self._clue
        )
        feature_counts = grouped_summary(
            occurrences, occurrences.columns, votes=F.count("*")
        )
        decision_rules = grouped_summary(
            feature_counts,
            ["brand", "clue"],
            inferred_model=F.max_by("model", F.struct("votes", "model")),
            confidence=F.max("votes") / (F.sum("votes") + _CONFIDENCE_SMOOTHING),
        )
        self._decisions = Lookup(decision_rules, ["brand", "clue"])

    def guess(self, clean: DataFrame, min_confidence: float | None = None) -> DataFrame:
        """Return each listing's ``inferred_model`` and ``confidence``; null if no feature matches.

        If ``min_confidence`` is set, only predictions that meet it are returned.
        """
        keys = ["listing_id", *MODEL_KEYS]
        candidates = self._decisions.join(clean.select(*keys, self._clue))
        if min_confidence is not None:
            candidates = candidates.filter(F.col("confidence") >= min_confidence)
        best_candidate = F.max(F.struct("confidence", "inferred_model"))
        return grouped_summary(candidates, keys, best=best_candidate).select(
            *keys, "best.*"
        )


def missing_model_inference(clean: DataFrame) -> DataFrame:
    """Infer the model of branded listings that lack one or are held out for evaluation."""
    branded = filter_not_null(clean, ["brand"])
    classifier = CarModelClassifier(
        branded.filter(~is_held_out()), F.concat(title_features(), vehicle_features())
    )
    return classifier.guess(branded.filter(is_held_out() | F.isnull("model"))).drop(
        "confidence"
    )
