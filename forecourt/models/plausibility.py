"""Anomaly scoring to distinguish bait offers and typos from real bargains.

Each aspect of a listing gets a robust z-score against the value expected from its other
attributes:

- price against the predicted fair price;
- mileage against cars of the same age;
- power and age against cars of the same model;
- the title by its length, and by whether it implies a different model than the listing states.

If an age or model group is too small, the baseline falls back to a broader group, and finally to
the whole market.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.labels import first_match
from forecourt.functions.listing import is_flagged
from forecourt.models.fair_price import with_fair_price
from forecourt.models.model_inference import CarModelClassifier, title_features
from forecourt.operators.aggregates import global_summary, grouped_summary
from forecourt.operators.joins import lookup_join
from forecourt.quality.spellings import normalise_spelling
from forecourt.rules import DEFAULT_RULES, Rules
from forecourt.schema import MODEL_KEYS
from forecourt.scratch import checkpoint

ASPECTS = ("price", "mileage", "power", "age", "title")

_OUTPUT_COLUMNS = ("listing_id", *MODEL_KEYS, "price", "predicted_price")
# Grouping keys -> metrics whose baselines are computed per group; narrower groups come first.
_METRICS_BY_GROUP_KEYS = {
    ("vehicle_age",): ("mileage",),
    ("age_band",): ("mileage",),
    MODEL_KEYS: ("power", "age"),
    ("brand",): ("power", "age"),
}
_AGE_BAND_YEARS = 5
# A word implies a model if at least this share of the listings containing it have that model.
_MIN_TITLE_CONFIDENCE = 0.9

# The interquartile range of the standard normal distribution.
_NORMAL_IQR = 1.349
# In log units. Many sellers enter identical values, so the IQR alone understates the spread.
_MIN_SPREAD = {"price": 0.25, "mileage": 0.4, "power": 0.25, "age": 0.35, "length": 0.3}
_MIN_GROUP_SIZE = 10
# Added before the log transform to avoid exaggerating small differences near zero.
_KILOMETER_OFFSET = 5_000
_AGE_OFFSET = 5
_TITLE_LENGTH_OFFSET = 20


def suspicious_listing_scores(
    scored: DataFrame, threshold: float = 4.0, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute anomaly scores for each listing and assign a ``verdict``.

    ``suspicion_score`` is the Euclidean norm of the five aspect scores, and ``main_concern`` is the
    highest-scoring aspect. At or above ``threshold``, the verdict is "bait offer" if the main
    concern is a low price, "misleading title" if it is the title, and "typing error" otherwise.
    Below the threshold, listings flagged as underpriced get "real bargain" and others "plausible".
    """
    predictions = with_fair_price(scored, scored, rules)
    metric_cols = (
        metric.alias(f"{name}_measure") for name, metric in _log_metrics().items()
    )
    age_cols = "vehicle_age", F.floor(F.col("vehicle_age") / _AGE_BAND_YEARS).alias(
        "age_band"
    )
    metrics_df = checkpoint(
        predictions.select(
            *_OUTPUT_COLUMNS, *age_cols, "underpriced_flag", *metric_cols
        )
    )

    listings = lookup_join(metrics_df, _score_title_conflicts(scored), ["listing_id"])
    baselines: dict[str, list[Column]] = {name: [] for name in _log_metrics()}
    for keys, metric_names in _METRICS_BY_GROUP_KEYS.items():
        stats = {}
        for name in metric_names:
            has_enough_samples = F.count(f"{name}_measure") >= _MIN_GROUP_SIZE
            stats[f"{name}_by_{keys[-1]}"] = F.when(
                has_enough_samples, _median_and_spread(name)
            )
            baselines[name].append(F.col(f"{name}_by_{keys[-1]}"))
        listings = lookup_join(
            listings, grouped_summary(metrics_df, keys, **stats), keys
        )
    global_stats = checkpoint(
        global_summary(
            metrics_df, **{name: _median_and_spread(name) for name in baselines}
        )
    )
    for name, group_baselines in baselines.items():
        stats = F.coalesce(*group_baselines, global_stats.select(name).scalar())
        listings = listings.withColumn(f"{name}_score", _score(name, stats))
    listings = listings.withColumn(
        "title_score", F.greatest("length_score", "conflict_score")
    )
    return _assign_verdicts(listings, threshold)


def _log_metrics() -> dict[str, Column]:
    """Return the log-scale metrics to score. Negative mileage maps below any valid value."""
    kilometer = F.col("kilometer").cast("double")
    return {
        "price": F.log("price") - F.log("predicted_price"),
        "mileage": F.when(kilometer < 0, 0.0).otherwise(
            F.log(kilometer + _KILOMETER_OFFSET)
        ),
        "power": F.log("power_ps"),
        "age": F.log(F.col("vehicle_age") + _AGE_OFFSET),
        "length": F.log(F.length("name") + _TITLE_LENGTH_OFFSET),
    }


def _median_and_spread(metric: str) -> Column:
    """Return an aggregate expression for a metric's median and IQR-based spread."""
    quartiles = F.percentile_approx(f"{metric}_measure", [0.25, 0.5, 0.75])
    spread = F.greatest(
        (quartiles[2] - quartiles[0]) / _NORMAL_IQR, F.lit(_MIN_SPREAD[metric])
    )
    return F.struct(quartiles[1].alias("median"), spread.alias("spread"))


def _score(metric: str, baseline: Column) -> Column:
    """Return the absolute robust z-score against ``baseline``, or 0 if the metric is null."""
    z_score = (
        F.abs(F.col(f"{metric}_measure") - baseline["median"]) / baseline["spread"]
    )
    return F.coalesce(z_score, F.lit(0.0))


def _score_title_conflicts(listings: DataFrame) -> DataFrame:
    """Score titles that imply another model, converting confidence to an approximate z-score."""
    predictions = CarModelClassifier(listings, title_features()).guess(
        listings, _MIN_TITLE_CONFIDENCE
    )
    conflicts = predictions.filter(
        normalise_spelling("inferred_model") != normalise_spelling("model")
    )
    z_score = F.sqrt(-2 * F.log1p(-F.col("confidence")))
    return conflicts.select("listing_id", z_score.alias("conflict_score"))


def _assign_verdicts(listings: DataFrame, threshold: float) -> DataFrame:
    scores = {aspect: F.col(f"{aspect}_score") for aspect in ASPECTS}
    max_score = F.greatest(*scores.values())
    scored = listings.withColumns(
        {
            "suspicion_score": F.sqrt(sum(score * score for score in scores.values())),
            "main_concern": first_match(
                ((s == max_score, name) for name, s in scores.items()), None
            ),
        }
    )
    is_plausible = F.col("suspicion_score") < threshold
    concern = F.col("main_concern")
    verdict = first_match(
        [
            (is_plausible & is_flagged(), "real bargain"),
            (is_plausible, "plausible"),
            (
                (concern == "price") & (F.col("price") < F.col("predicted_price")),
                "bait offer",
            ),
            (concern == "title", "misleading title"),
        ],
        "typing error",
    )
    return scored.select(
        *_OUTPUT_COLUMNS,
        *scores.values(),
        "suspicion_score",
        "main_concern",
        verdict.alias("verdict"),
    )
