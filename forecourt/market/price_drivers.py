"""Association between price and each listing attribute, analysed one attribute at a time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.numbers import cents, clamp, safe_percent
from forecourt.operators.aggregates import grouped_summary
from forecourt.operators.joins import lookup_join
from forecourt.operators.quantiles import (
    RUNNING_WEIGHT,
    TOTAL_WEIGHT,
    VALUE,
    WEIGHT,
    merge_histograms,
    with_running_weights,
    weighted_mean,
)
from forecourt.operators.rows import explode_rows, filter_not_null, create_literal_df
from forecourt.scratch import checkpoint

NUMERIC_ATTRIBUTES = ("vehicle_age", "kilometer", "power_ps", "listing_days")
CATEGORICAL_ATTRIBUTES = (
    "brand",
    "vehicle_type",
    "gearbox",
    "fuel_type",
    "damage_status",
    "mileage_band",
    "power_band",
    "vehicle_age",
)

_SIDES = ("level", "price")


def price_driver_correlations(
    listings: DataFrame, attributes: Sequence[str] = NUMERIC_ATTRIBUTES
) -> DataFrame:
    """Return each attribute's Pearson and Spearman correlation with price, where it is non-null.

    Listings are pre-aggregated to counts per (attribute value, price) pair. Ranks come from running
    totals over the distinct values, so the listings themselves are never sorted.
    """
    levels = explode_rows(
        *({"driver": name, "level": F.col(name)} for name in attributes)
    )
    unpivoted = filter_not_null(
        listings.select(levels, cents("price").alias("price")), ["level"]
    )
    pairs = checkpoint(
        grouped_summary(unpivoted, ["driver", *_SIDES], weight=F.count("*"))
    )

    scores = checkpoint(_compute_centred_scores(pairs))
    for side in _SIDES:
        side_scores = scores.filter(F.col("side") == side).select(
            "driver", F.col(VALUE).alias(side), F.col("score").alias(f"{side}_score")
        )
        pairs = lookup_join(pairs, side_scores, ["driver", side])

    # Centred ranks are exact, so a null Spearman reliably indicates a constant variable.
    spearman = _correlation("rank")
    pearson = F.when(spearman.isNotNull(), _correlation("deviation"))
    correlations = grouped_summary(
        pairs, ["driver"], pair_count=F.sum(WEIGHT), pearson=pearson, spearman=spearman
    )
    drivers = create_literal_df(
        listings.sparkSession, [(name,) for name in attributes], "driver string"
    )
    return drivers.join(correlations, "driver", "left").fillna({"pair_count": 0})


def price_variance_by_attribute(
    listings: DataFrame, attributes: Sequence[str] = CATEGORICAL_ATTRIBUTES
) -> DataFrame:
    """Return the percentage of price variance explained by each attribute (eta squared)."""
    values = (
        {"attribute": name, "level": F.col(name).cast("string")} for name in attributes
    )
    level_stats = grouped_summary(
        listings.withColumn("price", cents("price")).select(
            "price", explode_rows(*values)
        ),
        ["attribute", "level"],
        weight=F.count("*"),
        value=F.avg("price"),
        within=F.var_pop("price") * F.count("*"),
        lowest=F.min("price"),
        highest=F.max("price"),
    )
    level_stats = checkpoint(level_stats)
    # Small enough to broadcast: one row per attribute.
    grand_means = F.broadcast(
        grouped_summary(level_stats, ["attribute"], overall=weighted_mean())
    )

    ss_between = F.sum(F.col(WEIGHT) * (F.col(VALUE) - F.col("overall")) ** 2)
    explained_percent = clamp(
        safe_percent(ss_between, ss_between + F.sum("within")), 0.0, 100.0
    )
    return grouped_summary(
        level_stats.join(grand_means, "attribute"),
        ["attribute"],
        level_count=F.count("*"),
        explained_percent=F.when(F.min("lowest") < F.max("highest"), explained_percent),
    ).orderBy(F.desc("explained_percent"), "attribute")


def _compute_centred_scores(pairs: DataFrame) -> DataFrame:
    """Mean-centre each distinct value and its mid-rank, per driver and side (level or price)."""
    keys = ["driver", "side"]
    sides = explode_rows(*({"side": side, VALUE: F.col(side)} for side in _SIDES))
    marginals = checkpoint(
        merge_histograms(pairs.select("driver", WEIGHT, sides), keys)
    )
    # Small enough to broadcast: two rows per attribute.
    means = F.broadcast(grouped_summary(marginals, keys, mean=weighted_mean()))
    score = F.struct(
        (F.col(VALUE) - F.col("mean")).alias("deviation"),
        (F.col(RUNNING_WEIGHT) - (F.col(WEIGHT) + F.col(TOTAL_WEIGHT)) / 2).alias(
            "rank"
        ),
    )
    ranked = with_running_weights(marginals, keys).join(means, keys)
    return ranked.select(*keys, VALUE, score.alias("score"))


def _correlation(score_field: str) -> Column:
    x, y = (F.col(f"{side}_score")[score_field] for side in _SIDES)
    weight = F.col(WEIGHT)
    denominator = F.sqrt(F.sum(weight * x * x) * F.sum(weight * y * y))
    return clamp(F.try_divide(F.sum(weight * x * y), denominator), -1.0, 1.0)
