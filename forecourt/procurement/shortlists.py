"""Procurement reports: shortlists of underpriced listings and per-model scorecards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.listing import is_fast_mover, is_flagged
from forecourt.functions.numbers import cents, safe_percent, total_money
from forecourt.operators.quantiles import WEIGHT, build_histogram, summarise_histogram
from forecourt.operators.ranking import top_k_per_group
from forecourt.operators.rows import filter_not_null
from forecourt.rules import DEFAULT_RULES, HIGH_RISK, Rules
from forecourt.schema import MODEL_KEYS
from forecourt.scratch import checkpoint


def opportunity_shortlist(scored: DataFrame, per_brand: int = 10) -> DataFrame:
    """Return each brand's top ``per_brand`` flagged listings by discount, breaking ties by ID."""
    order_by = [F.desc("discount_to_median_percent"), "listing_id"]
    flagged = scored.filter(is_flagged())
    return top_k_per_group(
        flagged, ["brand"], order_by, per_brand, "shortlist_rank"
    ).select(
        "brand",
        "shortlist_rank",
        "listing_id",
        "model",
        "registration_year",
        "kilometer",
        "price",
        "model_price_median",
        "peer_group_size",
        "discount_to_median_percent",
    )


def model_buying_scorecard(
    scored: DataFrame, min_listings: int = 100, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarise supply, price, liquidity, risk and opportunities per model.

    Models with fewer than ``min_listings`` listings are excluded. ``total_gap_to_median`` is the
    total saving against the peer medians from buying all of a model's flagged listings.
    """
    gap_to_median = F.when(is_flagged(), F.col("model_price_median") - F.col("price"))
    price_histogram = build_histogram(
        filter_not_null(scored, MODEL_KEYS),
        MODEL_KEYS,
        cents("price"),
        days=F.sum("listing_days"),
        fast=F.count_if(is_fast_mover(rules)),
        high_risk=F.count_if(F.col("inventory_risk_segment") == HIGH_RISK),
        underpriced_count=F.count_if(is_flagged()),
        total_gap_to_median=total_money(gap_to_median),
    )
    model_stats = summarise_histogram(checkpoint(price_histogram), MODEL_KEYS)
    return model_stats.filter(F.col(WEIGHT) >= min_listings).select(
        *MODEL_KEYS,
        F.col(WEIGHT).alias("total_listings"),
        (F.col("median") / 100).alias("median_price"),
        (F.col("days") / F.col(WEIGHT)).alias("average_listing_days"),
        safe_percent("fast", WEIGHT).alias("fast_moving_share_percent"),
        safe_percent("high_risk", WEIGHT).alias("high_risk_share_percent"),
        "underpriced_count",
        "total_gap_to_median",
    )
