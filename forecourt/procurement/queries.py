"""Procurement report entry points. Each reads a data directory."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.plans.datasets import (
    load_listings,
    load_numbered,
    load_scored,
    load_scored_numbered,
)
from forecourt.plans.opportunities import SCORING_COLUMNS
from forecourt.procurement import calibration, comparables, peer_prices, shortlists
from forecourt.schema import PEER_KEYS


def opportunity_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most discounted flagged listings of each brand."""
    return shortlists.opportunity_shortlist(load_scored_numbered(spark, data_dir))


def model_buying_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare high-volume models by price, liquidity, risk and opportunities."""
    return shortlists.model_buying_scorecard(load_scored(spark, data_dir))


def opportunity_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings that each condition of the underpriced flag filters out."""
    return calibration.opportunity_funnel(load_scored(spark, data_dir))


def peer_definition_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare flag counts with and without registration year in the peer key."""
    return calibration.peer_definition_comparison(load_listings(spark, data_dir))


def opportunity_rule_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the opportunities under 81 combinations of the flag's thresholds."""
    return calibration.opportunity_rule_sensitivity(load_listings(spark, data_dir))


def opportunity_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the flag using only peers created in the four weeks before each listing."""
    clean = load_numbered(spark, data_dir, *SCORING_COLUMNS, "date_created")
    return calibration.opportunity_backtest(clean)


def fallback_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark every listing, using a coarser group if its own is missing or too small."""
    return peer_prices.fallback_benchmarks(
        load_numbered(spark, data_dir, *PEER_KEYS, "price")
    )


def peer_price_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each price within its peer group and label outliers."""
    return peer_prices.peer_price_position(
        load_numbered(spark, data_dir, *PEER_KEYS, "price")
    )


def trimmed_peer_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each peer group's price range, excluding outliers."""
    return peer_prices.trimmed_peer_prices(load_listings(spark, data_dir))


def nearest_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flagged listing's five nearest undamaged peers by mileage."""
    return comparables.nearest_comparables(load_scored_numbered(spark, data_dir))


def local_peer_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each flagged listing's price with those of its peers within 50 km."""
    scored = load_scored_numbered(spark, data_dir, "latitude", "longitude")
    return comparables.local_peer_prices(scored)
