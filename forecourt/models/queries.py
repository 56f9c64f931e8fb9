"""Queries that fit and apply models to the listings in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.models import (
    fair_price,
    model_inference,
    plausibility,
    regression,
    segments,
    slow_movers,
)
from forecourt.plans.datasets import load_listings, load_numbered, load_scored_numbered
from forecourt.schema import MODEL_KEYS


def price_driver_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the joint effect of a car's attributes on its price."""
    return regression.price_driver_regression(load_listings(spark, data_dir))


def model_age_price_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate prices from separate car model and age effects."""
    return regression.model_age_price_effects(load_listings(spark, data_dir))


def fair_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the fair price model and predict prices for the held-out listings."""
    clean = load_numbered(
        spark, data_dir, *fair_price.FEATURE_COLUMNS, "price", "date_created"
    )
    return fair_price.value_held_out_listings(clean)


def slow_mover_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier for listings active over 30 days and score the held-out listings."""
    columns = (*fair_price.FEATURE_COLUMNS, "price", "date_created", "listing_days")
    return slow_movers.score_held_out_listings(load_numbered(spark, data_dir, *columns))


def missing_model_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the car model for listings with a null model and for held-out listings."""
    columns = (*MODEL_KEYS, *model_inference.FEATURE_COLUMNS, "date_created")
    return model_inference.missing_model_inference(
        load_numbered(spark, data_dir, *columns)
    )


def market_segment_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the listings into eight market segments."""
    clean = load_numbered(spark, data_dir, *segments.FEATURE_COLUMNS)
    return segments.market_segment_clusters(clean)


def suspicious_listing_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores to distinguish bait offers and errors from bargains."""
    columns = (*fair_price.FEATURE_COLUMNS, *model_inference.FEATURE_COLUMNS)
    return plausibility.suspicious_listing_scores(
        load_scored_numbered(spark, data_dir, *columns)
    )
