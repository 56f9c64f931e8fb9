"""Market report queries that load their input from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from forecourt.market import (
    dashboard,
    experiments,
    geography,
    inventory,
    price_drivers,
    price_levels,
    prices,
    relisting,
    supply,
    titles,
)
from forecourt.plans.benchmarks import peer_price_percentiles
from forecourt.plans.datasets import load_listings, load_numbered, load_scored
from forecourt.sources.inputs import read_postal_areas


def market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the whole market in one row."""
    return supply.market_overview(load_listings(spark, data_dir))


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten brands by listing count."""
    return supply.top_brands(load_listings(spark, data_dir))


def top_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten models by listing count."""
    return supply.top_models(load_listings(spark, data_dir))


def brand_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's market share."""
    return supply.brand_market_share(load_listings(spark, data_dir))


def listing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise listings by mileage, power, inventory speed and risk segment."""
    return supply.listing_segments(load_listings(spark, data_dir))


def daily_active_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily active inventory by brand."""
    return supply.daily_active_stock(load_listings(spark, data_dir))


def median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact median asking price across all listings."""
    return prices.median_price(load_listings(spark, data_dir))


def price_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price by vehicle age."""
    return prices.price_by_age(load_listings(spark, data_dir))


def price_by_mileage_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean price by mileage band."""
    return prices.price_by_mileage_band(load_listings(spark, data_dir))


def price_by_power_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing share and mean price by power band."""
    return prices.price_by_power_band(load_listings(spark, data_dir))


def price_by_fuel_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing count and mean price by fuel type."""
    return prices.price_by_fuel_type(load_listings(spark, data_dir))


def damage_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the asking price penalty for unrepaired damage."""
    return prices.damage_penalty(load_listings(spark, data_dir))


def gearbox_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the asking price premium for an automatic gearbox."""
    return prices.gearbox_premium(load_listings(spark, data_dir))


def peer_adjusted_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's damage penalty and automatic premium within peer groups."""
    return prices.peer_adjusted_premiums(load_listings(spark, data_dir))


def model_depreciation_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's depreciation curve by vehicle age."""
    return prices.model_depreciation_curves(
        peer_price_percentiles(load_listings(spark, data_dir))
    )


def price_driver_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate age, mileage, power and listing duration with price."""
    return price_drivers.price_driver_correlations(load_listings(spark, data_dir))


def price_variance_by_attribute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank attributes by explained price variance."""
    return price_drivers.price_variance_by_attribute(load_listings(spark, data_dir))


def inventory_speed_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down inventory into fast, normal and slow movers."""
    return inventory.inventory_speed_mix(load_listings(spark, data_dir))


def inventory_risk_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down inventory by holding risk."""
    return inventory.inventory_risk_mix(load_listings(spark, data_dir))


def slowest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten high-volume models with the longest listing duration."""
    return inventory.slowest_models(load_listings(spark, data_dir))


def fastest_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten high-volume models with the shortest listing duration."""
    return inventory.fastest_models(load_listings(spark, data_dir))


def liquidity_by_vehicle_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare listing duration across vehicle types."""
    return inventory.liquidity_by_vehicle_type(load_listings(spark, data_dir))


def liquidity_by_price_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare listing duration by price position within the peer group."""
    return inventory.liquidity_by_price_position(load_scored(spark, data_dir))


def listing_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate listing survival by brand, accounting for right-censoring at the crawl's end."""
    return inventory.listing_survival_curve(load_listings(spark, data_dir))


def relisted_vehicle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group listings of the same vehicle and compute its total days on market."""
    columns = (
        *relisting.SAME_CAR_KEYS,
        "price",
        "date_created",
        "last_seen",
        "listing_days",
    )
    return relisting.relisted_vehicle_groups(load_numbered(spark, data_dir, *columns))


def abtest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the marketplace's A/B test groups."""
    return experiments.abtest_summary(load_listings(spark, data_dir))


def abtest_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the differences between A/B test groups for statistical significance."""
    return experiments.abtest_significance(load_listings(spark, data_dir))


def geographic_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate listing counts and mean prices on a half-degree grid."""
    return geography.geographic_activity(load_listings(spark, data_dir))


def market_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas of high listing density."""
    return geography.market_hotspots(load_listings(spark, data_dir))


def regional_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return supply and peer-adjusted price levels by region."""
    postal_areas = read_postal_areas(spark, data_dir)
    return price_levels.regional_price_levels(
        load_scored(spark, data_dir), postal_areas
    )


def weekly_price_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peer-adjusted price levels by week."""
    return price_levels.weekly_price_levels(load_scored(spark, data_dir))


def pricing_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a buyer-facing matrix of mean prices by model and mileage band."""
    return dashboard.pricing_matrix(load_listings(spark, data_dir))


def dashboard_measure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute a cube of dashboard measures over brand, fuel, gearbox and mileage band."""
    return dashboard.dashboard_measure_cube(load_scored(spark, data_dir))


def title_word_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peer-adjusted price index and mean listing duration by title word."""
    return titles.title_word_premiums(load_scored(spark, data_dir))
