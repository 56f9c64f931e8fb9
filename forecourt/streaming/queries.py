"""Queries that replay a data directory through each streaming job, using a new scratch location."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.parsing import parse_timestamp
from forecourt.plans.benchmarks import peer_price_percentiles
from forecourt.plans.datasets import load_listings
from forecourt.scratch import create_scratch_dir
from forecourt.sources.inputs import read_feed, read_raw_listings
from forecourt.streaming.alerts import OpportunityAlerts
from forecourt.streaming.cleaning import ListingCleaner
from forecourt.streaming.daily_supply import DailySupply
from forecourt.streaming.job import StreamJob
from forecourt.streaming.quality_monitor import QualityMonitor
from forecourt.streaming.replay import replay_as_stream
from forecourt.streaming.spells import ListingSessions
from forecourt.streaming.watchlist import SlowMoverWatchlist


def _replay_feed(job: StreamJob, data_dir: str) -> DataFrame:
    return replay_as_stream(job, read_feed(job.spark, data_dir), F.col("sent_at"))


def stream_clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the snapshot as crawl files into a clean table and a quarantine table."""
    job = ListingCleaner(spark, create_scratch_dir(spark, "listing-cleaner"))
    return replay_as_stream(
        job, read_raw_listings(spark, data_dir), parse_timestamp(F.col("datecrawled"))
    )


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the feed's data quality violations per hour."""
    return _replay_feed(
        QualityMonitor(spark, create_scratch_dir(spark, "quality")), data_dir
    )


def stream_daily_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily ad counts and prices per brand, excluding sightings past the maximum delay."""
    return _replay_feed(
        DailySupply(spark, create_scratch_dir(spark, "daily-supply")), data_dir
    )


def stream_opportunity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per ad and price flagged as underpriced against the snapshot's benchmarks."""
    benchmarks_df = peer_price_percentiles(load_listings(spark, data_dir))
    job = OpportunityAlerts(spark, create_scratch_dir(spark, "alerts"), benchmarks_df)
    return _replay_feed(job, data_dir)


def stream_listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each ad's sightings into sessions, starting a new one after a gap of over a week."""
    return _replay_feed(
        ListingSessions(spark, create_scratch_dir(spark, "spells")), data_dir
    )


def stream_slow_mover_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ads online for over 30 days, with their price cuts."""
    return _replay_feed(
        SlowMoverWatchlist(spark, create_scratch_dir(spark, "watchlist")), data_dir
    )
