"""Feed queries over a data directory. Output tables are written to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.feed import price_history, weekly_market
from forecourt.feed.batches import split_by_arrival
from forecourt.feed.current_listings import CurrentListings
from forecourt.feed.live_benchmarks import LiveBenchmarks
from forecourt.plans.datasets import load_listings
from forecourt.scratch import create_scratch_dir
from forecourt.sources.inputs import read_feed
from forecourt.sources.tables import Table


def _feed_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return split_by_arrival(read_feed(spark, data_dir), F.col("sent_at"))


def upsert_current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed, batch by batch, into a table of each advert's latest state."""
    adverts = CurrentListings(spark, create_scratch_dir(spark, "current-listings"))
    for batch_id, batch in enumerate(_feed_batches(spark, data_dir)):
        adverts.merge(batch, batch_id)
    return adverts.read()


def refresh_peer_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise benchmarks from the snapshot and update them incrementally from the feed."""
    benchmarks = LiveBenchmarks(spark, create_scratch_dir(spark, "live-benchmarks"))
    benchmarks.start(load_listings(spark, data_dir))
    for batch_id, batch in enumerate(_feed_batches(spark, data_dir)):
        benchmarks.merge(batch, batch_id)
    return benchmarks.read()


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store each advert's price history with validity intervals."""
    history = price_history.listing_price_history(read_feed(spark, data_dir))
    return Table(spark, create_scratch_dir(spark, "price-history")).replace(history)


def price_cuts_by_week_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and size of price cuts by advert age in weeks."""
    return price_history.price_cuts_by_week_online(read_feed(spark, data_dir))


def approx_weekly_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches of the feed, and estimate each brand's weekly metrics from them."""
    summaries = weekly_market.daily_summaries(read_feed(spark, data_dir))
    stored = Table(spark, create_scratch_dir(spark, "daily-summaries")).replace(
        summaries
    )
    return weekly_market.weekly_market(stored)
