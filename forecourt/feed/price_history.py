"""Asking price history per advert.

A promoted advert can heavily skew the feed, so no step puts all of an advert's rows in one task.
Instead, the feed is sorted globally and adjacent rows are compared with lag and lead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.feed.sightings import SIGHTING_ORDER, get_valid_sightings
from forecourt.functions.numbers import discount_percent, safe_percent
from forecourt.operators.aggregates import grouped_summary
from forecourt.operators.joins import lookup_join
from forecourt.operators.ordering import assign_row_id, with_lag_lead
from forecourt.operators.rows import filter_not_null
from forecourt.rules import DEFAULT_RULES, Rules
from forecourt.schema import MONEY_TYPE

_FEED_ORDER = ("ad_id", *SIGHTING_ORDER)


def listing_price_history(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build an SCD Type 2 history, with one row per run of an advert's sightings at the same price.

    A run is valid from its first sighting until the next run starts; the last has a null
    ``valid_to``. Returning to an earlier price starts a new run.
    """
    sightings = assign_row_id(
        get_valid_sightings(feed, ["price"], rules), _FEED_ORDER, "position"
    )
    price = F.col("price")
    previous_price = F.col("previous_price")
    run_starts = _with_previous_price(sightings).filter(
        ~price.eqNullSafe(previous_price)
    )
    runs = assign_row_id(run_starts, ["position"], "run")

    # Adverts with a single run need no lookup entry, since their only version is 1.
    first_runs = grouped_summary(
        runs, ["ad_id"], first_run=F.min("run"), runs=F.count("*")
    )
    runs = lookup_join(runs, first_runs.filter(F.col("runs") > 1), ["ad_id"])
    runs = with_lag_lead(
        runs, "run", F.struct("position", "ad_id", "last_seen"), next=1
    )

    version = F.col("run") - F.coalesce("first_run", "run") + 1
    valid_to = F.when(F.col("next.ad_id") == F.col("ad_id"), F.col("next.last_seen"))
    end_position = F.coalesce("next.position", F.lit(sightings.count() + 1))
    return runs.select(
        "ad_id",
        version.cast("int").alias("price_version"),
        price,
        F.col("last_seen").alias("valid_from"),
        valid_to.alias("valid_to"),
        (end_position - F.col("position")).alias("sighting_count"),
        (price - previous_price).cast(MONEY_TYPE).alias("price_change"),
    )


def price_cuts_by_week_online(
    feed: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Report the frequency and size of price cuts by week online, to help time a buyer's offer.

    A revisit is any sighting after an advert's first, and is compared with the previous sighting.
    Week 1 is the first seven days from the advert's creation.
    """
    sightings = get_valid_sightings(feed, ["price", "listing_days"], rules)
    sightings = _with_previous_price(assign_row_id(sightings, _FEED_ORDER, "position"))
    cut_percent = discount_percent("price", "previous_price")
    return grouped_summary(
        filter_not_null(sightings, ["previous_price"]),
        [(F.floor(F.col("listing_days") / 7) + 1).cast("int").alias("week_online")],
        revisits=F.count("*"),
        price_cuts=F.count_if(cut_percent > 0),
        price_rises=F.count_if(cut_percent < 0),
        cut_share_percent=safe_percent(F.count_if(cut_percent > 0), F.count("*")),
        average_cut_percent=F.avg(F.when(cut_percent > 0, cut_percent)),
    ).orderBy("week_online")


def _with_previous_price(sightings: DataFrame) -> DataFrame:
    """Add ``previous_price`` from the advert's previous sighting; null for its first sighting."""
    lagged = with_lag_lead(
        sightings, "position", F.struct("ad_id", "price"), previous=-1
    )
    previous_price = F.when(
        F.col("previous.ad_id") == F.col("ad_id"), F.col("previous.price")
    )
    return lagged.withColumn("previous_price", previous_price).drop("previous")
