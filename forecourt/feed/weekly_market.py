"""Weekly market metrics, rolled up from compact daily summaries to avoid rescanning the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.feed.sightings import get_valid_sightings
from forecourt.functions.numbers import cents, to_money
from forecourt.functions.times import week_start
from forecourt.operators.aggregates import grouped_summary
from forecourt.rules import DEFAULT_RULES, Rules

# A HyperLogLog sketch of 2^14 registers has a standard error of 0.8%.
_ADVERT_SKETCH_PRECISION = 14
# A KLL sketch of this size has a normalised rank error below 0.4%, with 99% confidence.
_PRICE_SKETCH_SIZE = 800


def daily_summaries(feed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build one summary per brand and day, at most about 30 kB regardless of sighting count."""
    return grouped_summary(
        get_valid_sightings(feed, ["brand", "price"], rules),
        [F.to_date("last_seen").alias("seen_date"), "brand"],
        sighting_count=F.count("*"),
        advert_sketch=F.hll_sketch_agg("ad_id", _ADVERT_SKETCH_PRECISION),
        price_sketch=F.kll_sketch_agg_bigint(cents("price"), _PRICE_SKETCH_SIZE),
    )


def weekly_market(summaries: DataFrame) -> DataFrame:
    """Roll up daily summaries to weekly sightings and estimated advert counts and median prices."""
    merged_sketch = F.kll_merge_agg_bigint("price_sketch", _PRICE_SKETCH_SIZE)
    return grouped_summary(
        summaries,
        [week_start("seen_date").alias("week_start"), "brand"],
        sighting_count=F.sum("sighting_count"),
        approx_adverts=F.hll_sketch_estimate(F.hll_union_agg("advert_sketch")),
        approx_median_price=to_money(
            F.kll_sketch_get_quantile_bigint(merged_sketch, F.lit(0.5))
        ),
    )
