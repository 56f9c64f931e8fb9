"""Peer group price analysis: fallback benchmarks, price ranks and outlier trimming."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.labels import first_match
from forecourt.functions.numbers import cents, discount_percent, safe_percent, to_money
from forecourt.operators.joins import lookup_join
from forecourt.operators.quantiles import (
    RUNNING_WEIGHT,
    VALUE,
    WEIGHT,
    build_histogram,
    with_running_weights,
)
from forecourt.operators.rows import filter_not_null
from forecourt.operators.trimming import trim_outliers
from forecourt.plans.benchmarks import compute_benchmarks_from_counts, price_counts
from forecourt.schema import MODEL_KEYS, PEER_KEYS
from forecourt.scratch import checkpoint

# Ordered from finest to coarsest grain. The whole market is the final fallback.
_BENCHMARK_LEVELS = {"year": PEER_KEYS, "model": MODEL_KEYS, "brand": ("brand",)}


def fallback_benchmarks(clean: DataFrame, min_size: int = 10) -> DataFrame:
    """Benchmark every listing against its finest-grained group of at least ``min_size`` listings.

    A level is skipped if any of its keys is null. The market-wide fallback has no minimum size.
    """
    level_keys = [*_BENCHMARK_LEVELS.values(), ()]
    counts = (
        build_histogram(clean, PEER_KEYS, cents("price"))
        .groupingSets([[VALUE, *keys] for keys in level_keys], VALUE, *PEER_KEYS)
        .agg(F.bit_count(F.grouping_id()).alias("widened"), F.sum(WEIGHT).alias(WEIGHT))
    )
    percentiles = {"benchmark_p25": 25, "benchmark_median": 50}
    benchmarks = compute_benchmarks_from_counts(
        checkpoint(counts), ["widened", *PEER_KEYS], percentiles, size="benchmark_size"
    )
    benchmarks = checkpoint(benchmarks)

    def get_benchmarks(level: str, keys: tuple[str, ...]) -> DataFrame:
        benchmark = F.struct(
            F.lit(level).alias("benchmark_level"), "benchmark_size", *percentiles
        )
        groups = benchmarks.filter(F.col("widened") == len(PEER_KEYS) - len(keys))
        return groups.select(*keys, benchmark.alias(f"{level}_benchmark"))

    for level, keys in _BENCHMARK_LEVELS.items():
        meets_min_size = F.col(f"{level}_benchmark.benchmark_size") >= min_size
        clean = lookup_join(
            clean, get_benchmarks(level, keys).filter(meets_min_size), keys
        )

    candidates = [f"{level}_benchmark" for level in _BENCHMARK_LEVELS]
    return (
        clean.withColumn(
            "chosen", F.coalesce(*candidates, get_benchmarks("market", ()).scalar())
        )
        .select("listing_id", "price", "chosen.*")
        .withColumn(
            "discount_to_median_percent", discount_percent("price", "benchmark_median")
        )
    )


def peer_price_position(clean: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Rank each price within its peer group and label outliers.

    An outlier is more than ``iqr_multiplier`` interquartile ranges below p25 or above p75.
    """
    counts = checkpoint(price_counts(clean))
    cheaper_count = (F.col(RUNNING_WEIGHT) - F.col(WEIGHT)).alias("cheaper_peers")
    ranks = with_running_weights(counts, PEER_KEYS).select(
        *PEER_KEYS, VALUE, cheaper_count
    )

    listings = filter_not_null(clean, PEER_KEYS).withColumn(VALUE, cents("price"))
    listings = lookup_join(listings, ranks, [*PEER_KEYS, VALUE])
    listings = lookup_join(
        listings, compute_benchmarks_from_counts(counts, PEER_KEYS), PEER_KEYS
    )

    price = F.col(VALUE)
    p25 = cents("model_price_p25")
    p75 = cents("model_price_p75")
    margin = iqr_multiplier * (p75 - p25)
    outlier = first_match(
        [(price < p25 - margin, "low"), (price > p75 + margin, "high")], "none"
    )
    return listings.select(
        "listing_id",
        "price",
        "peer_group_size",
        "cheaper_peers",
        safe_percent("cheaper_peers", F.col("peer_group_size") - 1).alias(
            "price_rank_percent"
        ),
        outlier.alias("price_outlier"),
    )


def trimmed_peer_prices(listings: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return each peer group's price range after iteratively removing all outliers."""
    return trim_outliers(price_counts(listings), PEER_KEYS, iqr_multiplier).select(
        *PEER_KEYS,
        F.col("passes").alias("trim_rounds"),
        "kept_count",
        "removed_count",
        to_money("lowest").alias("min_kept_price"),
        to_money("highest").alias("max_kept_price"),
        (F.col("mean") / 100).alias("average_kept_price"),
    )
