"""Measure the underpriced flag's sensitivity to peer definition, thresholds and look-ahead bias."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.labels import first_match
from forecourt.functions.listing import (
    underpriced_conditions,
    meets_underpriced_criteria,
)
from forecourt.functions.numbers import safe_percent, to_money
from forecourt.functions.times import day_number
from forecourt.operators.aggregates import global_summary, grouped_summary
from forecourt.operators.joins import lookup_join
from forecourt.operators.quantiles import (
    TOTAL_WEIGHT,
    merge_histograms,
    trailing_percentiles,
)
from forecourt.operators.rows import alias_columns, explode_rows
from forecourt.plans.benchmarks import compute_benchmarks_from_counts, price_counts
from forecourt.rules import DEFAULT_RULES, UNDAMAGED, Rules
from forecourt.schema import MODEL_KEYS, PEER_KEYS
from forecourt.scratch import checkpoint


@dataclass(frozen=True)
class ThresholdGrid:
    """Candidate values for each threshold of the underpriced flag."""

    price_percentile: Sequence[int] = (10, 25, 50)
    min_year: Sequence[int] = (2000, 2003, 2008)
    kilometer_limit: Sequence[int] = (100_000, 150_000, 200_000)
    min_peers: Sequence[int] = (1, 5, 30)


DEFAULT_GRID = ThresholdGrid()


def opportunity_funnel(scored: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Apply the flag's conditions in sequence and count the listings each one filters out.

    ``near_misses`` counts listings that fail only that condition and would be flagged without it.
    """
    conditions = underpriced_conditions(F.col("model_price_p25"), rules)
    failure_count = sum((~condition).cast("int") for condition in conditions.values())
    steps, passed_previous = [], F.lit(True)
    for step_number, (name, condition) in enumerate(conditions.items(), 1):
        remaining_count = F.count_if(passed_previous & condition)
        steps.append(
            {
                "step": step_number,
                "condition": name,
                "removed_listings": F.count_if(passed_previous & ~condition),
                "remaining_listings": remaining_count,
                "remaining_percent": safe_percent(remaining_count, F.count("*")),
                "near_misses": F.count_if(~condition & (failure_count == 1)),
            }
        )
        passed_previous &= condition
    return scored.agg(explode_rows(*steps))


def peer_definition_comparison(
    listings: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare flag counts per registration year for year-level and model-level peer groups.

    Pooling all years tends to flag cars just for being old, and to miss underpriced newer ones.
    """
    counts = checkpoint(price_counts(listings))
    benchmarked = _with_lower_quartile(listings, counts, PEER_KEYS, "year_p25")
    benchmarked = _with_lower_quartile(benchmarked, counts, MODEL_KEYS, "model_p25")
    year_flag, model_flag = (
        meets_underpriced_criteria(F.col(p25), rules)
        for p25 in ("year_p25", "model_p25")
    )
    return grouped_summary(
        benchmarked,
        ["registration_year"],
        flagged_both=F.count_if(year_flag & model_flag),
        flagged_year_aware_only=F.count_if(year_flag & ~model_flag),
        flagged_model_level_only=F.count_if(~year_flag & model_flag),
        flagged_neither=F.count_if(~year_flag & ~model_flag),
    )


def opportunity_rule_sensitivity(
    listings: DataFrame,
    grid: ThresholdGrid = DEFAULT_GRID,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count the listings that each combination of thresholds would flag.

    To avoid a cross join with the grid, listings are binned by the strictest value they pass for
    each threshold, which yields roughly as many bins as the grid has combinations.
    """
    keys = rules.peer_keys
    percentiles = {f"p{p}": p for p in grid.price_percentile}
    thresholds = compute_benchmarks_from_counts(
        checkpoint(price_counts(listings, keys)), keys, percentiles
    )
    price = F.when(F.col("damage_status") == UNDAMAGED, F.col("price"))
    criteria = {
        "price_percentile": [
            (price < F.col(f"p{p}"), p) for p in sorted(grid.price_percentile)
        ],
        "min_year": [
            (F.col("registration_year") >= y, y) for y in sorted(grid.min_year)[::-1]
        ],
        "kilometer_limit": [
            (F.col("kilometer") < k, k) for k in sorted(grid.kilometer_limit)
        ],
        "min_peers": [
            (F.col("peer_group_size") >= n, n) for n in sorted(grid.min_peers)[::-1]
        ],
    }
    bin_keys = alias_columns(
        {name: first_match(cases, None) for name, cases in criteria.items()}
    )
    bins = grouped_summary(
        lookup_join(listings, thresholds, keys), bin_keys, size=F.count("*")
    )

    scenarios = global_summary(
        bins, classes=F.collect_list(F.struct("*")), total=F.sum("size")
    )
    for name in criteria:
        scenarios = scenarios.withColumn(
            name, F.explode(F.lit(list(getattr(grid, name))))
        )

    def add_if_flagged(acc: Column, listing_bin: Column) -> Column:
        flagged = (
            (listing_bin["price_percentile"] <= F.col("price_percentile"))
            & (listing_bin["min_year"] >= F.col("min_year"))
            & (listing_bin["kilometer_limit"] <= F.col("kilometer_limit"))
            & (listing_bin["min_peers"] >= F.col("min_peers"))
        )
        return acc + F.when(flagged, listing_bin["size"]).otherwise(0)

    flagged_count = F.aggregate("classes", F.lit(0).cast("bigint"), add_if_flagged)
    flagged_share = safe_percent("underpriced_count", "total").alias(
        "underpriced_share_percent"
    )
    scenario_counts = scenarios.withColumn("underpriced_count", flagged_count)
    return scenario_counts.select(*criteria, "underpriced_count", flagged_share)


def opportunity_backtest(
    clean: DataFrame, lookback_days: int = 28, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Flag each listing against peers from the preceding ``lookback_days``, and against all peers.

    Listings with the same peer group and creation day share a lookback window, so percentiles are
    computed once per group and day from price histograms.
    """
    keys = rules.peer_keys
    day_keys = [*keys, "day"]
    listings = clean.withColumn("day", day_number("date_created"))
    counts = checkpoint(price_counts(listings, day_keys))

    trailing = trailing_percentiles(
        counts, keys, "day", lookback_days, {"p25": 25}
    ).select(
        *day_keys,
        to_money("p25").alias("earlier_p25"),
        F.col(TOTAL_WEIGHT).alias("earlier_peers"),
    )

    df = _with_lower_quartile(
        lookup_join(listings, trailing, day_keys), counts, keys, "final_p25"
    )
    return df.select(
        "listing_id",
        "price",
        F.coalesce("earlier_peers", F.lit(0)).alias("earlier_peers"),
        "earlier_p25",
        meets_underpriced_criteria(F.col("earlier_p25"), rules).alias(
            "flagged_at_creation"
        ),
        meets_underpriced_criteria(F.col("final_p25"), rules).alias(
            "flagged_in_hindsight"
        ),
    )


def _with_lower_quartile(
    listings: DataFrame, counts: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add each listing's group p25, from price counts at the grain of ``keys`` or finer."""
    quartiles = compute_benchmarks_from_counts(
        checkpoint(merge_histograms(counts, keys)), keys, {output_col: 25}
    )
    return lookup_join(listings, quartiles.select(*keys, output_col), keys)
