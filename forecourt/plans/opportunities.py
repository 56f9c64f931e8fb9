"""Score listings against their peer group benchmarks.

The underpriced flag is a screening aid: it helps buyers prioritise listings but does not guarantee
a profitable purchase.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.functions.labels import composite_key
from forecourt.functions.listing import meets_underpriced_criteria
from forecourt.functions.numbers import discount_percent
from forecourt.operators.joins import Lookup
from forecourt.plans.benchmarks import peer_price_percentiles
from forecourt.rules import DEFAULT_RULES, NORMAL, UNDERPRICED, Rules
from forecourt.schema import MODEL_KEYS, OPPORTUNITY_COLUMNS, PEER_KEYS

# Listing columns required for scoring.
SCORING_COLUMNS = (*PEER_KEYS, "price", "kilometer", "damage_status")


def score_listings(
    listings: DataFrame,
    benchmarks: DataFrame | Lookup | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Add the peer benchmark, the underpriced flag and the discount to every listing.

    If ``benchmarks`` is omitted, it is computed from ``listings``. A listing with a null peer key
    gets null benchmarks and is never flagged.
    """
    if benchmarks is None:
        benchmarks = peer_price_percentiles(listings, rules.peer_keys)
    if not isinstance(benchmarks, Lookup):
        benchmarks = Lookup(benchmarks, rules.peer_keys)
    is_underpriced = meets_underpriced_criteria(F.col("model_price_p25"), rules)
    return benchmarks.join(listings).withColumns(
        {
            "underpriced_flag": F.when(is_underpriced, UNDERPRICED).otherwise(NORMAL),
            "discount_to_median_percent": discount_percent(
                "price", "model_price_median"
            ),
            "brand_model_key": composite_key(MODEL_KEYS, " | "),
        }
    )


def procurement_opportunities(
    clean: DataFrame,
    benchmarks: DataFrame | Lookup | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the opportunity table: one scored row per clean listing, flagged or not."""
    return score_listings(clean, benchmarks, rules).select(*OPPORTUNITY_COLUMNS)


def model_level_opportunities(
    clean: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the opportunity table with all years of a model as one peer group."""
    return procurement_opportunities(clean, rules=replace(rules, peer_keys=MODEL_KEYS))
