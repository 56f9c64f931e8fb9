"""Detect and standardise brand and model spelling variants.

Peer groups use exact string matching, so a difference in case or whitespace isolates a listing in
a tiny group, where it cannot be identified as underpriced.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.labels import ascii_lower
from forecourt.functions.measures import total_listings
from forecourt.operators.aggregates import grouped_summary
from forecourt.operators.joins import lookup_join
from forecourt.operators.rows import filter_not_null
from forecourt.schema import MODEL_KEYS
from forecourt.scratch import checkpoint


def normalise_spelling(column_name: str) -> Column:
    """Lowercase the ASCII letters in a string column and remove all whitespace."""
    return F.regexp_replace(ascii_lower(F.col(column_name)), r"[\s\p{Z}]", "")


def spelling_variants(listings: DataFrame) -> DataFrame:
    """List brand/model pairs that differ from their canonical spelling only in case or whitespace.

    The canonical spelling is the most frequent one, with ties going to the first by code point.
    """
    normalised_keys = {f"plain_{key}": normalise_spelling(key) for key in MODEL_KEYS}
    spellings = (
        filter_not_null(listings, MODEL_KEYS).groupBy(*MODEL_KEYS).agg(total_listings())
    )
    spellings = checkpoint(spellings.withColumns(normalised_keys))

    sort_key = F.struct(-F.col("total_listings"), *MODEL_KEYS)
    canonical = grouped_summary(
        spellings,
        list(normalised_keys),
        usual_brand=F.min_by("brand", sort_key),
        usual_model=F.min_by("model", sort_key),
        usual_listings=F.max("total_listings"),
    )
    is_canonical = (F.col("brand") == F.col("usual_brand")) & (
        F.col("model") == F.col("usual_model")
    )
    return (
        lookup_join(spellings, canonical, list(normalised_keys))
        .filter(~is_canonical)
        .drop(*normalised_keys)
    )


def standardise_model_spellings(listings: DataFrame) -> DataFrame:
    """Replace brand and model with their canonical spellings. Optional; run before benchmarking."""
    canonical_cols = {key: f"usual_{key}" for key in MODEL_KEYS}
    variants = spelling_variants(listings).select(
        *canonical_cols, *canonical_cols.values()
    )
    standardised = {
        key: F.coalesce(replacement, key) for key, replacement in canonical_cols.items()
    }
    return (
        lookup_join(listings, variants, MODEL_KEYS)
        .withColumns(standardised)
        .drop(*canonical_cols.values())
    )
