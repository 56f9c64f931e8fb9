"""Price and listing duration metrics by title word."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.listing import is_flagged
from forecourt.operators.aggregates import grouped_summary
from forecourt.operators.joins import lookup_join
from forecourt.operators.quantiles import WEIGHT, build_histogram, summarise_histogram
from forecourt.operators.rows import filter_not_null
from forecourt.scratch import checkpoint

_WORD = r"[\p{L}\p{Nd}]+"


def title_word_premiums(scored: DataFrame, min_listings: int = 100) -> DataFrame:
    """Return the exact median price index (peer median = 100) for each frequent title word."""
    price_index = (
        100 * F.col("price").cast("double") / F.col("model_price_median").cast("double")
    )
    listing_words = filter_not_null(scored, ["model_price_median"]).withColumn(
        "word", F.explode_outer(_distinct_words(F.col("name")))
    )
    measures = {"flagged": F.count_if(is_flagged()), "days": F.sum("listing_days")}
    histogram = checkpoint(
        build_histogram(listing_words, ["word"], price_index, **measures)
    )
    word_counts = grouped_summary(histogram, ["word"], listings=F.sum(WEIGHT))
    frequent = word_counts.filter(F.col("listings") >= min_listings).select("word")
    return summarise_histogram(
        lookup_join(histogram, frequent, ["word"], "semi"), ["word"]
    ).select(
        "word",
        F.col(WEIGHT).alias("total_listings"),
        F.col("flagged").alias("underpriced_count"),
        F.col("median").alias("price_index"),
        (F.col("days") / F.col(WEIGHT)).alias("average_listing_days"),
    )


def _distinct_words(title: Column) -> Column:
    """Return distinct alphanumeric tokens, lowercased with a locale-independent collation."""

    def lowercase(word: Column) -> Column:
        return F.collate(F.lower(F.collate(word, "UNICODE")), "UTF8_BINARY").cast(
            "string"
        )

    return F.array_distinct(
        F.transform(F.regexp_extract_all(title, F.lit(_WORD), 0), lowercase)
    )
