"""Detect changes to the opportunity list caused by a new delivery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.labels import first_match
from forecourt.functions.listing import is_flagged
from forecourt.operators.aggregates import grouped_summary
from forecourt.operators.joins import lookup_join
from forecourt.operators.ordering import filter_and_renumber
from forecourt.operators.skew import replicate_rows
from forecourt.plans.opportunities import score_listings
from forecourt.plans.warehouse import (
    BENCHMARK_TABLE,
    CHANGES_TABLE,
    Warehouse,
    make_uniqueness_check,
)
from forecourt.rules import NORMAL, UNDERPRICED
from forecourt.schema import SOURCE_COLUMNS
from forecourt.scratch import checkpoint
from forecourt.sources.inputs import conform_raw


def apply_delivery(
    raw: DataFrame, delivered_lines: DataFrame, warehouse: Warehouse
) -> DataFrame:
    """Load CSV files, rebuild the tables from them and ``raw``, then write and return the changes.

    The baseline is the opportunity list for ``raw`` and all other loaded files, so the job is
    idempotent. Malformed lines go to the warehouse's load quarantine.

    A delivery only adds listings and preserves the order of existing ones. All listings are therefore
    cleaned and sorted once, and the baseline is derived by filtering out the delivered listings.
    """
    rules = warehouse.rules
    loads = warehouse.loads()
    raw = conform_raw(raw)
    loads.load(delivered_lines)
    loaded = loads.raw_listings()
    delivered_files = delivered_lines.select("file_id").distinct()
    loaded = lookup_join(
        loaded, delivered_files.withColumn("delivered", F.lit(True)), ["file_id"]
    )
    listings = raw.unionByName(
        conform_raw(loaded, keep=["delivered"]), allowMissingColumns=True
    )
    clean = warehouse.write_market_tables(listings, keep=["delivered"])

    previous_clean = filter_and_renumber(clean, "listing_id", F.isnull("delivered"))
    previous_scored = score_listings(previous_clean, rules=rules)
    benchmarks = warehouse.table(BENCHMARK_TABLE).read()
    changes = opportunity_list_changes(
        previous_scored, score_listings(clean, benchmarks, rules)
    )
    return warehouse.table(CHANGES_TABLE).replace(
        changes, check=make_uniqueness_check(["listing_id"])
    )


def opportunity_list_changes(
    previous_scored: DataFrame, current_scored: DataFrame
) -> DataFrame:
    """Return each current scored listing with its previous id, previous p25 and flag change.

    Listings match if they are equal apart from the id. Duplicates have consecutive ids and equal
    scores, so each side aggregates them to one row in a single shuffle. They are then paired by
    offset from the first id, which avoids ranking them in a single task.
    """
    previous = previous_scored.select(
        _content_hash(previous_scored),
        F.col("listing_id").alias("previous_id"),
        F.col("model_price_p25").alias("previous_p25"),
        is_flagged().alias("was_flagged"),
    )
    current = current_scored.select(
        _content_hash(current_scored),
        "listing_id",
        "price",
        "model_price_p25",
        is_flagged().alias("flagged"),
    )
    content_groups = grouped_summary(
        previous.unionByName(current, allowMissingColumns=True),
        ["content"],
        first_id=F.min("listing_id"),
        price=F.min("price"),
        model_price_p25=F.min("model_price_p25"),
        flagged=F.bool_or("flagged"),
        copies=F.count("listing_id"),
        first_previous_id=F.min("previous_id"),
        previous_p25=F.min("previous_p25"),
        was_flagged=F.bool_or("was_flagged"),
        previous_copies=F.count("previous_id"),
    )
    paired = replicate_rows(
        checkpoint(content_groups.drop("content")), "copies", "distance"
    )

    offset = F.col("distance")
    flagged = F.col("flagged")
    was_flagged = F.col("was_flagged")
    has_previous = offset < F.col("previous_copies")
    flag_change = first_match(
        [
            (has_previous & (flagged == was_flagged), "unchanged"),
            (has_previous & was_flagged, "lost"),
            (has_previous, "gained"),
        ],
        "new",
    )
    return paired.select(
        (F.col("first_id") + offset).alias("listing_id"),
        F.when(has_previous, F.col("first_previous_id") + offset).alias(
            "previous_listing_id"
        ),
        "price",
        "model_price_p25",
        F.when(has_previous, F.col("previous_p25")).alias("previous_p25"),
        F.when(flagged, UNDERPRICED).otherwise(NORMAL).alias("underpriced_flag"),
        flag_change.alias("flag_change"),
    )


def _content_hash(listings: DataFrame) -> Column:
    """Return a SHA-256 hash of the source columns, equal exactly when rows tie in the id sort order.

    Strings are hashed as bytes to match the sort comparison. Adding zero normalises -0.0 to 0.0.
    """
    dtypes = dict(listings.dtypes)

    def normalise_column(name: str) -> Column:
        value = F.col(name)
        if dtypes[name] == "string":
            return value.cast("binary")
        return value + 0.0 if dtypes[name] == "double" else value

    values = (normalise_column(name).alias(name) for name in SOURCE_COLUMNS)
    return F.unhex(F.sha2(F.to_json(F.struct(*values)), 256)).alias("content")
