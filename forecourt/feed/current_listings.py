"""The latest valid state of every advert, upserted incrementally from the feed."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.feed.sightings import SIGHTING_ORDER, get_valid_deliveries
from forecourt.operators.aggregates import grouped_summary
from forecourt.rules import DEFAULT_RULES, Rules
from forecourt.schema import MONEY_TYPE
from forecourt.scratch import checkpoint
from forecourt.sources.keyed import KeyedTable

_SCHEMA = f"""
    ad_id bigint, sighting_id bigint, first_seen timestamp_ntz, last_seen timestamp_ntz,
    brand string, model string, registration_year int, price {MONEY_TYPE}, kilometer int,
    damage_status string, listing_days int, inventory_speed_segment string,
    inventory_risk_segment string
"""


class AdvertChanges(NamedTuple):
    """The state of a batch's adverts before and after the merge."""

    before: DataFrame
    after: DataFrame


class CurrentListings:
    """A stored table with each advert's latest sighting and the time it was first seen.

    The merge uses only max and min aggregates, so the result is independent of arrival order,
    batch boundaries and duplicate deliveries.
    """

    def __init__(
        self, spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.table = KeyedTable(spark, location, _SCHEMA, ["ad_id"])
        self.rules = rules

    def merge(self, feed_batch: DataFrame, batch_id: int) -> AdvertChanges:
        """Upsert the batch's adverts. Batch ids must increase; usable with ``foreachBatch``."""
        metadata_cols = ("ad_id", "first_seen", *SIGHTING_ORDER)
        state_cols = [name for name in self.table.columns if name not in metadata_cols]

        def get_latest_state(df: DataFrame) -> DataFrame:
            latest = F.max(F.struct(*SIGHTING_ORDER, *state_cols))
            adverts = grouped_summary(
                df, ["ad_id"], first_seen=F.min("first_seen"), now=latest
            )
            return adverts.select("ad_id", "first_seen", "now.*")

        sightings = get_valid_deliveries(feed_batch, state_cols, self.rules)
        incoming = checkpoint(
            get_latest_state(sightings.withColumn("first_seen", F.col("last_seen")))
        )
        existing = checkpoint(
            self.table.read(before=batch_id, matching=incoming.select("ad_id"))
        )
        merged = get_latest_state(existing.unionByName(incoming))
        self.table.apply(batch_id, merged)
        return AdvertChanges(existing, merged)

    def read(self) -> DataFrame:
        """Read the table."""
        return self.table.read()
