"""A streaming watchlist of slow-moving ads and their price cuts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from forecourt.feed.sightings import SIGHTING_ORDER, get_valid_sightings
from forecourt.functions.listing import is_slow
from forecourt.functions.numbers import discount_percent
from forecourt.operators.aggregates import grouped_summary
from forecourt.operators.ordering import SLICE, range_slices
from forecourt.rules import DEFAULT_RULES, Rules
from forecourt.schema import MONEY_TYPE
from forecourt.scratch import checkpoint
from forecourt.sources.keyed import partition_by_day, partition_by_hash
from forecourt.streaming.job import StreamJob

_CAR_COLUMNS = ("brand", "model", "listing_days", "inventory_risk_segment")
_CAR_FIELDS_DDL = (
    "brand string, model string, listing_days int, inventory_risk_segment string"
)
_SIGHTING_FIELDS_DDL = f"last_seen timestamp_ntz, sighting_id bigint, price {MONEY_TYPE}, {_CAR_FIELDS_DDL}"
_SIGHTINGS_SCHEMA = f"ad_id bigint, seen_date date, {_SIGHTING_FIELDS_DDL}"
_DAYS_SCHEMA = f"""
    ad_id bigint, seen_date date, first struct<{_SIGHTING_FIELDS_DDL}>, last struct<{_SIGHTING_FIELDS_DDL}>,
    price_cuts bigint
"""
_WATCHLIST_SCHEMA = f"""
    ad_id bigint, {_CAR_FIELDS_DDL}, first_price {MONEY_TYPE}, current_price {MONEY_TYPE}, price_cuts bigint,
    reduction_percent double
"""
_DAY_KEYS = ("ad_id", "seen_date")


class SlowMoverWatchlist(StreamJob):
    """Tracks ads that are slow moving as of their latest sighting.

    A late sighting can fall between any two others and change the price cut count, so sightings are
    retained. Daily summaries per ad keep updates incremental: each micro-batch reads sightings only
    for the affected days and merges summaries only for the affected ads.
    """

    def __init__(
        self, spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, location, rules)
        sighting_keys = [*_DAY_KEYS, "sighting_id"]
        day_partitioner = partition_by_day("seen_date")
        self.sightings = self.keyed_table(
            "sightings", _SIGHTINGS_SCHEMA, sighting_keys, day_partitioner
        )
        self.days = self.keyed_table(
            "advert_days", _DAYS_SCHEMA, _DAY_KEYS, partition_by_hash("ad_id")
        )
        self.watchlist = self.keyed_table("watchlist", _WATCHLIST_SCHEMA, ["ad_id"])

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Merge each micro-batch. Upserting into the sightings table deduplicates redeliveries."""
        return {"watchlist": stream_df.writeStream.foreachBatch(self._merge)}

    def result(self) -> DataFrame:
        """Read the watchlist."""
        return self.watchlist.read()

    def _merge(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = get_valid_sightings(
            batch_df, ["price", *_CAR_COLUMNS], self.rules
        )
        incoming_df = checkpoint(
            incoming_df.withColumn("seen_date", F.to_date("last_seen"))
        )
        self.sightings.apply(batch_id, incoming_df)

        affected_sightings_df = self.sightings.read(
            matching=incoming_df.select(*_DAY_KEYS)
        )
        self.days.apply(batch_id, _summarise_days(affected_sightings_df))

        ad_ids_df = incoming_df.select("ad_id").distinct()
        ad_summaries_df = _merge_partial_summaries(
            self.days.read(matching=ad_ids_df), ["ad_id"]
        )
        slow_movers_df = _select_watchlist_columns(ad_summaries_df).filter(
            is_slow(self.rules)
        )
        self.watchlist.apply(batch_id, slow_movers_df, deletes=ad_ids_df)


def _summarise_days(sightings_df: DataFrame) -> DataFrame:
    """Summarise sightings per ad and day, pre-aggregating evenly sized slices to limit skew."""
    sighting = F.struct(*SIGHTING_ORDER, "price", *_CAR_COLUMNS)
    initial_summary = {"first": sighting, "last": sighting, "price_cuts": F.lit(0)}
    sliced_df = range_slices(sightings_df, ["ad_id", *SIGHTING_ORDER]).withColumns(
        initial_summary
    )
    return _merge_partial_summaries(
        _merge_partial_summaries(sliced_df, [*_DAY_KEYS, SLICE]), _DAY_KEYS
    )


def _merge_partial_summaries(summaries_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge consecutive partial summaries per key, adding the price cuts at their boundaries."""
    window = Window.partitionBy(*keys).orderBy(
        *(f"first.{name}" for name in SIGHTING_ORDER)
    )
    is_boundary_price_cut = F.col("first.price") < F.lag("last.price").over(window)
    return grouped_summary(
        summaries_df.withColumn("opens_cheaper", is_boundary_price_cut),
        keys,
        first=F.min("first"),
        last=F.max("last"),
        price_cuts=F.sum("price_cuts") + F.count_if("opens_cheaper"),
    )


def _select_watchlist_columns(ad_summaries_df: DataFrame) -> DataFrame:
    return ad_summaries_df.select(
        "ad_id",
        *(f"last.{name}" for name in _CAR_COLUMNS),
        F.col("first.price").alias("first_price"),
        F.col("last.price").alias("current_price"),
        "price_cuts",
        discount_percent("last.price", "first.price").alias("reduction_percent"),
    )
