"""Sessionize the live feed into periods when each ad was continuously online."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from forecourt.feed.sightings import get_valid_sightings
from forecourt.operators.aggregates import grouped_summary
from forecourt.operators.intervals import assign_island_ids
from forecourt.rules import DEFAULT_RULES, Rules
from forecourt.schema import MONEY_TYPE
from forecourt.scratch import checkpoint
from forecourt.sources.keyed import partition_by_hash
from forecourt.streaming.job import StreamJob

_SCHEMA = f"""
    ad_id bigint, spell_start timestamp_ntz, spell_end timestamp_ntz, sighting_count bigint,
    first_price {MONEY_TYPE}, last_price {MONEY_TYPE}, first_sighting bigint, last_sighting bigint
"""
_KEYS = ("ad_id", "spell_start")


class ListingSessions(StreamJob):
    """Maintains each ad's sessions (``spells``): runs of sightings with no gap over ``max_gap``.

    A new sighting can start, extend or merge sessions, but never split one. Each micro-batch is
    therefore merged with the stored sessions of its ads, without rereading old sightings. Spark's
    session windows would require a watermark, which would drop late sightings.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        rules: Rules = DEFAULT_RULES,
        max_gap: timedelta = timedelta(hours=168),
    ) -> None:
        super().__init__(spark, location, rules)
        self.max_gap = max_gap
        self.spells = self.keyed_table(
            "spells", _SCHEMA, _KEYS, partition_by_hash("ad_id")
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Deduplicate sightings across the stream and merge them into the sessions table."""
        sightings_df = get_valid_sightings(stream_df, ["price"], self.rules)
        return {"spells": sightings_df.writeStream.foreachBatch(self._merge)}

    def result(self) -> DataFrame:
        """Read all sessions, including those still open."""
        return self.spells.read().drop("first_sighting", "last_sighting")

    def _merge(self, sightings_df: DataFrame, batch_id: int) -> None:
        # An ad's sightings within one max_gap window always share a session. Pre-aggregate to one
        # row per ad and window to limit skew from hot keys when shuffling by ad_id.
        window = F.window("spell_start", f"{int(self.max_gap.total_seconds())} seconds")
        partial_df = checkpoint(
            _merge_sessions(_sightings_to_sessions(sightings_df), window)
        )
        existing_df = checkpoint(self.spells.read(matching=partial_df.select("ad_id")))

        start = F.col("spell_start")
        padded_end = F.col("spell_end") + F.lit(self.max_gap)
        islands_df = assign_island_ids(
            existing_df.unionByName(partial_df), ["ad_id"], start, padded_end, "island"
        )
        self.spells.apply(
            batch_id, _merge_sessions(islands_df, F.col("island")), deletes=existing_df
        )


def _sightings_to_sessions(sightings_df: DataFrame) -> DataFrame:
    """Convert each sighting to a single-event session."""
    event_time = F.col("last_seen")
    sighting_id = F.col("sighting_id")
    price = F.col("price")
    return sightings_df.select(
        "ad_id",
        *(
            event_time.alias("spell_start"),
            sighting_id.alias("first_sighting"),
            price.alias("first_price"),
        ),
        *(
            event_time.alias("spell_end"),
            sighting_id.alias("last_sighting"),
            price.alias("last_price"),
        ),
        F.lit(1).alias("sighting_count"),
    )


def _merge_sessions(sessions_df: DataFrame, group_key: Column) -> DataFrame:
    """Merge sessions into one per ad and ``group_key``."""
    merged_df = grouped_summary(
        sessions_df,
        ["ad_id", group_key],
        first=F.min(F.struct("spell_start", "first_sighting", "first_price")),
        last=F.max(F.struct("spell_end", "last_sighting", "last_price")),
        sighting_count=F.sum("sighting_count"),
    )
    return merged_df.select("ad_id", "first.*", "last.*", "sighting_count")
