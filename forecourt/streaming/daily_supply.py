"""Daily ad counts and asking prices per brand, aggregated from the live feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from forecourt.feed.sightings import get_valid_deliveries
from forecourt.functions.numbers import mean_money
from forecourt.operators.aggregates import grouped_summary
from forecourt.operators.repeats import deduplicate_rows
from forecourt.operators.rows import explode_rows
from forecourt.rules import DEFAULT_RULES, Rules
from forecourt.schema import MONEY_TYPE
from forecourt.streaming.job import StreamJob, upsert_into

_SCHEMA = f"""
    seen_date date, brand string, sighting_count bigint, advert_count bigint, min_price {MONEY_TYPE},
    average_price double
"""
_KEYS = ("seen_date", "brand")


class DailySupply(StreamJob):
    """Maintains daily metrics and routes sightings delayed beyond ``max_delay`` to a side table.

    Lateness is based on each row's ``sent_at`` and ``last_seen`` rather than a watermark, so it
    does not depend on micro-batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        rules: Rules = DEFAULT_RULES,
        max_delay: timedelta = timedelta(hours=48),
    ) -> None:
        super().__init__(spark, location, rules)
        self.max_delay = max_delay
        self.days = self.keyed_table("daily_supply", _SCHEMA, _KEYS)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Route each valid sighting to either the daily metrics or the late sightings table."""
        deliveries_df = get_valid_deliveries(
            stream_df, ["sent_at", "brand", "model", "price"], self.rules
        )
        is_late = F.col("sent_at") > F.col("last_seen") + F.lit(self.max_delay)
        late_df = deduplicate_rows(deliveries_df.filter(is_late), ["sighting_id"])
        return {
            "daily_supply": upsert_into(
                self.days, _aggregate_daily_metrics(deliveries_df.filter(~is_late))
            ),
            "late_sightings": self.append_to("late_sightings", late_df),
        }

    def result(self) -> DataFrame:
        """Read the daily metrics."""
        return self.days.read()

    def late_sightings(self) -> DataFrame:
        """Read the late sightings excluded from the daily metrics."""
        return self.read_appended("late_sightings")


def _aggregate_daily_metrics(deliveries_df: DataFrame) -> DataFrame:
    """Aggregate prices and exact distinct counts of sightings and ads per day and brand.

    Streaming does not support distinct aggregates, so each delivery is exploded into a sighting row
    and an ad row, which are deduplicated per day and brand before counting.
    """
    exploded_df = deliveries_df.select(
        F.to_date("last_seen").alias("seen_date"),
        "brand",
        explode_rows(
            {"is_advert": False, "id": F.col("sighting_id"), "price": F.col("price")},
            {"is_advert": True, "id": F.col("ad_id"), "price": None},
        ),
    )
    return grouped_summary(
        deduplicate_rows(exploded_df, [*_KEYS, "is_advert", "id"], many_copies=True),
        _KEYS,
        sighting_count=F.count("price"),
        advert_count=F.count_if("is_advert"),
        min_price=F.min("price"),
        average_price=mean_money("price"),
    )
