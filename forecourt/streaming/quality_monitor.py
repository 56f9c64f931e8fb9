"""Hourly data quality monitoring for the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from forecourt.functions.listing import violation_categories, is_valid
from forecourt.operators.aggregates import grouped_summary
from forecourt.operators.repeats import deduplicate_rows
from forecourt.operators.rows import alias_columns
from forecourt.plans.cleaning import typed_listings
from forecourt.rules import DEFAULT_RULES, Rules
from forecourt.streaming.job import StreamJob, upsert_into

_SCHEMA = """
    hour_start timestamp_ntz, total_rows bigint, missing_ad_count bigint,
    invalid_price_count bigint, invalid_registration_year_count bigint, invalid_power_count bigint,
    date_issue_count bigint, rejected_count bigint
"""


class QualityMonitor(StreamJob):
    """Counts data quality violations in deduplicated sightings per hourly ``sent_at`` window."""

    def __init__(
        self, spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, location, rules)
        self.hours = self.keyed_table("hourly_quality", _SCHEMA, ["hour_start"])

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Project each sighting to its violation flags before the shuffle, then count them."""
        violations = violation_categories(self.rules)
        metric_conditions = {
            "missing_ad_count": F.isnull("ad_id"),
            "invalid_price_count": violations["bad_price"],
            "invalid_registration_year_count": violations["bad_year"],
            "invalid_power_count": violations["bad_power"],
            "date_issue_count": violations["bad_dates"],
            "rejected_count": ~is_valid(self.rules),
        }
        typed_df = typed_listings(stream_df, keep=["sighting_id", "ad_id", "sent_at"])
        flags_df = typed_df.select(
            "sighting_id", "sent_at", *alias_columns(metric_conditions)
        )
        # Unlike date_trunc, window does not depend on the session time zone.
        hourly_df = grouped_summary(
            deduplicate_rows(flags_df, ["sighting_id"]),
            [F.window("sent_at", "1 hour")],
            total_rows=F.count("*"),
            **{name: F.count_if(name) for name in metric_conditions},
        ).withColumn("hour_start", F.col("window.start"))
        return {"hourly_quality": upsert_into(self.hours, hourly_df)}

    def result(self) -> DataFrame:
        """Read the hourly counts."""
        return self.hours.read()
