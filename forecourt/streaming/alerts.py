"""Streaming alerts that notify buyers of underpriced ads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from forecourt.feed.sightings import get_valid_deliveries
from forecourt.functions.listing import is_flagged
from forecourt.operators.repeats import deduplicate_rows
from forecourt.plans.opportunities import SCORING_COLUMNS, score_listings
from forecourt.rules import DEFAULT_RULES, Rules
from forecourt.schema import PEER_KEYS
from forecourt.streaming.job import StreamJob

_ALERT_KEYS = ("ad_id", *PEER_KEYS, "price")


class OpportunityAlerts(StreamJob):
    """Scores sightings against static ``benchmarks`` and appends alerts for underpriced ads.

    An ad triggers another alert only for a new price or peer group. Alerts are never retracted.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        benchmarks: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, location, rules)
        self.benchmarks = benchmarks

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Build the alerts writer, filtering before deduplication so state holds only alerts."""
        deliveries_df = get_valid_deliveries(stream_df, SCORING_COLUMNS, self.rules)
        flagged_df = score_listings(deliveries_df, self.benchmarks, self.rules).filter(
            is_flagged()
        )
        alerts_df = flagged_df.select(
            *_ALERT_KEYS,
            "model_price_p25",
            "model_price_median",
            "discount_to_median_percent"
        )
        return {
            "alerts": self.append_to("alerts", deduplicate_rows(alerts_df, _ALERT_KEYS))
        }

    def result(self) -> DataFrame:
        """Read the alerts."""
        return self.read_appended("alerts")
