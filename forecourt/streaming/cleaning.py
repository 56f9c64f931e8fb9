"""Clean raw listings as crawl files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from forecourt.plans.cleaning import rejected_listings, get_valid_listings
from forecourt.schema import RAW_SCHEMA
from forecourt.streaming.job import StreamJob


class ListingCleaner(StreamJob):
    """A stateless job that appends each raw row to either the clean or the quarantine table."""

    input_schema = RAW_SCHEMA

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Split valid and rejected rows using the same functions as the batch pipeline."""
        return {
            "clean": self.append_to("clean", get_valid_listings(stream_df, self.rules)),
            "quarantine": self.append_to(
                "quarantine", rejected_listings(stream_df, self.rules)
            ),
        }

    def result(self) -> DataFrame:
        """Read the clean listings. They have no IDs, as consecutive IDs require the full table."""
        return self.read_appended("clean")

    def quarantine(self) -> DataFrame:
        """Read the quarantined rows with their rejection reasons."""
        return self.read_appended("quarantine")
