"""Run the feed's batch merges via ``foreachBatch``, with Spark handling batch IDs and replay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from forecourt.feed.current_listings import CurrentListings
from forecourt.feed.live_benchmarks import LiveBenchmarks
from forecourt.rules import DEFAULT_RULES, Rules
from forecourt.streaming.job import StreamJob


class AdvertTracker(StreamJob):
    """Keeps ``CurrentListings`` up to date."""

    def __init__(
        self, spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        super().__init__(spark, location, rules)
        self.adverts = CurrentListings(
            spark, f"{self.location}/current_listings", rules
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Merge each micro-batch into the current listings."""
        return {
            "current_listings": stream_df.writeStream.foreachBatch(self.adverts.merge)
        }

    def result(self) -> DataFrame:
        """Read the latest state of each ad."""
        return self.adverts.read()


class BenchmarkRefresher(StreamJob):
    """Keeps ``LiveBenchmarks`` up to date, bootstrapping from ``snapshot`` on the first run."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        snapshot: DataFrame,
        rules: Rules = DEFAULT_RULES,
    ) -> None:
        super().__init__(spark, location, rules)
        self.snapshot = snapshot
        self.benchmarks = LiveBenchmarks(spark, self.location, rules)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Initialise the benchmarks if none exist, then merge each micro-batch."""
        self.benchmarks.start(self.snapshot)
        return {"benchmarks": stream_df.writeStream.foreachBatch(self.benchmarks.merge)}

    def result(self) -> DataFrame:
        """Read the current benchmarks."""
        return self.benchmarks.read()
