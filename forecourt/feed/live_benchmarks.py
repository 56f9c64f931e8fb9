"""Peer benchmarks updated incrementally from the feed, without a full rebuild."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.feed.current_listings import AdvertChanges, CurrentListings
from forecourt.operators.aggregates import grouped_summary
from forecourt.operators.quantiles import VALUE, WEIGHT, merge_histograms
from forecourt.plans.benchmarks import compute_benchmarks_from_counts, price_counts
from forecourt.rules import DEFAULT_RULES, Rules
from forecourt.schema import MONEY_TYPE
from forecourt.scratch import checkpoint
from forecourt.sources.keyed import KeyedTable, partition_by_hash

# Columns of the current listings table that can be used as peer keys, with their types.
_PEER_TYPES = {
    "brand": "string",
    "model": "string",
    "registration_year": "int",
    "damage_status": "string",
}
_BENCHMARK_COLUMNS = f"""
    model_price_p25 {MONEY_TYPE}, model_price_median {MONEY_TYPE}, model_price_p75 {MONEY_TYPE},
    peer_group_size bigint, previous_median {MONEY_TYPE}, added_adverts bigint
"""
_INITIAL_VERSION = 0


class LiveBenchmarks:
    """Exact quartiles over a snapshot's listings plus the current state of every advert.

    Quartiles cannot be updated incrementally, but a price histogram can. For each changed advert, a
    batch decrements the old count and increments the new one. Only groups whose counts changed are
    recomputed. ``previous_median`` is the snapshot's median and ``added_adverts`` is the number of
    listings that come from the feed.
    """

    def __init__(
        self, spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.keys = list(rules.peer_keys)
        if not set(self.keys) <= set(_PEER_TYPES):
            raise ValueError(f"live peer keys must be among {', '.join(_PEER_TYPES)}")
        peer_schema = ", ".join(f"{key} {_PEER_TYPES[key]}" for key in self.keys)

        def make_table(name: str, columns: str, keys: list[str]) -> KeyedTable:
            partitioning = partition_by_hash(*self.keys)
            return KeyedTable(
                spark,
                f"{location}/{name}",
                f"{peer_schema}, {columns}",
                keys,
                partitioning,
            )

        self.adverts = CurrentListings(spark, f"{location}/current_listings", rules)
        self.counts = make_table(
            "price_counts", f"{VALUE} bigint, {WEIGHT} bigint", [*self.keys, VALUE]
        )
        self.benchmarks = make_table("benchmarks", _BENCHMARK_COLUMNS, self.keys)

    def start(self, listings: DataFrame) -> None:
        """Initialise the benchmarks from the snapshot's clean listings. No-op if already done."""
        if self.benchmarks.has_batch(_INITIAL_VERSION):
            return
        counts = checkpoint(price_counts(listings, self.keys))
        self.counts.apply(_INITIAL_VERSION, counts)
        initial_cols = {
            "previous_median": F.col("model_price_median"),
            "added_adverts": F.lit(0),
        }
        quartiles = compute_benchmarks_from_counts(counts, self.keys)
        self.benchmarks.apply(_INITIAL_VERSION, quartiles.withColumns(initial_cols))

    def merge(self, feed_batch: DataFrame, batch_id: int) -> None:
        """Apply a feed batch. Batch ids increase from 0; usable with ``foreachBatch``.

        Each table is computed from the state before the batch and written at most once, so a
        partially applied batch can be replayed safely.
        """
        if not self.benchmarks.has_batch(_INITIAL_VERSION):
            raise RuntimeError(
                "start the benchmarks from a snapshot before merging the feed"
            )
        version = _INITIAL_VERSION + 1 + batch_id
        if self.benchmarks.has_batch(version):
            return
        deltas = checkpoint(
            _compute_count_deltas(self.adverts.merge(feed_batch, batch_id), self.keys)
        )
        counts = self._update_counts(version, deltas)
        self._update_benchmarks(version, counts)

    def read(self) -> DataFrame:
        """Read the benchmark table."""
        return self.benchmarks.read()

    def _update_counts(self, version: int, deltas: DataFrame) -> DataFrame:
        """Write the changed counts and return all counts for the affected peer groups."""
        existing = self.counts.read(before=version, matching=deltas.select(self.keys))
        tagged_deltas = deltas.withColumn("moved", F.col(WEIGHT))
        combined = existing.unionByName(tagged_deltas, allowMissingColumns=True)
        sums = {name: F.sum(name) for name in (WEIGHT, "moved")}
        counts = checkpoint(grouped_summary(combined, [*self.keys, VALUE], **sums))

        changed = counts.filter(F.isnotnull("moved"))
        has_listings = F.col(WEIGHT) > 0
        self.counts.apply(
            version, changed.filter(has_listings), deletes=changed.filter(~has_listings)
        )
        return counts

    def _update_benchmarks(self, version: int, counts: DataFrame) -> None:
        keys = self.keys
        groups = checkpoint(
            grouped_summary(counts, keys, size=F.sum(WEIGHT), moved=F.sum("moved"))
        )
        existing = self.benchmarks.read(matching=groups.select(keys))
        refreshed = (
            compute_benchmarks_from_counts(counts.filter(F.col(WEIGHT) > 0), keys)
            .join(groups, keys)
            .join(
                existing.select(*keys, "previous_median", "added_adverts"), keys, "left"
            )
            .withColumn(
                "added_adverts", F.coalesce("added_adverts", F.lit(0)) + F.col("moved")
            )
        )
        self.benchmarks.apply(
            version, refreshed, deletes=groups.filter(F.col("size") == 0)
        )


def _compute_count_deltas(changes: AdvertChanges, keys: list[str]) -> DataFrame:
    """Return a batch's non-zero net count changes per peer group and price."""
    retractions = price_counts(changes.before, keys).withColumn(WEIGHT, -F.col(WEIGHT))
    deltas = merge_histograms(
        price_counts(changes.after, keys).unionByName(retractions), keys
    )
    return deltas.filter(F.col(WEIGHT) != 0)
