"""The batch pipeline's output tables, with their storage layouts and data quality checks."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.listing import is_flagged
from forecourt.operators.checks import DataCheckError, require_unique
from forecourt.operators.joins import Lookup, with_group_size
from forecourt.plans.benchmarks import peer_price_percentiles
from forecourt.plans.cleaning import (
    clean_listings,
    rejected_listings,
    get_valid_listings,
)
from forecourt.plans.csv_load import CsvLoads
from forecourt.plans.opportunities import procurement_opportunities
from forecourt.rules import DEFAULT_RULES, Rules
from forecourt.schema import PEER_KEYS
from forecourt.sources import layouts
from forecourt.sources.inputs import conform_raw
from forecourt.sources.tables import Check, StagedVersion, Table

CLEAN_TABLE = "clean_used_car_listings"
BENCHMARK_TABLE = "model_price_percentiles"
OPPORTUNITY_TABLE = "procurement_opportunity_list"
QUARANTINE_TABLE = "rejected_listings"
PEER_LOOKUP_TABLE = "peer_lookup"
FLAG_LOOKUP_TABLE = "flag_lookup"
CHANGES_TABLE = "opportunity_list_changes"
LOADS_TABLE = "loaded_listings"
REPORTS_FOLDER = "reports"

# Columns that buyers need in the two lookup tables.
PEER_LOOKUP_COLUMNS = (
    *PEER_KEYS,
    "price",
    "kilometer",
    "listing_days",
    "damage_status",
)
FLAG_LOOKUP_COLUMNS = (*PEER_KEYS, "price", "model_price_median", "listing_days")


def make_uniqueness_check(keys: Sequence[str]) -> Check:
    """Return a check that fails on duplicate ``keys``."""
    return partial(require_unique, keys=keys)


class Warehouse:
    """Reads and writes the tables under one output location.

    ``write_`` methods replace a table and return the data read back from storage. ``draft_``
    methods stage and validate a new version, so that ``publish`` can publish several together.
    """

    def __init__(
        self, spark: SparkSession, location: str, rules: Rules = DEFAULT_RULES
    ) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self.rules = rules

    def table(self, name: str) -> Table:
        """Return the table with the given name."""
        return Table(self.spark, f"{self.location}/{name}")

    def report(self, name: str) -> Table:
        """Return the table that stores the given report."""
        return self.table(f"{REPORTS_FOLDER}/{name}")

    def loads(self) -> CsvLoads:
        """Return the table of listings loaded from CSV deliveries."""
        return CsvLoads(self.spark, f"{self.location}/{LOADS_TABLE}")

    def draft(
        self, name: str, df: DataFrame, primary_key: Sequence[str]
    ) -> StagedVersion:
        """Stage the next version of a table and check that ``primary_key`` is unique."""
        table = self.table(name)
        staged = table.draft(table.next_version(), df)
        require_unique(staged.rows, primary_key)
        return staged

    def publish(self, staged_versions: Mapping[str, StagedVersion]) -> None:
        """Publish the staged version of each given table."""
        for name, staged in staged_versions.items():
            self.table(name).publish(staged.name)

    def draft_clean(self, clean: DataFrame) -> StagedVersion:
        """Stage the output of ``clean_listings``, which is already sorted by ID."""
        return self.draft(CLEAN_TABLE, clean, ["listing_id"])

    def draft_benchmarks(self, benchmarks: DataFrame) -> StagedVersion:
        """Stage the peer benchmarks, sorted by peer key."""
        keys = self.rules.peer_keys
        return self.draft(
            BENCHMARK_TABLE, layouts.cluster_by_range(benchmarks, keys), keys
        )

    def draft_opportunities(
        self, clean: DataFrame, benchmarks: DataFrame
    ) -> StagedVersion:
        """Score the output of ``clean_listings`` and stage it, sorted by ID."""
        lookup = Lookup(benchmarks, self.rules.peer_keys)
        scored = procurement_opportunities(clean, lookup, self.rules)
        # A broadcast join preserves the listing order, so only re-sort after a shuffle join.
        if not lookup.is_broadcast:
            scored = layouts.cluster_by_range(scored, ["listing_id"])
        return self.draft(OPPORTUNITY_TABLE, scored, ["listing_id"])

    def number_listings(self, raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Clean raw listings using ``self.rules`` and assign IDs, retaining ``keep`` columns."""
        return clean_listings(conform_raw(raw, keep), self.rules, keep=keep)

    def draft_market_tables(self, listings: DataFrame) -> dict[str, StagedVersion]:
        """Stage the clean, benchmark and opportunity tables from ``number_listings`` output."""
        clean = self.draft_clean(listings)
        benchmarks = self.draft_benchmarks(
            peer_price_percentiles(clean.rows, self.rules.peer_keys)
        )
        scored = self.draft_opportunities(listings, benchmarks.rows)
        return {
            CLEAN_TABLE: clean,
            BENCHMARK_TABLE: benchmarks,
            OPPORTUNITY_TABLE: scored,
        }

    def write_clean(self, clean: DataFrame) -> DataFrame:
        """Replace the clean table."""
        return self._published(CLEAN_TABLE, self.draft_clean(clean))

    def write_benchmarks(self, benchmarks: DataFrame) -> DataFrame:
        """Replace the benchmark table."""
        return self._published(BENCHMARK_TABLE, self.draft_benchmarks(benchmarks))

    def write_opportunities(self, clean: DataFrame, benchmarks: DataFrame) -> DataFrame:
        """Replace the opportunity table."""
        return self._published(
            OPPORTUNITY_TABLE, self.draft_opportunities(clean, benchmarks)
        )

    def write_market_tables(
        self, raw: DataFrame, keep: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the clean, benchmark and opportunity tables once all three pass validation.

        Returns the clean listings with IDs, plus the ``keep`` input columns, which are not stored.
        """
        listings = self.number_listings(raw, keep)
        self.publish(self.draft_market_tables(listings.drop(*keep)))
        return listings

    def write_quarantine(
        self, raw: DataFrame, kept: DataFrame | None = None
    ) -> DataFrame:
        """Write rejected rows, failing unless ``kept`` + rejected equals the ``raw`` row count."""
        kept = get_valid_listings(raw, self.rules) if kept is None else kept

        def reconcile_row_counts(rejected: DataFrame) -> None:
            num_kept = kept.count()
            num_rejected = rejected.count()
            num_raw = raw.count()
            if num_kept + num_rejected != num_raw:
                raise DataCheckError(
                    f"{num_kept} kept and {num_rejected} rejected rows, but {num_raw} raw rows"
                )

        rejected = rejected_listings(raw, self.rules)
        return self.table(QUARANTINE_TABLE).replace(
            rejected, check=reconcile_row_counts
        )

    def write_peer_lookup(self, clean: DataFrame) -> DataFrame:
        """Write the listings bucketed by peer group, with group sizes, for ``read_peer_group``."""
        listings = clean.select("listing_id", *PEER_LOOKUP_COLUMNS)
        df = with_group_size(listings, PEER_KEYS, "peer_group_size")
        return layouts.write_bucketed(
            df, self.table(PEER_LOOKUP_TABLE), PEER_KEYS, "listing_id"
        )

    def read_peer_group(
        self, brand: str, model: str, registration_year: int
    ) -> DataFrame:
        """Read one peer group without a full table scan."""
        key_values = dict(
            zip(PEER_KEYS, (brand, model, registration_year), strict=True)
        )
        return layouts.read_bucketed_group(self.table(PEER_LOOKUP_TABLE), key_values)

    def write_flag_lookup(self, scored: DataFrame) -> DataFrame:
        """Write all scored listings, partitioned by flag, for ``read_flagged``."""
        listings = scored.select("listing_id", "underpriced_flag", *FLAG_LOOKUP_COLUMNS)
        table = self.table(FLAG_LOOKUP_TABLE)
        return layouts.write_partitioned(listings, table, "underpriced_flag")

    def read_flagged(self) -> DataFrame:
        """Read the underpriced listings, using partition pruning to skip all other files."""
        return self.table(FLAG_LOOKUP_TABLE).read().filter(is_flagged())

    def _published(self, name: str, staged: StagedVersion) -> DataFrame:
        self.publish({name: staged})
        return staged.rows
