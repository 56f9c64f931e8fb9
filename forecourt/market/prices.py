"""Asking price reports by age, mileage, power, fuel type, gearbox and damage status."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.measures import average_price, total_listings
from forecourt.functions.numbers import cents, mean_money, safe_percent
from forecourt.market.supply import stock_mix
from forecourt.operators.aggregates import global_summary, grouped_summary
from forecourt.operators.quantiles import build_histogram, histogram_percentiles
from forecourt.operators.rows import explode_rows, filter_not_null
from forecourt.rules import AUTOMATIC, DAMAGED, DEFAULT_RULES, MANUAL, UNDAMAGED, Rules
from forecourt.schema import MODEL_KEYS, PEER_KEYS
from forecourt.scratch import checkpoint


@dataclass(frozen=True)
class Contrast:
    """The mean price difference between two labels of a column, as a percentage of the baseline.

    A penalty is positive when ``other`` is cheaper than ``baseline``; a premium is positive when it
    is more expensive.
    """

    column: str
    baseline: str
    other: str
    is_penalty: bool

    def mean_price(self, label: str) -> Column:
        """Return an aggregate for the mean price of listings with ``label``."""
        return mean_money(F.when(F.col(self.column) == label, F.col("price")))

    def percent(self) -> Column:
        """Return an aggregate for the percentage difference; null unless both labels occur."""
        baseline = self.mean_price(self.baseline)
        other = self.mean_price(self.other)
        return safe_percent(
            baseline - other if self.is_penalty else other - baseline, baseline
        )

    def listings(self) -> Column:
        """Return an aggregate counting the listings with either label."""
        return F.count_if(F.col(self.column).isin(self.baseline, self.other))


DAMAGE = Contrast("damage_status", baseline=UNDAMAGED, other=DAMAGED, is_penalty=True)
GEARBOX = Contrast("gearbox", baseline=MANUAL, other=AUTOMATIC, is_penalty=False)


def median_price(listings: DataFrame) -> DataFrame:
    """Return the exact, unrounded market-wide median price; empty input yields no rows."""
    # All rows form one group, split like any other hot key. The constant key avoids a log warning.
    histogram = checkpoint(
        build_histogram(listings, [F.lit("all").alias("market")], cents("price"))
    )
    median_df = histogram_percentiles(histogram, ["market"], {"median": 50})
    return median_df.select((F.col("median") / 100).alias("median_price"))


def price_by_age(listings: DataFrame) -> DataFrame:
    """Return the market-wide depreciation curve, in ascending order of vehicle age."""
    age_stats = listings.groupBy("vehicle_age").agg(total_listings(), average_price())
    return age_stats.orderBy("vehicle_age")


def price_by_mileage_band(listings: DataFrame) -> DataFrame:
    """Return the listing count and mean price per mileage band, lowest mileage first."""
    bands = listings.groupBy("mileage_band", "mileage_band_sort")
    return bands.agg(total_listings(), average_price()).orderBy("mileage_band_sort")


def price_by_power_band(listings: DataFrame) -> DataFrame:
    """Return the share of listings and mean price per power band."""
    return stock_mix(listings, "power_band", average_price())


def price_by_fuel_type(listings: DataFrame) -> DataFrame:
    """Return the listing count and mean price per fuel type."""
    return listings.groupBy("fuel_type").agg(total_listings(), average_price())


def damage_penalty(listings: DataFrame) -> DataFrame:
    """Return the market-wide asking price discount of damaged cars relative to undamaged cars."""
    return global_summary(
        listings,
        no_damage_avg_price=DAMAGE.mean_price(UNDAMAGED),
        damaged_avg_price=DAMAGE.mean_price(DAMAGED),
        damage_penalty_percent=DAMAGE.percent(),
    )


def gearbox_premium(listings: DataFrame) -> DataFrame:
    """Return the market-wide asking price premium of automatic cars over manual cars."""
    return global_summary(
        listings,
        automatic_avg_price=GEARBOX.mean_price(AUTOMATIC),
        manual_avg_price=GEARBOX.mean_price(MANUAL),
        gearbox_premium_percent=GEARBOX.percent(),
    )


def peer_adjusted_premiums(listings: DataFrame) -> DataFrame:
    """Return each brand's damage penalty and automatic premium, controlling for peer group.

    Market-wide gaps are confounded by which cars tend to be damaged or automatic. Here the gap is
    computed within each peer group that has both labels, weighted by the number of listings
    compared.
    """
    comparisons = (
        {
            "comparison": name,
            "percent": contrast.percent(),
            "listings": contrast.listings(),
        }
        for name, contrast in {"damage": DAMAGE, "gearbox": GEARBOX}.items()
    )
    gaps = (
        filter_not_null(listings, PEER_KEYS)
        .groupBy(*PEER_KEYS)
        .agg(explode_rows(*comparisons))
    )
    return grouped_summary(
        filter_not_null(gaps, ["percent"]),
        ["brand", "comparison"],
        peer_groups=F.count("*"),
        compared_listings=F.sum("listings"),
        adjusted_percent=F.sum(F.col("percent") * F.col("listings"))
        / F.sum("listings"),
    )


def model_depreciation_curves(
    benchmarks: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each model's median price at every vehicle age present in the benchmark table.

    ``retained_percent`` is relative to the model's lowest age. ``yearly_drop`` is the price
    decrease per year since ``previous_age``, the next lower age available for that model.
    """
    window = Window.partitionBy(*MODEL_KEYS).orderBy("vehicle_age")
    age = F.col("vehicle_age")
    median = cents("model_price_median")
    previous_age = F.lag(age).over(window)
    with_age = benchmarks.withColumn(
        "vehicle_age", rules.snapshot_year - F.col("registration_year")
    )
    return with_age.select(
        *MODEL_KEYS,
        age,
        "peer_group_size",
        "model_price_median",
        safe_percent(median, F.first(median).over(window)).alias("retained_percent"),
        previous_age.alias("previous_age"),
        ((F.lag(median).over(window) - median) / (age - previous_age) / 100).alias(
            "yearly_drop"
        ),
    )
