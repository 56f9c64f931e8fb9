"""Market segmentation by clustering, to complement the fixed bands."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.operators.aggregates import grouped_summary
from forecourt.operators.k_means import fit_k_means, nearest_centre
from forecourt.scratch import checkpoint

FEATURE_COLUMNS = ("price", "vehicle_age", "power_ps", "mileage_band_sort")
_SCALED_COLUMNS = tuple(f"scaled_{name}" for name in FEATURE_COLUMNS)


def market_segment_clusters(
    clean: DataFrame, num_clusters: int = 8, seed: int = 1
) -> DataFrame:
    """Assign each listing a ``segment_id`` by k-means on age, power, mileage band and log price.

    Features are standardised. The fit uses all distinct points, weighted by listing count, and
    produces ``num_clusters`` non-empty clusters unless there are fewer distinct points.
    """
    listings = clean.select("listing_id", *FEATURE_COLUMNS)
    features = _standardise_features(
        listings, [F.log("price"), *map(F.col, FEATURE_COLUMNS[1:])]
    )
    scaled = listings.withColumns(dict(zip(_SCALED_COLUMNS, features, strict=True)))
    points = checkpoint(grouped_summary(scaled, _SCALED_COLUMNS, listings=F.count("*")))
    centroids = fit_k_means(points, _SCALED_COLUMNS, "listings", num_clusters, seed)
    return scaled.select(
        *listings.columns,
        nearest_centre(_SCALED_COLUMNS, centroids).alias("segment_id"),
    )


def _standardise_features(listings: DataFrame, features: list[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance. Constant features become 0."""
    stats = listings.agg(
        *(F.struct(F.avg(f), F.stddev_pop(f), F.min(f) < F.max(f)) for f in features)
    ).first()
    return [
        (feature - mean) / stddev if has_variance else F.lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(features, stats, strict=True)
    ]
