"""Weighted k-means that reinitialises empty clusters and runs until convergence."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Centres = list[list[float]]


def fit_k_means(
    points: DataFrame,
    feature_cols: Sequence[str],
    weight_col: str,
    k: int,
    seed: int,
    tolerance: float = 0.01,
) -> Centres:
    """Fit ``k`` cluster centres, or fewer if there are fewer than ``k`` points.

    ``points`` must be deduplicated and checkpointed. Centres are initialised with k-means++, which
    also reseeds empty clusters. Lloyd's algorithm then runs until the fraction of the total weight
    that changes cluster is at most ``tolerance``. Each iteration runs one aggregation and collects
    at most k * k rows.
    """
    centres: Centres = []
    previous_centres: Centres = []
    while True:
        while len(centres) < k and (
            new_centre := _draw(points, feature_cols, weight_col, centres, seed)
        ):
            centres = [*centres, new_centre]
            previous_centres = []
        if not centres:
            return centres
        assignment = nearest_centre(feature_cols, centres)
        previous_assignment = nearest_centre(feature_cols, previous_centres or centres)
        weighted_sums = (
            F.sum(F.col(feature) * F.col(weight_col)) for feature in feature_cols
        )
        transitions = points.groupBy(
            assignment.alias("now"), previous_assignment.alias("before")
        ).agg(F.sum(weight_col), *weighted_sums)
        cluster_sums: dict[int, list[Sequence[float]]] = {}
        reassigned_weight = total_weight = 0
        for cluster, previous_cluster, *totals in sorted(transitions.collect()):
            cluster_sums.setdefault(cluster, []).append(totals)
            total_weight += totals[0]
            reassigned_weight += totals[0] * (cluster != previous_cluster)
        if previous_centres and reassigned_weight <= tolerance * total_weight:
            return previous_centres
        previous_centres = centres if len(cluster_sums) == len(centres) else []
        centres = [
            _compute_centroid(partial_sums) for partial_sums in cluster_sums.values()
        ]


def nearest_centre(feature_cols: Sequence[str], centres: Centres) -> Column:
    """Return the zero-based index of the nearest centre, breaking ties by lowest index."""
    distances = _squared_distances(feature_cols, centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _squared_distances(feature_cols: Sequence[str], centres: Centres) -> Column:
    """Return an array with the squared Euclidean distance to each centre.

    Built as one SQL expression so that all terms reach the JVM in a single call.
    """

    def build_distance_sql(centre: list[float]) -> str:
        deltas = (
            f"(`{feature}` - {value!r}D)"
            for feature, value in zip(feature_cols, centre, strict=True)
        )
        return " + ".join(f"{delta} * {delta}" for delta in deltas)

    return F.expr(f"array({', '.join(map(build_distance_sql, centres))})").cast(
        "array<double>"
    )


def _draw(
    points: DataFrame,
    feature_cols: Sequence[str],
    weight_col: str,
    centres: Centres,
    seed: int,
) -> list[float] | None:
    """Sample a point in proportion to weight times squared distance to the nearest centre."""
    sampling_weight = F.col(weight_col) * F.coalesce(
        F.array_min(_squared_distances(feature_cols, centres)), F.lit(1.0)
    )
    random_bits = F.xxhash64(F.lit([seed, len(centres)]), *feature_cols)
    uniform = (F.shiftrightunsigned(random_bits, 12) + 0.5) / 2**52
    sampling_key = F.try_divide(-F.log(uniform), sampling_weight)
    sampled_point = (
        points.filter(sampling_key.isNotNull())
        .orderBy(sampling_key, *feature_cols)
        .first()
    )
    return sampled_point and [sampled_point[feature] for feature in feature_cols]


def _compute_centroid(partial_sums: list[Sequence[float]]) -> list[float]:
    total_weight, *feature_sums = map(sum, zip(*partial_sums, strict=True))
    return [feature_sum / total_weight for feature_sum in feature_sums]
