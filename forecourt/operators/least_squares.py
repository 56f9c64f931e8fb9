"""Least-squares regression.

Spark aggregates the rows into sufficient statistics whose size depends only on the model terms.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.aggregates import grouped_summary
from forecourt.scratch import checkpoint

# Directions with less than this fraction of the variance are treated as floating-point noise.
_NOISE_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model with unstandardised coefficients."""

    terms: Mapping[str, Column]
    intercept: float
    coefficients: Mapping[str, float]
    rows: int
    r_squared: float | None

    def prediction(self) -> Column:
        """Return the fitted value as a column expression over the model terms."""
        weighted_terms = (
            self.terms[name] * coefficient
            for name, coefficient in self.coefficients.items()
        )
        return sum(weighted_terms, F.lit(self.intercept))


def fit_linear(
    frame: DataFrame, target: Column, terms: Mapping[str, Column], *, ridge: float = 0.0
) -> LinearFit | None:
    """Regress ``target`` on non-null ``terms`` and an intercept in a single pass.

    Returns None for empty input. Collinear terms share their weight, and constant terms get a zero
    coefficient. ``ridge`` is the L2 penalty on the standardised coefficients, expressed as an
    equivalent number of rows.
    """
    terms = {name: term.cast("double") for name, term in terms.items()}
    variables = [F.lit(1.0), *terms.values(), target.cast("double")]
    observations = frame.select(
        *(variable.alias(f"v{i}") for i, variable in enumerate(variables))
    )
    upper_indices = np.triu_indices(len(variables))
    cross_products_sql = ", ".join(
        f"sum(v{i} * v{j})" for i, j in zip(*upper_indices, strict=True)
    )
    target_col = observations.columns[-1]
    sums, row_count, target_varies = observations.selectExpr(
        f"array({cross_products_sql}) AS sums",
        "count(*)",
        f"min({target_col}) < max({target_col})",
    ).first()
    if row_count == 0:
        return None

    # The first variable is 1, so the first row holds the means; the last variable is the target.
    moments = np.zeros((len(variables), len(variables)))
    moments[upper_indices] = moments.T[upper_indices] = np.array(sums) / row_count
    means = moments[0, 1:]
    covariance = moments[1:, 1:] - np.outer(means, means)
    is_constant = np.diag(covariance) <= _NOISE_TOLERANCE * np.diag(moments)[1:]
    is_constant[-1] = not target_varies
    covariance[is_constant, :] = covariance[:, is_constant] = 0

    cov_xx = covariance[:-1, :-1]
    cov_xy = covariance[:-1, -1]
    coefficients = _solve(cov_xx + np.diag(np.diag(cov_xx)) * ridge / row_count, cov_xy)
    explained_variance = (
        2 * coefficients @ cov_xy - coefficients @ cov_xx @ coefficients
    )
    target_variance = max(covariance[-1, -1], np.finfo(float).tiny)
    return LinearFit(
        terms=terms,
        intercept=float(means[-1] - coefficients @ means[:-1]),
        coefficients=dict(zip(terms, coefficients.tolist(), strict=True)),
        rows=row_count,
        r_squared=(
            float(np.clip(explained_variance, 0, target_variance) / target_variance)
            if target_varies
            else None
        ),
    )


def fit_two_way_effects(
    frame: DataFrame, target: Column, group_cols: Sequence[str], level_col: str
) -> DataFrame:
    """Fit an exact two-way fixed effects model: ``target`` ~ group effect + level effect.

    Returns ``rows`` and ``fitted`` for each observed combination. There may be any number of
    groups, but ``level_col`` must have low, bounded cardinality: the group effects are absorbed in
    Spark, and the reduced system, with one equation per level, is solved on the driver.
    """
    cells = grouped_summary(
        frame, [*group_cols, level_col], rows=F.count("*"), mean=F.avg(target)
    )
    group_window = Window.partitionBy(*group_cols)
    share = F.col("rows") / F.sum("rows").over(group_window)
    cells = checkpoint(cells.withColumn("share", share))

    def group_mean(value: Column) -> Column:
        return F.sum(F.col("share") * value).over(group_window)

    # A group's optimal effect is its mean minus the mean of its level effects. Substituting it
    # leaves equations in the level effects only, with levels coupled through shared groups.
    weighted_deviation = F.col("rows") * (F.col("mean") - group_mean(F.col("mean")))
    level_shares = F.collect_list(
        F.struct(F.col(level_col).alias("level"), "share")
    ).over(group_window)
    couplings = (
        cells.select(
            level_col,
            "rows",
            weighted_deviation.alias("excess"),
            level_shares.alias("siblings"),
        )
        .withColumn("other", F.explode("siblings"))
        .groupBy(level_col, "other.level")
        .agg(
            *(F.sum(F.col(name) * F.col("other.share")) for name in ("rows", "excess"))
        )
    )
    # Collects at most one row per pair of levels.
    level_effects = _solve_level_effects(couplings.collect())

    effect_map = F.create_map(
        *(F.lit(item) for entry in level_effects.items() for item in entry)
    )
    level_effect = effect_map[F.col(level_col)] if level_effects else F.lit(0.0)
    fitted = level_effect + group_mean(F.col("mean") - level_effect)
    return cells.select(*group_cols, level_col, "rows", fitted.alias("fitted"))


def _solve_level_effects(couplings: Sequence[tuple]) -> dict[object, float]:
    """Solve the reduced normal equations, whose matrix is the Laplacian of the couplings."""
    level_index = {
        level: i for i, level in enumerate(sorted({row[0] for row in couplings}))
    }
    if not level_index:
        return {}
    adjacency = np.zeros((len(level_index), len(level_index)))
    rhs = np.zeros(len(level_index))
    for level, other_level, edge_weight, partial_deviation in couplings:
        adjacency[level_index[level], level_index[other_level]] = (
            0 if level == other_level else edge_weight
        )
        rhs[level_index[level]] += partial_deviation
    effects = _solve(np.diag(adjacency.sum(axis=1)) - adjacency, rhs)
    return dict(zip(level_index, effects.tolist(), strict=True))


def _solve(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    """Solve a positive semi-definite system, scaled to be invariant to units and counts."""
    diagonal = np.diag(matrix)
    scale = np.sqrt(np.where(diagonal > 0, diagonal, 1))
    scaled_matrix = matrix / np.outer(scale, scale)
    return (
        np.linalg.lstsq(scaled_matrix, rhs / scale, rcond=_NOISE_TOLERANCE)[0] / scale
    )
