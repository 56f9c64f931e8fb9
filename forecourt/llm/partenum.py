"""PartEnum signatures: any two sets that meet the Jaccard threshold share at least one.

Based on Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins" (2006). Within a band of
set sizes, a Jaccard threshold bounds the Hamming distance between two sets. The feature domain is
partitioned into enough groups that at least one contains at most ``tolerance`` differences, and
each group is split into ``parts``. Each way of excluding ``tolerance`` parts from a group yields a
signature: a hash of the set's features in the remaining parts. At least one covers no differences.

Signatures that cover few or no features collide across unrelated sets. Each set therefore emits
only the signatures covering the most features, just enough that the allowed differences cannot
invalidate them all. A given signature has the same rank in every set, so both sets of a pair emit
their highest-ranked common signature.
"""

import math
from fractions import Fraction
from itertools import combinations

import numpy as np

# Use more groups than the pigeonhole bound requires, so there are spare signatures to choose from.
_GROUP_SLACK_FACTOR = 1.15
_POSITION_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class PartEnum:
    """Signature scheme for a Jaccard threshold. Band b covers set sizes 2^(b-1) to 2^b - 1."""

    def __init__(self, threshold: Fraction, parts: int = 3, tolerance: int = 1) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        if not 0 <= tolerance < parts:
            raise ValueError("tolerance must be at least 0 and less than parts")
        self._shared, self._total = threshold.as_integer_ratio()
        self._parts, self._tolerance = parts, tolerance
        exclusions = list(combinations(range(parts), tolerance))
        self._subsets = np.array(
            [[part not in excluded for excluded in exclusions] for part in range(parts)]
        )

    def signatures_per_feature(self) -> float:
        """Estimate an upper bound on the number of signatures per feature for a large set."""
        distance_ratio = (self._total - self._shared) / self._shared
        return 2 * self._subsets.shape[1] * distance_ratio / (self._tolerance + 1)

    def signatures(self, features: np.ndarray) -> np.ndarray:
        """Compute signatures for sorted 64-bit hashes. A pair matches in its larger set's band."""
        size = len(features)
        if not size:
            return features
        max_match_size = size * self._total // self._shared
        bands = range(size.bit_length(), max_match_size.bit_length() + 1)
        return np.concatenate(
            [self._sign(features, band, max_match_size) for band in bands]
        )

    def _most_differences(self, size: int, other_size: int) -> int:
        return (
            (size + other_size)
            * (self._total - self._shared)
            // (self._total + self._shared)
        )

    def _sign(self, features: np.ndarray, band: int, max_match_size: int) -> np.ndarray:
        band_max = 2**band - 1
        min_groups = (
            self._most_differences(band_max, band_max) // (self._tolerance + 1) + 1
        )
        n_groups = math.floor(min_groups * _GROUP_SLACK_FACTOR)
        n_cells = n_groups * self._parts

        cell_ids = (
            (features >> np.uint64(32)) * np.uint64(n_cells) >> np.uint64(32)
        ).view(np.int64)
        cell_sums = np.zeros(n_cells, np.uint64)
        np.add.at(cell_sums, cell_ids, features)
        hashes = cell_sums.reshape(n_groups, -1) @ self._subsets
        feature_counts = (
            np.bincount(cell_ids, minlength=n_cells).reshape(n_groups, -1)
            @ self._subsets
        )
        positions = np.arange(hashes.size).reshape(hashes.shape)
        hashes += (positions + (band << 48)).view(np.uint64) * _POSITION_HASH_MULTIPLIER

        # Invalidating a group's emitted signatures takes one difference if any are emitted, and
        # ``tolerance`` more if all of them are.
        ranks = feature_counts * hashes.size + positions
        rank_cutoffs = np.concatenate(
            [ranks.max(axis=1), ranks.min(axis=1).repeat(self._tolerance)]
        )
        max_distance = self._most_differences(
            len(features), min(band_max, max_match_size)
        )
        return hashes[ranks >= np.sort(rank_cutoffs)[-max_distance - 1]]
