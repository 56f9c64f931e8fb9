"""Exact aggregates over all points within a radius of each probe, without materialising the pairs.

Points are aggregated into a hierarchical grid of cubic cells. For each site (a probe location),
cells entirely outside the radius are pruned and cells entirely inside contribute their aggregates.
Only cells that intersect the boundary are expanded. In a small boundary cell, each distinct
location is tested once per site, regardless of how many values either has. The cost per probe
therefore scales with the circumference of the circle, not the number of points inside it.

Each site matches many small cells, so those pairs are never shuffled, stored or broadcast. Sites
and points are shuffled once by parent cell, and each task outputs only per-probe sums.
"""

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.geo import EARTH_RADIUS_KM, cartesian_km
from forecourt.operators.aggregates import grouped_summary
from forecourt.operators.joins import Lookup, lookup_join
from forecourt.operators.quantiles import (
    RUNNING_WEIGHT,
    VALUE,
    WEIGHT,
    merge_histograms,
    with_running_weights,
    weighted_sum,
)
from forecourt.operators.rows import alias_columns
from forecourt.operators.skew import find_hot_groups, with_group_totals
from forecourt.scratch import checkpoint

_LAT_LON_COLUMNS = ("latitude", "longitude")
_POSITION_COLUMNS = ("x", "y", "z")
_CENTRE_COLUMNS = ("centre_x", "centre_y", "centre_z")
_CELL_INDEX_COLUMNS = ("cell_x", "cell_y", "cell_z")
_PARENT_INDEX_COLUMNS = ("parent_x", "parent_y", "parent_z")
_SITE_KEYS = ("group", *_LAT_LON_COLUMNS)
_CELL_KEYS = ("group", "level", *_CELL_INDEX_COLUMNS)
_PARENT_KEYS = ("group", "level", *_PARENT_INDEX_COLUMNS)
_SALTED_PARENT_KEYS = (*_PARENT_KEYS, "salt")
_TOTAL_COLUMNS = ("near_weight", "near_value_sum", "lower_weight")

# A level 0 cell is as wide as the search diameter, and each level splits every edge into four.
_BITS_PER_LEVEL = 2
_DEEPEST_LEVEL = 12
# Cells with at most this many points store their values in a sorted array, avoiding a ranking shuffle.
_SMALL_CELL_POINTS = 256
# Tolerance at cell boundaries, well above any floating-point rounding error.
_MARGIN_KM = 0.001


class _GridTraversal(NamedTuple):
    """Per-level results: sites with their expanded or fully covered cells, and points by cell size."""

    opened: list[DataFrame]
    taken: list[DataFrame]
    in_small_cells: list[DataFrame]
    in_large_cells: list[DataFrame]


def totals_within_radius(
    points: DataFrame, probes: DataFrame, keys: Sequence[str], radius_km: float
) -> DataFrame:
    """Aggregate the points in each probe's group within a great-circle distance of ``radius_km``.

    Both inputs must have distinct rows of non-null ``keys``, ``latitude``, ``longitude`` and an
    integer ``VALUE``; points also have a ``WEIGHT``. Probes with at least one point in range are
    returned with ``near_weight``, ``near_value_sum`` and ``lower_weight``, the total weight of the
    in-range points whose value is below the probe's.
    """
    if radius_km <= 0:
        raise ValueError("the radius must be positive")
    chord = (
        2 * EARTH_RADIUS_KM * math.sin(min(radius_km / EARTH_RADIUS_KM, math.pi) / 2)
    )

    group_ids = (
        probes.select(*keys)
        .distinct()
        .withColumn("group", F.monotonically_increasing_id())
    )
    group_lookup = Lookup(group_ids, keys)
    points = group_lookup.join(points, "inner").select(
        *_SITE_KEYS, VALUE, WEIGHT, *_cartesian_columns(_POSITION_COLUMNS)
    )
    indexed_probes = checkpoint(
        group_lookup.join(probes).withColumn("probe", F.monotonically_increasing_id())
    )
    traversal = _traverse_grid(
        checkpoint(points), _group_probes_by_site(indexed_probes), chord
    )

    def sum_by_probe(partial_totals: DataFrame) -> DataFrame:
        return grouped_summary(
            partial_totals, ["probe"], **{name: F.sum(name) for name in _TOTAL_COLUMNS}
        )

    # Aggregate before the union so Spark can fuse the sums into the loops over cells and locations.
    totals = sum_by_probe(
        _aggregate_small_cells(
            _union(traversal.opened), _union(traversal.in_small_cells), chord
        )
    )
    if traversal.taken:
        large_cell_totals = sum_by_probe(
            _aggregate_large_cells(
                _union(traversal.taken), _union(traversal.in_large_cells)
            )
        )
        totals = sum_by_probe(totals.unionByName(large_cell_totals))
    return indexed_probes.join(totals, "probe").select(*probes.columns, *_TOTAL_COLUMNS)


def _traverse_grid(points: DataFrame, sites: DataFrame, chord: float) -> _GridTraversal:
    """Traverse the large cells for each site, recording the points in small cells at each level."""
    traversal = _GridTraversal([], [], [], [])
    frontier = _explode_root_cells(sites, chord).withColumn("level", F.lit(1))
    for level in range(1, _DEEPEST_LEVEL + 1):
        cell_points = _with_cell(points, level, chord)
        cell_sizes = grouped_summary(cell_points, _CELL_KEYS, size=F.count("*"))
        large_cells = Lookup(
            cell_sizes.filter(F.col("size") > _SMALL_CELL_POINTS).drop("size"),
            _CELL_KEYS,
        )
        traversal.opened.append(frontier)
        traversal.in_small_cells.append(large_cells.join(cell_points, "anti"))
        if large_cells.rows.isEmpty():
            return traversal

        large_cell_points = checkpoint(large_cells.join(cell_points, "semi"))
        site_cells = _filter_cells_in_radius(
            lookup_join(
                frontier, _summarise_cells(large_cell_points), _PARENT_KEYS, "inner"
            ),
            chord,
        )
        visited_cells = checkpoint(site_cells.drop(*_PARENT_INDEX_COLUMNS))
        covered_cells = visited_cells.filter("inside")
        boundary_cells = visited_cells.filter(~F.col("inside"))
        if not covered_cells.isEmpty():
            traversal.taken.append(covered_cells)
            traversal.in_large_cells.append(
                _filter_to_visited_cells(large_cell_points, covered_cells)
            )
        if boundary_cells.isEmpty():
            return traversal

        next_level_columns = dict(
            zip(_PARENT_INDEX_COLUMNS, map(F.col, _CELL_INDEX_COLUMNS), strict=True),
            level=F.lit(level + 1),
        )
        frontier = boundary_cells.select(
            *sites.columns, *alias_columns(next_level_columns)
        )
        points = checkpoint(_filter_to_visited_cells(large_cell_points, boundary_cells))

    traversal.opened.append(frontier)
    traversal.in_small_cells.append(
        _split_oversized_cells(points.withColumns(next_level_columns))
    )
    return traversal


def _explode_root_cells(sites: DataFrame, chord: float) -> DataFrame:
    """Explode each site into one row per in-range level 0 cell that intersects the Earth's surface."""
    for parent, centre in zip(_PARENT_INDEX_COLUMNS, _CENTRE_COLUMNS, strict=True):
        index_bounds = (
            _grid_index(F.col(centre) + offset, 0, chord) for offset in (-chord, chord)
        )
        sites = sites.withColumn(parent, F.explode(F.sequence(*index_bounds)))
    edge_length = 2 * chord
    box = [
        (F.col(i) * edge_length - _MARGIN_KM, (F.col(i) + 1) * edge_length + _MARGIN_KM)
        for i in _PARENT_INDEX_COLUMNS
    ]
    in_range, _ = _check_box_overlap(box, map(F.col, _CENTRE_COLUMNS), chord)
    intersects_earth, inside_earth = _check_box_overlap(
        box, [F.lit(0.0)] * 3, EARTH_RADIUS_KM
    )
    return sites.filter(in_range & intersects_earth & ~inside_earth)


def _with_cell(points: DataFrame, level: int, chord: float) -> DataFrame:
    """Add each point's cell and parent cell indices at the given level."""
    return points.select(
        *_SITE_KEYS,
        VALUE,
        WEIGHT,
        *_POSITION_COLUMNS,
        F.lit(level).alias("level"),
        *_alias_with_names(
            _PARENT_INDEX_COLUMNS,
            (_grid_index(F.col(axis), level - 1, chord) for axis in _POSITION_COLUMNS),
        ),
        *_alias_with_names(
            _CELL_INDEX_COLUMNS,
            (_grid_index(F.col(axis), level, chord) for axis in _POSITION_COLUMNS),
        ),
    )


def _split_oversized_cells(points: DataFrame) -> DataFrame:
    """Split cells that are still large at the deepest level into chunks treated as small cells."""
    row_number = F.row_number().over(
        Window.partitionBy(*_PARENT_KEYS).orderBy(*_LAT_LON_COLUMNS, VALUE)
    )
    return points.withColumns(
        dict.fromkeys(_CELL_INDEX_COLUMNS, F.ceil(row_number / _SMALL_CELL_POINTS))
    )


def _summarise_cells(cell_points: DataFrame) -> DataFrame:
    """Return the parent, totals and bounding box of each cell."""
    totals = {"cell_weight": F.sum(WEIGHT), "cell_value_sum": weighted_sum()}
    return grouped_summary(
        cell_points, [*_PARENT_KEYS, *_CELL_INDEX_COLUMNS], **totals, **_bounding_box()
    )


def _bounding_box() -> dict[str, Column]:
    """Return aggregate expressions for the axis-aligned bounding box of a group of points."""
    lower_bounds = {f"min_{axis}": F.min(axis) for axis in _POSITION_COLUMNS}
    return lower_bounds | {f"max_{axis}": F.max(axis) for axis in _POSITION_COLUMNS}


def _filter_cells_in_radius(site_cells: DataFrame, chord: float) -> DataFrame:
    """Keep cells whose bounding box is in range of the site, flagging fully covered ones as ``inside``."""
    box = [(F.col(f"min_{axis}"), F.col(f"max_{axis}")) for axis in _POSITION_COLUMNS]
    in_range, is_inside = _check_box_overlap(box, map(F.col, _CENTRE_COLUMNS), chord)
    return (
        site_cells.filter(in_range)
        .withColumn("inside", is_inside)
        .drop(*_bounding_box())
    )


def _check_box_overlap(
    box: Sequence[tuple[Column, Column]], centre: Iterable[Column], radius: float
) -> tuple[Column, Column]:
    """Return predicates for whether a ball intersects a box and whether it fully contains it."""
    offsets = [
        (low - coordinate, high - coordinate)
        for (low, high), coordinate in zip(box, centre, strict=True)
    ]
    nearest = (F.greatest(low, -high, F.lit(0.0)) for low, high in offsets)
    farthest = (F.greatest(-low, high) for low, high in offsets)
    return _is_within_distance(nearest, radius), _is_within_distance(farthest, radius)


def _group_probes_by_site(indexed_probes: DataFrame) -> DataFrame:
    """Collect each site's ``probes`` into an array, splitting large sites across several rows."""
    bucket_count = {"pages": F.ceil(F.count("*") / _SMALL_CELL_POINTS)}
    probes = with_group_totals(
        indexed_probes.select(*_SITE_KEYS, "probe", VALUE), _SITE_KEYS, bucket_count
    )
    bucket = F.pmod(F.hash("probe"), F.col("pages")).alias("page")
    probe_list = F.collect_list(F.struct("probe", VALUE))
    sites = grouped_summary(probes, [*_SITE_KEYS, bucket], probes=probe_list)
    return checkpoint(
        sites.select(*_SITE_KEYS, "probes", *_cartesian_columns(_CENTRE_COLUMNS))
    )


def _aggregate_small_cells(
    site_parents: DataFrame, members: DataFrame, chord: float
) -> DataFrame:
    """Compute partial totals from small cells, co-partitioning points and sites by parent cell.

    A parent has at most 64 small cells, which bounds its point count. A parent with too many sites
    is salted across several tasks, and its points are replicated to each.
    """
    hot_parents = Lookup(find_hot_groups(site_parents, _PARENT_KEYS), _PARENT_KEYS)
    num_salts = F.coalesce("tasks", F.lit(1))

    def repartition_by_parent(
        df: DataFrame, salt: Column, position_columns: Sequence[str]
    ) -> DataFrame:
        """Repartition by salted parent, recomputing Cartesian coordinates to avoid shuffling them."""
        salted = (
            hot_parents.join(df)
            .withColumn("salt", salt)
            .drop("tasks", *position_columns)
        )
        return salted.repartition(*_SALTED_PARENT_KEYS).select(
            "*", *_cartesian_columns(position_columns)
        )

    sites = repartition_by_parent(
        site_parents,
        F.pmod(F.hash(F.array_min("probes.probe")), num_salts),
        _CENTRE_COLUMNS,
    )
    points = repartition_by_parent(
        members, F.explode(F.sequence(F.lit(0), num_salts - 1)), _POSITION_COLUMNS
    )
    site_cells = sites.join(
        _build_small_cells(points).hint("merge"), list(_SALTED_PARENT_KEYS)
    )
    return _rank_probes(
        _find_locations_in_radius(_filter_cells_in_radius(site_cells, chord), chord)
    )


def _aggregate_large_cells(covered_cells: DataFrame, members: DataFrame) -> DataFrame:
    """Compute partial totals from fully covered cells, ranking each probe as a zero-weight point."""
    covered_cells = covered_cells.select(
        *_CELL_KEYS, "cell_weight", "cell_value_sum", F.inline("probes")
    )
    probe_values = covered_cells.select(*_CELL_KEYS, VALUE, F.lit(0).alias(WEIGHT))
    histogram = merge_histograms(
        probe_values.unionByName(members.select(probe_values.columns)), _CELL_KEYS
    )
    lower_weight = (F.col(RUNNING_WEIGHT) - F.col(WEIGHT)).alias("lower")
    ranks = with_running_weights(checkpoint(histogram), _CELL_KEYS).select(
        *_CELL_KEYS, VALUE, lower_weight
    )
    totals = map(F.col, ("cell_weight", "cell_value_sum", "lower"))
    return lookup_join(covered_cells, ranks, [*_CELL_KEYS, VALUE]).select(
        "probe", *_alias_with_names(_TOTAL_COLUMNS, totals)
    )


def _build_small_cells(points: DataFrame) -> DataFrame:
    """Return each small cell's bounding box, sorted values and per-location summaries (``spots``)."""
    cell_keys = [*_SALTED_PARENT_KEYS, *_CELL_INDEX_COLUMNS]
    ranked = points.withColumn("in_cell", _running_weight(cell_keys))
    locations = _collect_sorted_values(
        ranked, [*cell_keys, *_POSITION_COLUMNS], in_cell=F.collect_list("in_cell")
    )
    return grouped_summary(
        locations,
        cell_keys,
        spots=F.collect_list(_location_struct(_POSITION_COLUMNS)),
        near_weight=F.sum("near_weight"),
        near_value_sum=F.sum("near_value_sum"),
        values=F.sort_array(F.flatten(F.collect_list("values"))),
        up_to=F.sort_array(F.flatten(F.collect_list("in_cell"))),
        **_bounding_box(),
    )


def _find_locations_in_radius(site_cells: DataFrame, chord: float) -> DataFrame:
    """Return the locations in range, treating a fully covered cell as one location at the site."""
    locations = F.when(
        F.col("inside"), F.array(_location_struct(_CENTRE_COLUMNS))
    ).otherwise(F.col("spots"))
    deltas = (
        F.col(axis) - F.col(centre)
        for axis, centre in zip(_POSITION_COLUMNS, _CENTRE_COLUMNS, strict=True)
    )
    return site_cells.select(*_CENTRE_COLUMNS, "probes", F.inline(locations)).filter(
        _is_within_distance(deltas, chord)
    )


def _location_struct(position_columns: Sequence[str]) -> Column:
    return F.struct(
        *_alias_with_names(_POSITION_COLUMNS, map(F.col, position_columns)),
        *_TOTAL_COLUMNS[:2],
        "values",
        "up_to",
    )


def _collect_sorted_values(
    members: DataFrame, keys: Sequence[str], **extra_aggregates: Column
) -> DataFrame:
    """Return each group's totals, sorted ``values`` and their cumulative weights (``up_to``)."""
    return grouped_summary(
        members.withColumn("running", _running_weight(keys)),
        keys,
        near_weight=F.sum(WEIGHT),
        near_value_sum=weighted_sum(),
        values=F.sort_array(F.collect_list(VALUE)),
        up_to=F.sort_array(F.collect_list("running")),
        **extra_aggregates,
    )


def _running_weight(keys: Sequence[str]) -> Column:
    return F.sum(WEIGHT).over(Window.partitionBy(*keys).orderBy(VALUE))


def _rank_probes(matches: DataFrame) -> DataFrame:
    """Binary search the sorted values to find the total weight below each probe's value."""
    matches = matches.select(
        F.inline("probes"),
        *_TOTAL_COLUMNS[:2],
        "values",
        "up_to",
        F.lit(0).alias("below"),
    )
    for bit in reversed(range(_SMALL_CELL_POINTS.bit_length())):
        candidate_rank = F.col("below") + 2**bit
        is_below = F.get("values", candidate_rank - 1) < F.col(VALUE)
        matches = matches.withColumn(
            "below", F.when(is_below, candidate_rank).otherwise(F.col("below"))
        )
    lower_weight = F.coalesce(F.get("up_to", F.col("below") - 1), F.lit(0)).alias(
        "lower_weight"
    )
    return matches.select("probe", *_TOTAL_COLUMNS[:2], lower_weight)


def _filter_to_visited_cells(members: DataFrame, visited_cells: DataFrame) -> DataFrame:
    return lookup_join(
        members, visited_cells.select(*_CELL_KEYS).distinct(), _CELL_KEYS, "semi"
    )


def _grid_index(coordinate: Column, level: int, chord: float) -> Column:
    """Return the cell index on one axis, bit-shifting the deepest index so levels nest exactly."""
    min_edge_length = 2 * chord / 2 ** (_BITS_PER_LEVEL * _DEEPEST_LEVEL)
    levels_up = _DEEPEST_LEVEL - level
    return F.shiftright(
        F.floor(coordinate / min_edge_length), _BITS_PER_LEVEL * levels_up
    )


def _is_within_distance(deltas: Iterable[Column], chord: float) -> Column:
    return sum(delta * delta for delta in deltas) <= chord * chord


def _cartesian_columns(names: Sequence[str]) -> list[Column]:
    return _alias_with_names(names, cartesian_km(*_LAT_LON_COLUMNS))


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def _alias_with_names(names: Sequence[str], columns: Iterable[Column]) -> list[Column]:
    return alias_columns(dict(zip(names, columns, strict=True)))
