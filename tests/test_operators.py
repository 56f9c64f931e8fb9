"""Tests comparing the generic operators with brute-force Python implementations."""

import random
from collections import Counter
from itertools import count, pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forecourt.operators import joins, ordering, radius
from forecourt.operators.checks import (
    DataCheckError,
    require_referential_integrity,
    require_unique,
)
from forecourt.operators.components import label_components
from forecourt.operators.intervals import assign_island_ids
from forecourt.operators.joins import BROADCAST_LIMIT_SETTING, Lookup, lookup_join
from forecourt.operators.least_squares import fit_linear, fit_two_way_effects
from forecourt.operators.quantiles import (
    build_histogram,
    histogram_percentiles,
    with_running_weights,
    trailing_percentiles,
)
from forecourt.operators.skew import HOT_GROUP_SETTING, replicate_rows
from forecourt.operators.trimming import trim_outliers
from forecourt.session import session_settings
from tests.support import get_physical_plan, measure_shuffle_bytes, collect_tuples

# With a threshold of 1, any group of two or more rows is treated as a hot group.
BOTH_PATHS = pytest.mark.parametrize("hot_rows", ["1", "100000"])


def make_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def get_partition_sizes(df):
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


@pytest.mark.parametrize(("splits", "slices"), [(1, 4), (3, 8), (50, 50)])
def test_sort_partition_count_scales_with_input_beyond_shuffle_partitions(
    spark, splits, slices
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        assert (
            ordering.estimate_slice_count(spark.range(100, numPartitions=splits))
            == slices
        )


def test_row_ids_follow_sort_order_with_nulls_first(spark, as_if_large):
    rng = random.Random(0)
    values = [rng.choice([None, 7, rng.randrange(50)]) for _ in range(900)]
    numbered_df = ordering.assign_row_id(make_df(spark, value=values), ["value"], "id")
    sorted_values = sorted(values, key=lambda value: -1 if value is None else value)
    assert list(map(tuple, numbered_df.collect())) == list(enumerate(sorted_values, 1))


def test_renumbering_closes_gaps_without_shuffle_even_with_empty_partitions(
    spark, as_if_large
):
    numbered_df = ordering.assign_row_id(
        make_df(spark, value=range(900, 0, -1)), ["value"], "id"
    )
    for values in ([], [*range(300, 400, 7), *range(850, 901)]):
        filtered_df = ordering.filter_and_renumber(
            numbered_df, "id", F.col("value").isin(values)
        )
        assert "Exchange" not in get_physical_plan(filtered_df)
        assert collect_tuples(filtered_df) == list(enumerate(values, 1))
        assert collect_tuples(numbered_df.union(filtered_df)) == sorted(
            collect_tuples(numbered_df) + collect_tuples(filtered_df)
        )


def test_row_id_assignment_spreads_duplicates_across_partitions(spark, as_if_large):
    duplicates_df = spark.range(10_000, numPartitions=20).select(
        (F.col("id") * 0).alias("value")
    )
    assert (
        max(get_partition_sizes(ordering.assign_row_id(duplicates_df, ["value"], "id")))
        <= 3000
    )


def test_packed_strings_preserve_bytes_and_sort_order(spark, as_if_large):
    # The invalid UTF-8 sequences are synthetic test data.
    byte_strings = [
        None,
        b"",
        b"a",
        b"\x00",
        "\u00fc".encode(),
        b"\xc3",
        b"\xbc",
        b"x" * 126,
        b"x" * 127,
    ]
    rows = [(a, *[b""] * 6, b, c) for a, b, c in product(byte_strings, repeat=3)]
    columns = list("abcdefghi")
    df = make_df(spark, **dict(zip(columns, zip(*rows, strict=True), strict=True)))
    df = df.select(*(F.col(name).cast("string") for name in columns))
    binary_columns = [F.col(name).cast("binary") for name in columns]
    numbered_df = ordering.assign_row_id(
        df, columns, "id", binary_columns, short_texts=columns
    )
    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    assert collect_tuples(numbered_df) == [
        (row_id, *row) for row_id, row in enumerate(sorted_rows, 1)
    ]


def test_replication_is_exact_and_spreads_large_counts_across_partitions(
    spark, as_if_large
):
    counts = [None, 0, 1, 8, 9, 20, 21, 2000]
    replicated_df = replicate_rows(make_df(spark, copies=counts), "copies", "copy")
    assert collect_tuples(replicated_df) == [
        (size, index) for size in counts for index in range(size or 0)
    ]
    assert max(get_partition_sizes(replicated_df)) <= 500


def test_lag_and_lead_cross_block_boundaries(spark, monkeypatch):
    monkeypatch.setattr(ordering, "_BLOCK_ROWS", 4)
    result_df = ordering.with_lag_lead(
        spark.range(1, 31), "id", F.col("id"), back=-3, ahead=1
    )
    expected = [
        (i, i - 3 if i > 3 else None, i + 1 if i < 30 else None) for i in range(1, 31)
    ]
    assert collect_tuples(result_df) == expected


@BOTH_PATHS
@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.integers(-(10**9), 10**9), min_size=1), min_size=30, max_size=30
    )
)
def test_percentiles_match_numpy(spark, hot_rows, groups):
    keys = [index or None for index, values in enumerate(groups) for _ in values]
    histogram_df = build_histogram(
        make_df(spark, key=keys, x=sum(groups, [])), ["key"], F.col("x")
    )
    percents = {f"p{percent}": percent for percent in (0, 10, 25, 50, 99, 100)}
    with session_settings(spark, {HOT_GROUP_SETTING: hot_rows}):
        actual = collect_tuples(histogram_percentiles(histogram_df, ["key"], percents))
    for values, (_, *percentiles, group_size) in zip(groups, actual, strict=True):
        assert group_size == len(values)
        assert percentiles == pytest.approx(
            np.percentile(values, [*percents.values()]), abs=1e-5
        )


@BOTH_PATHS
def test_percentiles_of_a_trillion_rows(spark, hot_rows):
    histogram_df = make_df(
        spark, value=[100, 200, 10**7], weight=[5 * 10**11, 5 * 10**11 - 1, 1]
    )
    with session_settings(spark, {HOT_GROUP_SETTING: hot_rows}):
        result_df = histogram_percentiles(histogram_df, [], {"median": 50, "top": 100})
    assert collect_tuples(result_df) == [(150, 10**7, 10**12)]


@BOTH_PATHS
def test_running_weights(spark, hot_rows):
    histogram_df = make_df(
        spark, key=[1, 1, 1, 1, 2], value=[1001, -5, 1000, 0, 3], weight=[1, 2, 3, 4, 5]
    )
    with session_settings(spark, {HOT_GROUP_SETTING: hot_rows}):
        result_df = with_running_weights(histogram_df, ["key"])
    expected = [(-5, 2, 10), (0, 6, 10), (3, 5, 5), (1000, 9, 10), (1001, 10, 10)]
    assert (
        collect_tuples(result_df, "value", "running_weight", "total_weight") == expected
    )


@pytest.mark.parametrize("nulls_match", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, how, nulls_match):
    facts_df = make_df(
        spark, key=[1, None, 1, 2, 1, None] * 50 + [3, 4], fact=range(302)
    )
    lookup_df = make_df(spark, key=[1, 1, None, 3, 5], label=list("abcde"))
    condition = (
        facts_df.key.eqNullSafe(lookup_df.key)
        if nulls_match
        else facts_df.key == lookup_df.key
    )
    joined_df = lookup_join(facts_df, lookup_df, ["key"], how, nulls_match=nulls_match)
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert collect_tuples(joined_df) == collect_tuples(
        facts_df.join(lookup_df, condition, how).drop(lookup_df.key)
    )


@pytest.mark.parametrize("hot_key", [1, None])
@pytest.mark.parametrize("listed_keys", [0, 10])
def test_salting_spreads_hot_key_across_partitions(
    spark, as_if_large, monkeypatch, hot_key, listed_keys
):
    monkeypatch.setattr(joins, "_MOST_LISTED_KEYS", listed_keys)
    join_key = F.when(F.col("id") < 10, F.col("id")).otherwise(hot_key).alias("key")
    facts_df = spark.range(10_000, numPartitions=20).select(join_key)
    joined_df = lookup_join(
        facts_df, make_df(spark, key=[1, 2], label=["a", "b"]), ["key"]
    )
    assert max(get_partition_sizes(joined_df)) < 5000


def test_lookup_broadcast_depends_on_actual_size(spark):
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        assert Lookup(make_df(spark, key=[1], texts=[["x" * 10]]), ["key"]).is_broadcast
        assert not Lookup(
            make_df(spark, key=[1], texts=[["x" * 2000]]), ["key"]
        ).is_broadcast


def test_connected_components_of_chain_star_and_isolated_nodes(spark):
    chain = random.Random(0).sample(range(100, 300), 200)
    edges = [*pairwise(chain), *((50, leaf) for leaf in range(-5, 51)), (60, 60)]
    expected = (
        dict.fromkeys(chain, 100) | dict.fromkeys(range(-5, 51), -5) | {60: 60, 70: 70}
    )
    src, dst = zip(*edges, strict=True)
    nodes_df = make_df(spark, node=list(expected))
    labelled_df = label_components(
        nodes_df, "node", make_df(spark, one=src, other=dst), "label"
    )
    assert dict(collect_tuples(labelled_df)) == expected


@pytest.mark.parametrize("hot_rows", ["1", "200", "100000"])
def test_trailing_percentiles_match_numpy_with_all_some_or_no_hot_groups(
    spark, hot_rows
):
    rng = random.Random(0)
    rows = [
        (
            key,
            rng.choice([None, *range(-20, 40), 90]),
            rng.choice([500, rng.randrange(10**6)]),
        )
        for key, size in (
            ("large", 900),
            ("small", 40),
            ("", 15),
            ("lone", 1),
            (None, 300),
        )
        for _ in range(size)
    ]
    non_null_rows = [row for row in rows if None not in row]
    expected = []
    for key, day in sorted({row[:2] for row in non_null_rows}):
        if window_values := [
            x for k, d, x in non_null_rows if k == key and 1 <= day - d <= 7
        ]:
            expected.append(
                (key, day, *np.percentile(window_values, [25, 50]), len(window_values))
            )

    keys, days, values = zip(*rows, strict=True)
    histogram_df = build_histogram(
        make_df(spark, key=keys, day=days, x=values), ["key", "day"], F.col("x")
    )
    with session_settings(spark, {HOT_GROUP_SETTING: hot_rows}):
        result_df = trailing_percentiles(
            histogram_df, ["key"], "day", 7, {"p25": 25, "median": 50}
        )
        assert collect_tuples(result_df) == expected


def test_trailing_percentiles_do_not_replicate_rows_per_window(spark):
    row_id = F.col("id")
    histogram_df = spark.range(6000).select(
        (row_id % 50).alias("key"),
        F.floor(row_id / 100).alias("day"),
        F.pmod(F.hash(row_id), F.lit(10**6)).alias("value"),
        F.lit(1).alias("weight"),
    )

    def run_query():
        assert (
            len(
                collect_tuples(
                    trailing_percentiles(histogram_df, ["key"], "day", 28, {"p25": 25})
                )
            )
            == 50 * 59
        )

    # Even uncompressed, one copy of a row takes only 44 bytes.
    assert measure_shuffle_bytes(spark, run_query) / 6000 < 44


def test_connected_components_of_chain_requiring_many_iterations(spark):
    nodes_df = spark.range(2**15)
    edges_df = nodes_df.select("id", (F.col("id") + 1).alias("next"))
    assert set(
        collect_tuples(label_components(nodes_df, "id", edges_df, "label"), "label")
    ) == {(0,)}


def test_touching_and_nested_intervals_form_islands(spark):
    intervals_df = make_df(
        spark, key=[1] * 6, start=[1, 1, 2, 5, 9, 11], end=[9, 9, 3, 6, 10, 11]
    )
    islands_df = assign_island_ids(
        intervals_df, ["key"], F.col("start"), F.col("end"), "island"
    )
    assert [row[-1] for row in collect_tuples(islands_df)] == [1, 1, 1, 1, 1, 2]


@pytest.mark.parametrize(
    ("deepest_level", "hot_rows"), [(1, "20"), (2, "100000"), (12, "100000")]
)
def test_radius_totals_match_brute_force(spark, monkeypatch, deepest_level, hot_rows):
    monkeypatch.setattr(radius, "_SMALL_CELL_POINTS", 4)
    monkeypatch.setattr(radius, "_DEEPEST_LEVEL", deepest_level)
    rng = random.Random(0)

    def make_point():
        # Two towns that lie one radius apart, the north pole, and the date line.
        centres = [(51, 10), (51.45, 10), (90, rng.uniform(0, 360)), (0, 180)]
        latitude, longitude = rng.choice(centres)
        stddev = rng.choice([0, 0.003, 0.3])
        wrapped_lon = (rng.gauss(longitude, stddev) + 180) % 360 - 180
        return (
            rng.randrange(2),
            min(rng.gauss(latitude, stddev), 90.0),
            wrapped_lon,
            rng.randrange(30),
        )

    points = Counter(make_point() for _ in range(1500))
    key, latitude, longitude, value = map(np.array, zip(*points, strict=True))
    weight = np.array(list(points.values()))
    points_df = make_df(
        spark,
        key=key,
        latitude=latitude,
        longitude=longitude,
        value=value,
        weight=weight,
    )
    with session_settings(spark, {HOT_GROUP_SETTING: hot_rows}):
        result_df = radius.totals_within_radius(
            points_df, points_df.drop("weight"), ["key"], 50
        )

    lat_rad = np.radians(latitude)
    lon_rad = np.radians(longitude)
    cos_lat_product = np.outer(np.cos(lat_rad), np.cos(lat_rad))
    cos_angle = np.outer(np.sin(lat_rad), np.sin(lat_rad)) + cos_lat_product * np.cos(
        lon_rad[:, None] - lon_rad
    )
    is_neighbour = (cos_angle >= np.cos(50 / 6371)) & (key[:, None] == key)
    totals = (
        is_neighbour @ weight,
        is_neighbour @ (weight * value),
        (is_neighbour & (value[:, None] > value)) @ weight,
    )
    assert collect_tuples(result_df) == sorted(
        (*p, *rest) for p, *rest in zip(points, *totals, strict=True)
    )


def test_radius_totals_do_not_shuffle_query_points_once_per_candidate_cell(spark):
    rng = np.random.default_rng(0)
    coordinates = {
        "latitude": rng.uniform(50, 53, 3000),
        "longitude": rng.uniform(8, 12, 3000),
    }
    points_df = make_df(
        spark, key=[1] * 3000, **coordinates, value=range(3000), weight=[1] * 3000
    )

    def run_query():
        result_df = radius.totals_within_radius(
            points_df, points_df.drop("weight"), ["key"], 50
        )
        assert len(collect_tuples(result_df)) == 3000

    # Each query point has about 20 small candidate cells, but they share only about five parents.
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "1000"}):
        assert measure_shuffle_bytes(spark, run_query) / 3000 < 700


def test_outlier_trimming_iterates_until_convergence(spark, at_both_scales):
    geometric_values = [round(1.2**power) for power in range(1, 120)]
    groups = {
        "cascade": geometric_values,
        "lone": [5],
        "on_limits": [0, 2, 3, 4, 7],
        "flat": [3] * 9 + [4],
    }
    expected = []
    for name, values in sorted(groups.items()):
        inliers = np.array(values)
        for iterations in count():
            p25, p75 = np.percentile(inliers, [25, 75])
            in_bounds = np.abs(inliers - (p25 + p75) / 2) <= 2 * (p75 - p25)
            if in_bounds.all():
                break
            inliers = inliers[in_bounds]
        summary = (
            len(inliers),
            len(values) - len(inliers),
            inliers.min(),
            inliers.max(),
            inliers.mean(),
        )
        expected.append((name, iterations, *summary))

    df = make_df(
        spark, key=[k for k, v in groups.items() for _ in v], x=sum(groups.values(), [])
    )
    assert (
        collect_tuples(
            trim_outliers(build_histogram(df, ["key"], F.col("x")), ["key"], 1.5)
        )
        == expected
    )
    assert expected[0][1] > 5


def test_linear_fit_handles_collinear_and_constant_terms(spark):
    rng = np.random.default_rng(0)
    a = rng.normal(500, 3, 200)
    b = rng.integers(0, 2, 200)
    y = 2 + 0.5 * a - b + rng.normal(0, 0.3, 200)
    df = make_df(spark, a=a, b=b, y=y)
    terms = {
        "a": F.col("a"),
        "b": F.col("b") == 1,
        "not_b": F.col("b") == 0,
        "same": F.lit(0.7),
    }
    fit = fit_linear(df, F.col("y"), terms)

    design_matrix = np.c_[np.ones(200), a, b]
    expected_fitted = design_matrix @ np.linalg.lstsq(design_matrix, y, rcond=None)[0]
    assert [row[0] for row in df.select(fit.prediction()).collect()] == pytest.approx(
        expected_fitted
    )
    assert fit.r_squared == pytest.approx(1 - (y - expected_fitted).var() / y.var())
    assert fit_linear(df, F.lit(0.1), terms).r_squared is None
    assert fit_linear(df.limit(0), F.col("y"), terms) is None


def test_two_way_effects_match_dense_fit_for_disconnected_design(spark):
    rng = np.random.default_rng(0)
    group = np.r_[rng.integers(0, 12, 300), 12, 12, 13]
    level = np.r_[group[:300] + rng.integers(0, 2, 300), 20, 21, 30]
    y = rng.normal(8, 1, 303)
    effects_df = fit_two_way_effects(
        make_df(spark, g=group, age=level, y=y), F.col("y"), ["g"], "age"
    )

    design_matrix = np.c_[np.eye(14)[group], np.eye(31)[level]]
    expected_fitted = design_matrix @ np.linalg.lstsq(design_matrix, y, rcond=None)[0]
    expected = dict(
        zip(
            zip(group.tolist(), level.tolist(), strict=True),
            expected_fitted,
            strict=True,
        )
    )
    assert {
        (row.g, row.age): row.fitted for row in effects_df.collect()
    } == pytest.approx(expected)


def test_data_check_errors_report_offending_rows(spark):
    require_unique(make_df(spark, key=[1, None]), ["key"])
    with pytest.raises(DataCheckError, match="'key': None, 'row_count': 2"):
        require_unique(make_df(spark, key=[1, None, None]), ["key"])
    with pytest.raises(DataCheckError, match="'key': 2"):
        require_referential_integrity(
            make_df(spark, key=[1, 2]), make_df(spark, key=[1]), "key"
        )
