"""Tests for incremental feed jobs: arbitrary batching, replays, and recovery from partial writes."""

import pytest

from forecourt.feed.current_listings import CurrentListings
from forecourt.feed.live_benchmarks import LiveBenchmarks
from forecourt.feed.price_history import listing_price_history
from forecourt.plans.benchmarks import peer_price_percentiles
from forecourt.plans.cleaning import get_valid_listings
from forecourt.plans.datasets import load_listings
from forecourt.rules import Rules
from tests.awkward_data import make_edge_case_tables
from tests.support import (
    SimulatedStop,
    assert_same_rows,
    compute_expected_rows,
    make_feed_df,
    make_listing,
    other_parts_spoilt,
    make_raw_df,
    make_sighting,
    collect_tuples,
)


@pytest.fixture
def shuffled_batches(spark):
    rows = make_edge_case_tables()["listing_recrawls"]
    return [
        make_feed_df(spark, batch) for batch in (rows[::2], [], rows[1::2], rows[:50])
    ]


def test_current_listings_are_independent_of_order_batching_and_replays(
    spark, tmp_path, awkward_dir, shuffled_batches
):
    current_listings = CurrentListings(spark, str(tmp_path))
    for batch_id, batch_df in [*enumerate(shuffled_batches), (0, shuffled_batches[0])]:
        current_listings.merge(batch_df, batch_id)
    expected = compute_expected_rows("upsert_current_listings", awkward_dir)
    assert_same_rows(current_listings.read().toArrow(), expected)


def test_benchmarks_match_full_rebuild_after_failure_at_each_write(
    spark, tmp_path, awkward_dir, shuffled_batches, stop_before_publishing
):
    benchmarks = LiveBenchmarks(spark, str(tmp_path))
    benchmarks.start(load_listings(spark, awkward_dir))
    for batch_id, failing_write in enumerate([2, 1, 3]):
        stop_before_publishing(failing_write)
        with pytest.raises(SimulatedStop):
            benchmarks.merge(shuffled_batches[batch_id], batch_id)
        benchmarks = LiveBenchmarks(spark, str(tmp_path))
        benchmarks.start(load_listings(spark, awkward_dir))
        for replay_id in range(batch_id + 1):
            benchmarks.merge(shuffled_batches[replay_id], replay_id)
    assert_same_rows(
        benchmarks.read().toArrow(),
        compute_expected_rows("refresh_peer_benchmarks", awkward_dir),
    )


def test_merge_rewrites_only_affected_groups_and_deletes_empty_groups(spark, tmp_path):
    benchmarks = LiveBenchmarks(spark, str(tmp_path))
    with pytest.raises(RuntimeError, match="start"):
        benchmarks.merge(make_feed_df(spark, []), 0)
    benchmarks.start(
        get_valid_listings(
            make_raw_df(
                spark, [make_listing(price=1000), make_listing(model="untouched")]
            )
        )
    )
    benchmarks.merge(
        make_feed_df(spark, [make_sighting(1, 7, hour=1, model="typo", price=3000)]), 0
    )
    benchmarks.merge(make_feed_df(spark, [make_sighting(2, 7, hour=2, price=3000)]), 1)

    columns = ("model", "model_price_median", "previous_median", "added_adverts")
    assert collect_tuples(benchmarks.read(), *columns) == [
        ("golf", 2000, 1000, 1),
        ("untouched", 5000, 5000, 0),
    ]
    (latest_version_dir,) = (tmp_path / "benchmarks").glob("v00000002-*")
    assert collect_tuples(spark.read.parquet(str(latest_version_dir)), "model") == [
        ("golf",),
        ("typo",),
    ]


def test_reverted_price_starts_new_price_version(spark):
    sightings = [
        (4, 30, 500),
        (1, 10, 500),
        (2, 20, 500),
        (3, 30, 400),
        (2, 20, 500),
        (5, 40, 0),
    ]
    feed_df = make_feed_df(
        spark,
        [make_sighting(id_, 7, hour, price=price) for id_, hour, price in sightings],
    )
    history = sorted(listing_price_history(feed_df).collect())
    versions = [
        (row.price_version, row.sighting_count, row.price_change) for row in history
    ]
    assert versions == [(1, 2, None), (2, 1, -100), (3, 1, 100)]
    assert history[0].valid_to == history[1].valid_from == history[1].valid_to
    assert history[2].valid_to is None


def test_small_batch_reads_only_affected_advert_and_peer_group_partitions(
    spark, tmp_path
):
    benchmarks = LiveBenchmarks(spark, str(tmp_path))
    benchmarks.start(
        get_valid_listings(
            make_raw_df(spark, [make_listing(model=model) for model in range(30)])
        )
    )
    benchmarks.merge(
        make_feed_df(
            spark,
            [make_sighting(ad_id, ad_id, hour=1, model=ad_id) for ad_id in range(30)],
        ),
        0,
    )
    with (
        other_parts_spoilt(tmp_path / "current_listings", ad_id=7),
        other_parts_spoilt(tmp_path / "price_counts", model="7"),
        other_parts_spoilt(tmp_path / "benchmarks", model="7"),
    ):
        benchmarks.merge(
            make_feed_df(spark, [make_sighting(99, 7, hour=2, model=7, price=1000)]), 1
        )
    assert collect_tuples(
        benchmarks.adverts.read().filter("price < 5000"), "ad_id"
    ) == [(7,)]
    updated_df = benchmarks.read().filter("model_price_median < 5000")
    assert collect_tuples(updated_df, "model", "model_price_median") == [("7", 3000)]


def test_live_benchmarks_use_configured_peer_keys(spark, tmp_path):
    rules = Rules(peer_keys=("brand", "model"))
    snapshot = [
        make_listing(price=1000, yearofregistration=2001),
        make_listing(),
        make_listing(model="polo"),
    ]
    advert = {"price": 1500, "yearofregistration": 2005}
    benchmarks = LiveBenchmarks(spark, str(tmp_path), rules)
    benchmarks.start(get_valid_listings(make_raw_df(spark, snapshot)))
    benchmarks.merge(
        make_feed_df(
            spark, [make_sighting(1, 7, hour=1), make_sighting(2, 7, hour=2, **advert)]
        ),
        0,
    )

    all_listings_df = get_valid_listings(
        make_raw_df(spark, [*snapshot, make_listing(**advert)])
    )
    rebuilt_df = peer_price_percentiles(all_listings_df, rules.peer_keys)
    assert collect_tuples(benchmarks.read(), *rebuilt_df.columns) == collect_tuples(
        rebuilt_df
    )
    with pytest.raises(ValueError, match="peer keys"):
        LiveBenchmarks(spark, str(tmp_path), Rules(peer_keys=("brand", "gearbox")))
