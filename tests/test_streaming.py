"""Tests for streaming job restarts, batch replays and late-arriving data."""

import os
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from forecourt.plans.benchmarks import peer_price_percentiles
from forecourt.plans.datasets import load_listings
from forecourt.streaming.alerts import OpportunityAlerts
from forecourt.streaming.cleaning import ListingCleaner
from forecourt.streaming.daily_supply import DailySupply
from forecourt.streaming.feed_tables import AdvertTracker, BenchmarkRefresher
from forecourt.streaming.quality_monitor import QualityMonitor
from forecourt.streaming.spells import ListingSessions
from forecourt.streaming.watchlist import SlowMoverWatchlist
from tests.awkward_data import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    compute_expected_rows,
    other_parts_spoilt,
    make_sighting,
    collect_tuples,
    write_parquet_file,
)

JOBS = {
    "stream_clean_listings": ListingCleaner,
    "stream_quality_monitor": QualityMonitor,
    "stream_daily_supply": DailySupply,
    "stream_opportunity_alerts": OpportunityAlerts,
    "stream_listing_spells": ListingSessions,
    "stream_slow_mover_watchlist": SlowMoverWatchlist,
    "upsert_current_listings": AdvertTracker,
    "refresh_peer_benchmarks": BenchmarkRefresher,
}


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes a landing file and runs a new job instance on pending input."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_run(job_class, rows, mtime=None, **job_kwargs):
        file_path = landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet"
        table = (
            "raw_used_car_listings"
            if job_class is ListingCleaner
            else "listing_recrawls"
        )
        write_parquet_file(file_path, table, rows)
        if mtime is not None:
            os.utime(file_path, (mtime, mtime))
        job = job_class(spark, str(tmp_path / "job"), **job_kwargs)
        job.run(str(landing_dir))
        return job

    return write_and_run


def delete_checkpoint_commits(tmp_path, batch_id):
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    commit_files = list(tmp_path.glob(f"job/_progress/*/commits/*{batch_id}*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()


@pytest.mark.parametrize("query", JOBS)
def test_restarts_and_batch_replay_are_idempotent(
    spark, tmp_path, awkward_dir, deliver, query
):
    job_class, job_kwargs = JOBS[query], {}
    if job_class is OpportunityAlerts:
        job_kwargs["benchmarks"] = peer_price_percentiles(
            load_listings(spark, awkward_dir)
        )
    if job_class is BenchmarkRefresher:
        job_kwargs["snapshot"] = load_listings(spark, awkward_dir)
    tables = make_edge_case_tables()
    rows = tables[
        "raw_used_car_listings" if job_class is ListingCleaner else "listing_recrawls"
    ]

    deliver(job_class, rows[0::3], **job_kwargs)
    deliver(job_class, rows[1::3], **job_kwargs)
    delete_checkpoint_commits(tmp_path, batch_id=1)
    job = deliver(job_class, rows[2::3], mtime=1_000_000, **job_kwargs)

    assert_same_rows(job.result().toArrow(), compute_expected_rows(query, awkward_dir))
    if job_class is ListingCleaner:
        expected = compute_expected_rows("rejected_listings", awkward_dir)
        assert_same_rows(job.quarantine().toArrow(), expected)


def test_watchlist_recovers_from_failure_between_table_writes(
    awkward_dir, deliver, stop_before_publishing
):
    rows = make_edge_case_tables()["listing_recrawls"]
    stop_before_publishing(3)
    with pytest.raises(StreamingQueryException, match="SimulatedStop"):
        deliver(SlowMoverWatchlist, rows[0::2])
    job = deliver(SlowMoverWatchlist, rows[1::2])
    expected = compute_expected_rows("stream_slow_mover_watchlist", awkward_dir)
    assert_same_rows(job.result().toArrow(), expected)


def test_late_sighting_merges_two_sessions(deliver):
    job = deliver(
        ListingSessions,
        [make_sighting(1, 7, hour=0, price=900), make_sighting(2, 7, hour=336)],
    )
    assert job.result().count() == 2
    job = deliver(ListingSessions, [make_sighting(3, 7, hour=168, delay=5000)])
    assert collect_tuples(
        job.result(), "sighting_count", "first_price", "last_price"
    ) == [(3, 900, 5000)]


def test_watchlist_counts_late_price_cut_and_removes_corrected_advert(deliver):
    first_batch = [
        make_sighting(1, 7, hour=800),
        make_sighting(2, 7, hour=802),
        make_sighting(3, 8, hour=800),
    ]
    job = deliver(SlowMoverWatchlist, first_batch)
    assert collect_tuples(job.result(), "ad_id", "price_cuts") == [(7, 0), (8, 0)]
    second_batch = [
        make_sighting(4, 7, hour=801, delay=99, price=4000),
        make_sighting(5, 8, hour=900, day=20),
    ]
    job = deliver(SlowMoverWatchlist, second_batch)
    assert collect_tuples(job.result(), "ad_id", "price_cuts", "reduction_percent") == [
        (7, 1, 0)
    ]


def test_sightings_over_two_days_late_are_written_to_late_table_once(deliver):
    late_sighting = make_sighting(2, 7, hour=1, delay=48.02, price=100)
    deliver(DailySupply, [make_sighting(1, 7, hour=0, delay=48), late_sighting])
    job = deliver(DailySupply, [late_sighting])
    assert collect_tuples(
        job.result(), "sighting_count", "advert_count", "min_price"
    ) == [(1, 1, 5000)]
    assert collect_tuples(job.late_sightings(), "sighting_id") == [(2,)]


def test_sessions_read_only_partitions_of_incoming_adverts(tmp_path, deliver):
    deliver(
        ListingSessions, [make_sighting(ad_id, ad_id, hour=0) for ad_id in range(30)]
    )
    with other_parts_spoilt(tmp_path / "job/spells", ad_id=7):
        job = deliver(ListingSessions, [make_sighting(99, 7, hour=1)])
    assert collect_tuples(job.result(), "ad_id", "sighting_count") == [
        (ad_id, 1 + (ad_id == 7)) for ad_id in range(30)
    ]

    (tmp_path / "job/_progress/spells/metadata").unlink()
    with pytest.raises(RuntimeError, match="progress of spells is lost"):
        deliver(ListingSessions, [make_sighting(100, 8, hour=1)])


def test_watchlist_reads_only_date_and_advert_partitions_of_late_sighting(
    tmp_path, deliver
):
    crawls = [(ad_id, hour) for ad_id in range(20) for hour in (0, 400, 800)]
    deliver(
        SlowMoverWatchlist,
        [
            make_sighting(sighting_id, *crawl)
            for sighting_id, crawl in enumerate(crawls)
        ],
    )
    with (
        other_parts_spoilt(tmp_path / "job/sightings", seen_date=date(2016, 3, 1)),
        other_parts_spoilt(tmp_path / "job/advert_days", ad_id=7),
        other_parts_spoilt(tmp_path / "job/watchlist", ad_id=7),
    ):
        job = deliver(
            SlowMoverWatchlist, [make_sighting(99, 7, hour=1, delay=900, price=4000)]
        )
    assert collect_tuples(job.result(), "ad_id", "price_cuts") == [
        (ad_id, ad_id == 7) for ad_id in range(20)
    ]
