"""End-to-end tests for the batch rebuild job."""

import pytest

from forecourt.plans import queries
from forecourt.plans.rebuild import rebuild_market_tables
from forecourt.plans.warehouse import (
    BENCHMARK_TABLE,
    CLEAN_TABLE,
    OPPORTUNITY_TABLE,
    Warehouse,
)
from forecourt.sources.inputs import read_raw_listings
from tests.support import (
    SimulatedStop,
    assert_same_rows,
    compute_expected_rows,
    make_listing,
    make_raw_df,
    collect_tuples,
)

TABLE_QUERIES = {
    CLEAN_TABLE: "clean_listings",
    BENCHMARK_TABLE: "peer_price_percentiles",
    OPPORTUNITY_TABLE: "procurement_opportunities",
}


def test_rerun_after_failure_leaves_no_stale_rows(
    spark, tmp_path, awkward_dir, stop_before_publishing
):
    initial_rows = [
        make_listing(price=1000),
        make_listing(price=3000),
        make_listing(model=None),
        make_listing(price=0),
    ]
    assert collect_tuples(
        rebuild_market_tables(make_raw_df(spark, initial_rows), str(tmp_path))
    ) == [
        (CLEAN_TABLE, 3, 3, 3, 9000, None),
        (BENCHMARK_TABLE, 1, 1, 2, 2000, None),
        (OPPORTUNITY_TABLE, 3, 3, 3, 9000, 1),
    ]

    raw_df = read_raw_listings(spark, awkward_dir)
    stop_before_publishing(8)
    with pytest.raises(SimulatedStop):
        rebuild_market_tables(raw_df, str(tmp_path))
    rebuild_market_tables(raw_df, str(tmp_path))

    warehouse = Warehouse(spark, str(tmp_path))
    for table, query in TABLE_QUERIES.items():
        assert_same_rows(
            warehouse.table(table).read().toArrow(),
            compute_expected_rows(query, awkward_dir),
        )
    report_names = [report_dir.name for report_dir in (tmp_path / "reports").iterdir()]
    assert len(report_names) == 21
    for name in report_names:
        assert_same_rows(
            warehouse.report(name).read().toArrow(),
            compute_expected_rows(name, awkward_dir),
        )


def test_empty_input_produces_empty_tables(spark, empty_dir):
    assert collect_tuples(queries.rebuild_market_tables(spark, empty_dir)) == [
        (CLEAN_TABLE, 0, 0, 0, 0, None),
        (BENCHMARK_TABLE, 0, 0, 0, 0, None),
        (OPPORTUNITY_TABLE, 0, 0, 0, 0, 0),
    ]


def test_missing_columns_raise_before_any_write(spark, tmp_path):
    raw_df = make_raw_df(spark, [make_listing()]).drop("seller", "lattitude")
    with pytest.raises(ValueError, match="seller, lattitude"):
        rebuild_market_tables(raw_df, str(tmp_path))
    assert not any(tmp_path.iterdir())
