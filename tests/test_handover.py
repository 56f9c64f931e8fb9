"""Tests for catalog publishing, purging, and change detection after a delivery."""

import uuid
from unittest.mock import Mock

import pytest
from pyspark.sql.types import StructType

from forecourt.operators import ordering
from forecourt.operators.checks import DataCheckError
from forecourt.operators.rows import create_literal_df
from forecourt.plans import queries, star_schema
from forecourt.plans.changes import apply_delivery, opportunity_list_changes
from forecourt.plans.cleaning import clean_listings
from forecourt.plans.opportunities import score_listings
from forecourt.plans.publishing import describe_catalog, publish_market_catalog
from forecourt.plans.retention import purge_superseded, list_stored_tables
from forecourt.plans.warehouse import CLEAN_TABLE, OPPORTUNITY_TABLE, Warehouse
from forecourt.schema import LISTING_COLUMNS, RAW_COLUMNS
from forecourt.scratch import checkpoint
from tests.result_schemas import RESULT_SCHEMAS
from tests.support import (
    SimulatedStop,
    compute_expected_rows,
    make_listing,
    make_raw_df,
    make_scored_df,
    measure_shuffle_bytes,
    collect_tuples,
)


def make_csv_lines_df(spark, files: dict[int, list[dict | str]]):
    def to_csv_line(row):
        return (
            row if isinstance(row, str) else ",".join(row[name] for name in RAW_COLUMNS)
        )

    lines = [
        (file_id, line_no, to_csv_line(row))
        for file_id, rows in files.items()
        for line_no, row in enumerate([",".join(RAW_COLUMNS), *rows], 1)
    ]
    return create_literal_df(
        spark, lines, "file_id bigint, line_no bigint, line_text string"
    )


def run(spark, query_name, data_dir):
    result_df = getattr(queries, query_name)(spark, data_dir)
    assert (
        result_df.schema.simpleString()
        == StructType.fromDDL(RESULT_SCHEMAS[query_name]).simpleString()
    )
    return result_df.collect()


def test_catalog_tables_switch_to_new_run_only_after_all_checks_pass(
    spark, tmp_path, monkeypatch, stop_before_publishing
):
    warehouse = Warehouse(spark, str(tmp_path))
    database = f"market_{uuid.uuid4().hex}"
    publish_market_catalog(
        make_raw_df(spark, [make_listing(price=700)]), warehouse, database
    )
    new_raw_df = make_raw_df(
        spark, [make_listing(model="polo", price=price) for price in (1000, 2000)]
    )

    build_dimension = star_schema.mileage_band_dimension
    with monkeypatch.context() as patch, pytest.raises(DataCheckError):
        patch.setattr(
            star_schema,
            "mileage_band_dimension",
            lambda df: build_dimension(df).limit(0),
        )
        publish_market_catalog(new_raw_df, warehouse, database)
    catalog_df = describe_catalog(spark, database)
    assert collect_tuples(catalog_df, "total_rows", "price_checksum") == [(1, 700)] * 5
    assert warehouse.table(CLEAN_TABLE).read().count() == 1

    stop_before_publishing(3)
    with pytest.raises(SimulatedStop):
        publish_market_catalog(new_raw_df, warehouse, database)
    publish_market_catalog(new_raw_df, warehouse, database)
    purge_superseded(warehouse)
    facts_df = spark.sql(f"SELECT model, price FROM {database}.{OPPORTUNITY_TABLE}")
    assert collect_tuples(facts_df) == [("polo", 1000), ("polo", 2000)]
    assert [table.tableType for table in spark.catalog.listTables(database)] == [
        "EXTERNAL"
    ] * 5


def test_catalog_query_describes_both_runs(spark, awkward_dir):
    table_stats = {
        tuple(row[:2]): tuple(row[2:])
        for row in run(spark, "publish_market_catalog", awkward_dir)
    }
    prices = compute_expected_rows("clean_listings", awkward_dir)["price"].to_pylist()
    assert (
        len(table_stats) == 10
        and table_stats[1, CLEAN_TABLE] != table_stats[2, CLEAN_TABLE]
    )
    assert (
        table_stats[2, CLEAN_TABLE]
        == table_stats[2, OPPORTUNITY_TABLE]
        == (len(prices), sum(prices))
    )
    assert table_stats[2, "dim_mileage_band"] == (4, sum(prices))


def test_purge_deletes_only_superseded_outputs_written_by_current_run(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    loads = warehouse.loads()
    clean_table = warehouse.table(CLEAN_TABLE)
    loads.load(
        make_csv_lines_df(
            spark,
            {1: [make_listing(name="old")], 2: [make_listing(name="kept"), "broken"]},
        )
    )
    for name in ("newer", "newest"):
        loads.load(make_csv_lines_df(spark, {1: [make_listing(name=name)]}))
    assert len(loads.live_paths()) == 2
    clean_table.replace(spark.range(1))
    clean_table.draft(2, spark.range(2))
    other_run_dir = tmp_path / CLEAN_TABLE / "v00000000-abc"
    other_run_dir.mkdir()

    assert purge_superseded(warehouse) and not purge_superseded(warehouse)
    assert collect_tuples(loads.raw_listings(), "name") == [("kept",), ("newest",)]
    assert collect_tuples(loads.quarantine(), "line_text") == [("broken",)]
    assert spark.read.parquet(f"{loads.location}/*/line_status=loaded").count() == 2
    assert clean_table.read().count() == 1
    remaining_paths = [
        path
        for table in list_stored_tables(warehouse)
        for path in table.obsolete_paths()
    ]
    assert remaining_paths == [str(other_run_dir)]


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
def test_purge_leaves_only_live_rows(request, spark, data):
    data_dir = request.getfixturevalue(data)
    tables = {
        row.table_name: row for row in run(spark, "purge_superseded_outputs", data_dir)
    }
    assert len(tables) == 4 and all(
        row.stored_rows == row.live_rows for row in tables.values()
    )
    for table, query in (
        ("loaded_listings", "load_listing_csv"),
        (CLEAN_TABLE, "clean_listings"),
    ):
        assert (
            tables[table].live_rows == compute_expected_rows(query, data_dir).num_rows
        )


def test_delivery_updates_listing_ids_and_flags(spark, tmp_path, as_if_large):
    golfs = [make_listing(price=price) for price in (2000, 3000)]
    polos = [
        make_listing(model="polo", price=4000, lattitude=zero) for zero in ("0", "-0.0")
    ]
    delivered_rows = [
        *[make_listing(price=1000)] * 2,
        polos[0],
        *[make_listing(model="polo", price=9000)] * 10,
    ]
    warehouse = Warehouse(spark, str(tmp_path))
    for _ in range(2):
        lines_df = make_csv_lines_df(spark, {1: [*delivered_rows, "broken"]})
        changes_df = apply_delivery(
            make_raw_df(spark, golfs + polos), lines_df, warehouse
        )
        actual = collect_tuples(
            changes_df,
            "listing_id",
            "previous_listing_id",
            "previous_p25",
            "flag_change",
        )
        assert actual[2:6] == [
            (3, 1, 2250, "lost"),
            (4, 2, 2250, "unchanged"),
            (5, 3, 4000, "gained"),
            (6, 4, 4000, "gained"),
        ]
        assert [row[1:] for row in actual[:2] + actual[6:]] == [
            (None, None, "new")
        ] * 13
    assert warehouse.table(OPPORTUNITY_TABLE).read().count() == 17
    assert warehouse.loads().quarantine().count() == 1


def test_single_sort_assigns_old_and_new_ids_with_duplicates_nulls_and_prior_loads(
    spark, tmp_path, monkeypatch
):
    sort_spy = Mock(wraps=ordering.range_slices)
    monkeypatch.setattr(ordering, "range_slices", sort_spy)
    blank_row = make_listing(datecrawled="", name="", model="")
    a, b, c, d = (make_listing(name=name) for name in "abcd")
    raw_df = make_raw_df(
        spark, [d, b, make_listing(datecrawled=None, name=None, model=None), b]
    )
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.loads().load(make_csv_lines_df(spark, {1: [c, b], 2: [d, d]}))

    lines_df = make_csv_lines_df(
        spark, {2: [b, a, blank_row, make_listing(price="")], 3: []}
    )
    changes_df = apply_delivery(raw_df, lines_df, warehouse)
    previous_ids = [1, None, None, 2, 3, 4, None, 5, 6]
    assert collect_tuples(changes_df, "listing_id", "previous_listing_id") == list(
        enumerate(previous_ids, 1)
    )
    assert warehouse.table(CLEAN_TABLE).read().columns == [
        "listing_id",
        *LISTING_COLUMNS,
    ]
    assert sort_spy.call_count == 1


def test_change_detection_shuffles_each_snapshot_only_once(spark, as_if_large):
    rows = [make_listing(price=1000 + index) for index in range(3000)]
    previous_df, current_df = (
        checkpoint(make_scored_df(spark, snapshot)) for snapshot in (rows[:2700], rows)
    )
    results = []

    def collect_changes():
        changes_df = opportunity_list_changes(previous_df, current_df)
        results.extend([changes_df, collect_tuples(changes_df)])

    # Each listing needs 32 bytes for its digest and about 20 for its ID and scores.
    assert 32 < measure_shuffle_bytes(spark, collect_changes) / (2700 + 3000) < 64
    expected = [
        (listing_id, listing_id if listing_id <= 2700 else None)
        for listing_id in range(1, 3001)
    ]
    assert [row[:2] for row in results[-1]] == expected


def test_heavily_duplicated_listings_are_matched_in_id_order(spark, as_if_large):
    def make_snapshot_df(**counts_by_name):
        rows = [
            make_listing(name=name)
            for name, count in counts_by_name.items()
            for _ in range(count)
        ]
        return score_listings(clean_listings(make_raw_df(spark, rows)))

    changes_df = opportunity_list_changes(
        make_snapshot_df(a=2, b=50, c=3), make_snapshot_df(b=70, c=1)
    )
    assert collect_tuples(
        changes_df, "listing_id", "previous_listing_id", "flag_change"
    ) == [
        *((listing_id, listing_id + 2, "unchanged") for listing_id in range(1, 51)),
        *((listing_id, None, "new") for listing_id in range(51, 71)),
        (71, 53, "unchanged"),
    ]


def test_every_previous_listing_is_matched(spark, awkward_dir):
    previous_rows = compute_expected_rows(
        "procurement_opportunities", awkward_dir
    ).to_pylist()
    changes = run(spark, "opportunity_list_changes", awkward_dir)
    matched_rows = [row for row in changes if row.flag_change != "new"]
    actual = sorted(
        (row.previous_listing_id, row.price, row.previous_p25) for row in matched_rows
    )
    assert actual == sorted(
        (row["listing_id"], row["price"], row["model_price_p25"])
        for row in previous_rows
    )
