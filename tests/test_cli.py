"""End-to-end CLI tests, from CSV ingestion to stored reports and alerts."""

import csv

import pytest

from forecourt.catalog import discover_queries
from forecourt.cli import main
from forecourt.plans.warehouse import QUARANTINE_TABLE, Warehouse
from forecourt.schema import RAW_COLUMNS
from forecourt.sources.tables import Table
from tests.support import (
    make_listing,
    make_sighting,
    collect_tuples,
    write_parquet_file,
)


def run(command: str) -> None:
    main(command.split())


def test_list_describes_every_query(capsys):
    run("list")
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == discover_queries().keys()


def test_query_writes_result_table(spark, tmp_path, awkward_dir):
    run(f"query price_by_mileage_band --data {awkward_dir} --output {tmp_path}")
    assert Table(spark, str(tmp_path)).read().count() == 4


def test_pipeline_builds_reports_and_alerts_from_csv(spark, tmp_path, capsys):
    with open(tmp_path / "crawl.csv", "w", newline="") as file:
        writer = csv.DictWriter(file, RAW_COLUMNS)
        writer.writeheader()
        writer.writerows(
            make_listing(price=price) for price in (4000, 4321, 6000, 9001)
        )
    sightings = [make_sighting(1, 7, hour=1, price=900), make_sighting(2, 8, hour=1)]
    write_parquet_file(
        tmp_path / "landing" / "0.parquet", "listing_recrawls", sightings
    )

    run(f"load-csv --files {tmp_path}/crawl.csv --output {tmp_path}/loads")
    assert "4 listings, 0 malformed lines" in capsys.readouterr().out
    (tmp_path / "rules.toml").write_text("price_range = [100, 9000]")
    rebuild_command = f"rebuild --csv-loads {tmp_path}/loads --output {tmp_path}/market"
    run(f"{rebuild_command} --quarantine --rules {tmp_path}/rules.toml")
    run(f"show {tmp_path}/market/reports/median_price")
    assert "|4321.0 " in capsys.readouterr().out

    run(f"load-csv --files {tmp_path}/crawl.csv --output {tmp_path}/loads --multi-line")
    run(f"storage --csv-loads {tmp_path}/loads")
    stdout = capsys.readouterr().out
    assert f"live\t{tmp_path}/loads/v00000002-" in stdout
    assert f"obsolete\t{tmp_path}/loads/v00000001-" in stdout

    run(f"marts --warehouse {tmp_path}/market")
    warehouse = Warehouse(spark, f"{tmp_path}/market")
    assert collect_tuples(warehouse.read_flagged(), "price") == [(4000,)]
    assert collect_tuples(warehouse.table(QUARANTINE_TABLE).read(), "price") == [
        ("9001",)
    ]

    alerts_command = (
        f"stream alerts --landing {tmp_path}/landing --output {tmp_path}/alerts"
    )
    with pytest.raises(SystemExit, match="--warehouse"):
        run(alerts_command)
    run(f"{alerts_command} --warehouse {tmp_path}/market")
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/alerts/alerts"), "ad_id") == [
        (7,)
    ]


def test_unknown_rule_key_is_reported(tmp_path, capsys):
    (tmp_path / "rules.toml").write_text("prise_range = [100, 9000]")
    with pytest.raises(SystemExit):
        run(f"rebuild --raw anywhere --output {tmp_path} --rules {tmp_path}/rules.toml")
    assert "prise_range" in capsys.readouterr().err
