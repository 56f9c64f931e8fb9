"""Builders for synthetic listings and helpers for comparing tables."""

from contextlib import contextmanager, suppress
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from forecourt.catalog import discover_sql_statements
from forecourt.operators.joins import BROADCAST_LIMIT_SETTING
from forecourt.operators.skew import HOT_GROUP_SETTING
from forecourt.plans.cleaning import clean_listings
from forecourt.plans.opportunities import score_listings
from forecourt.schema import RAW_COLUMNS

CREATED = datetime(2016, 3, 1)

# Force the large-data code paths on small inputs: no broadcast joins, skew handling, many tasks.
LARGE_DATA_SETTINGS = {
    BROADCAST_LIMIT_SETTING: "-1",
    HOT_GROUP_SETTING: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}

_RAW_FIELDS = [(name, pa.string()) for name in RAW_COLUMNS]
SCHEMAS = {
    "raw_used_car_listings": pa.schema(_RAW_FIELDS),
    "listing_recrawls": pa.schema(
        [
            ("sighting_id", pa.int64()),
            ("ad_id", pa.int64()),
            ("sent_at", pa.timestamp("us")),
        ]
        + _RAW_FIELDS
    ),
    "listing_csv_lines": pa.schema(
        [("file_id", pa.int64()), ("line_no", pa.int64()), ("line_text", pa.string())]
    ),
    "postal_areas": pa.schema(
        [(name, pa.string()) for name in ("postal_code", "town", "region_name")]
        + [(name, pa.float64()) for name in ("centre_latitude", "centre_longitude")]
    ),
}


class SimulatedStop(Exception):
    """Raised to simulate a job being killed."""


def make_listing(day: int = 0, days: int = 5, **values) -> dict:
    """Build a valid raw row, created ``day`` days into the crawl and online for ``days`` days."""
    created_at = CREATED + timedelta(days=day)
    defaults = {
        "datecrawled": "2016-03-10 10:00:00",
        "datecreated": created_at,
        "lastseen": created_at + timedelta(days=days),
        "name": "car",
        "seller": "privat",
        "offertype": "Angebot",
        "price": 5000,
        "abtest": "test",
        "vehicletype": "limousine",
        "yearofregistration": 2010,
        "monthofregistration": 6,
        "gearbox": "manuell",
        "powerps": 100,
        "model": "golf",
        "brand": "vw",
        "kilometer": 80000,
        "fueltype": "benzin",
        "notrepaireddamage": "nein",
        "postalcode": "01067",
        "lattitude": 51.05,
        "longitude": 13.74,
    }
    assert set(values) <= set(defaults)
    return {
        name: None if value is None else str(value)
        for name, value in (defaults | values).items()
    }


def make_sighting(
    sighting_id: int, ad_id: int | None, hour: float, delay: float = 0, **values
) -> dict:
    """Build a feed row seen ``hour`` hours after advert creation and sent ``delay`` hours later."""
    seen_at = CREATED + timedelta(hours=hour)
    sent_at = seen_at + timedelta(hours=delay)
    metadata = {"sighting_id": sighting_id, "ad_id": ad_id, "sent_at": sent_at}
    return metadata | make_listing(**{"lastseen": seen_at} | values)


def with_sequential_crawl_times(rows: list[dict]) -> list[dict]:
    """Assign increasing crawl times so that valid rows get sequential IDs starting at 1."""
    times = (str(CREATED + timedelta(seconds=index)) for index in range(len(rows)))
    return [row | {"datecrawled": time} for row, time in zip(rows, times, strict=True)]


def make_table_df(spark, table: str, rows: list[dict]):
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS[table]))


def make_raw_df(spark, rows: list[dict]):
    return make_table_df(spark, "raw_used_car_listings", rows)


def make_feed_df(spark, rows: list[dict]):
    return make_table_df(spark, "listing_recrawls", rows)


def make_clean_df(spark, rows: list[dict]):
    return clean_listings(make_raw_df(spark, with_sequential_crawl_times(rows)))


def make_scored_df(spark, rows: list[dict]):
    return score_listings(make_clean_df(spark, rows))


def write_parquet_file(path: Path, table: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[table]), path)


def write_data_dir(data_dir: Path, **tables: list[dict]) -> str:
    """Write all four input tables as three Parquet files each. Omitted tables are empty."""
    for table in SCHEMAS:
        for part in range(3):
            path = data_dir / f"{table}.parquet" / f"{part}.parquet"
            write_parquet_file(path, table, tables.get(table, [])[part::3])
    return str(data_dir)


def corrupt_files(files):
    """Overwrite test files with invalid Parquet so that any attempt to read them fails."""
    files = list(files)
    assert files
    for file in files:
        file.write_bytes(b"not parquet")


@contextmanager
def other_parts_spoilt(table: Path, **kept):
    """Temporarily corrupt a keyed table's partitions with no row matching one ``column=value``."""
    ((column, value),) = kept.items()
    files = list(table.rglob("part-*.parquet"))
    matching_partitions = {
        f.parent.name
        for f in files
        if value in pq.ParquetFile(f).read()[column].to_pylist()
    }
    backups = {
        file: file.read_bytes()
        for file in files
        if file.parent.name not in matching_partitions
    }
    corrupt_files(backups)
    yield
    for file, content in backups.items():
        file.write_bytes(content)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(file_pattern)).create_view(table)
        return pa.table(connection.sql(statement))


def compute_expected_rows(query_name: str, data_dir: str) -> pa.Table:
    """Compute a query's expected result by running its reference SQL."""
    return run_sql(discover_sql_statements()[query_name], data_dir)


def collect_tuples(df, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(spark, action) -> int:
    """Run ``action`` and return the total size in bytes of the new shuffle files on disk."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    local_dirs = [Path(local_dir) for local_dir in disk_manager.localDirsString()]

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for file in (
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
        return sizes

    sizes_before = get_shuffle_file_sizes()
    action()
    return sum(
        size
        for file, size in get_shuffle_file_sizes().items()
        if file not in sizes_before
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert two tables are equal, ignoring row order. Floats use a tolerance of 1e-9."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    schema = pa.schema([field.with_nullable(True) for field in actual.schema])
    float_cols = [field.name for field in schema if pa.types.is_floating(field.type)]
    sort_keys = [
        (name, "ascending")
        for name in sorted(schema.names, key=float_cols.__contains__)
    ]
    actual, expected = (
        table.cast(schema).sort_by(sort_keys) for table in (actual, expected)
    )
    for name in schema.names:
        if name in float_cols:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-9, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            assert actual[name].to_pylist() == expected[name].to_pylist(), name
