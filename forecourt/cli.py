"""Command-line interface for running the pipeline, loads, streaming jobs and single queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from forecourt.catalog import discover_queries
from forecourt.plans.csv_load import CsvLoads
from forecourt.plans.publishing import register_tables, publish_market_catalog
from forecourt.plans.rebuild import rebuild_market_tables
from forecourt.plans.retention import list_stored_tables
from forecourt.plans.star_schema import publish_star_schema
from forecourt.plans.warehouse import (
    BENCHMARK_TABLE,
    CLEAN_TABLE,
    OPPORTUNITY_TABLE,
    Warehouse,
)
from forecourt.rules import DEFAULT_RULES, Rules
from forecourt.session import get_session
from forecourt.sources.csv_lines import read_text_lines
from forecourt.sources.csv_records import CsvExport, read_csv_records
from forecourt.sources.inputs import conform_raw
from forecourt.sources.tables import Table
from forecourt.streaming.alerts import OpportunityAlerts
from forecourt.streaming.cleaning import ListingCleaner
from forecourt.streaming.daily_supply import DailySupply
from forecourt.streaming.feed_tables import AdvertTracker, BenchmarkRefresher
from forecourt.streaming.job import StreamOptions
from forecourt.streaming.quality_monitor import QualityMonitor
from forecourt.streaming.spells import ListingSessions
from forecourt.streaming.watchlist import SlowMoverWatchlist

_STREAM_JOBS = {
    "clean": ListingCleaner,
    "quality": QualityMonitor,
    "supply": DailySupply,
    "alerts": OpportunityAlerts,
    "spells": ListingSessions,
    "watchlist": SlowMoverWatchlist,
    "adverts": AdvertTracker,
    "benchmarks": BenchmarkRefresher,
}
# Static warehouse tables that streaming jobs read in addition to their stream.
_STATIC_INPUTS = {"alerts": BENCHMARK_TABLE, "benchmarks": CLEAN_TABLE}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("forecourt").setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.run(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "forecourt", description="Used-car listing analytics."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("list", _list)

    query = add_command("query", _query)
    query.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see the list command"
    )
    query.add_argument("--data", required=True, help="folder with the input tables")
    query.add_argument(
        "--output", help="table to replace with the result; default: show it"
    )

    load = add_command("load-csv", _load_csv)
    load.add_argument("--files", required=True, help="CSV file, folder or pattern")
    load.add_argument("--encoding", default="UTF-8")
    load.add_argument("--output", required=True, help="location of the loaded listings")
    load.add_argument(
        "--multi-line", action="store_true", help="fields may hold line breaks"
    )

    export = add_command("export-csv", _export_csv)
    export.add_argument(
        "--raw", required=True, help="Parquet file or folder of raw listings"
    )
    export.add_argument("--output", required=True, help="location of the export")

    rebuild = add_command("rebuild", _rebuild)
    source_group = rebuild.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--raw", help="Parquet file or folder of raw listings")
    source_group.add_argument("--csv-loads", help="output of the load-csv command")
    rebuild.add_argument(
        "--output", required=True, help="location of the tables and reports"
    )
    rebuild.add_argument(
        "--quarantine", action="store_true", help="also store the rejected rows"
    )
    rebuild.add_argument(
        "--database", help="also name the three tables in this catalog database"
    )

    publish = add_command("publish", _publish)
    publish.add_argument(
        "--raw", required=True, help="Parquet file or folder of raw listings"
    )
    publish.add_argument("--output", required=True, help="location of the tables")
    publish.add_argument(
        "--database", required=True, help="catalog database for their names"
    )

    storage = add_command("storage", _storage)
    location_group = storage.add_mutually_exclusive_group(required=True)
    location_group.add_argument(
        "--warehouse", help="output of the rebuild or publish command"
    )
    location_group.add_argument("--csv-loads", help="output of the load-csv command")

    marts = add_command("marts", _marts)
    marts.add_argument(
        "--warehouse", required=True, help="output of the rebuild command"
    )

    show = add_command("show", _show)
    show.add_argument("table", help="location of a table written by query or rebuild")

    stream = add_command("stream", _stream)
    stream.add_argument("job", choices=_STREAM_JOBS)
    stream.add_argument(
        "--landing", required=True, help="folder in which Parquet files arrive"
    )
    stream.add_argument(
        "--output", required=True, help="location of the job's tables and progress"
    )
    stream.add_argument(
        "--warehouse", help="output of rebuild; for alerts and benchmarks"
    )
    stream.add_argument(
        "--every", help='such as "1 minute"; default: catch up and stop'
    )
    stream.add_argument("--files-per-batch", type=int)

    for command in (rebuild, publish, stream):
        command.add_argument(
            "--rules", type=_load_rules_file, default=DEFAULT_RULES, help="TOML file"
        )
    return parser


def _load_rules_file(path: str) -> Rules:
    try:
        return Rules.from_toml(Path(path).read_text(encoding="utf-8"))
    except (OSError, KeyError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"{path}: {error}") from error


def _list(options: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in sorted(discover_queries().items()):
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _query(options: argparse.Namespace) -> None:
    """Run one query on a data directory."""
    spark = get_session()
    result = discover_queries()[options.name](spark, options.data)
    if options.output:
        Table(spark, options.output).replace(result)
    else:
        result.show(truncate=False)


def _load_csv(options: argparse.Namespace) -> None:
    """Load CSV files as raw listings. Reloading a file replaces its rows."""
    spark = get_session()
    loads = CsvLoads(spark, options.output)
    reader = read_csv_records if options.multi_line else read_text_lines
    loads.load(reader(spark, options.files, options.encoding))
    print(
        f"{loads.raw_listings().count()} listings, {loads.quarantine().count()} malformed lines"
    )


def _export_csv(options: argparse.Namespace) -> None:
    """Export raw listings as standard CSV files and print the output directory."""
    spark = get_session()
    print(
        CsvExport(spark, options.output).replace(
            conform_raw(spark.read.parquet(options.raw))
        )
    )


def _rebuild(options: argparse.Namespace) -> None:
    """Rebuild the clean, benchmark and opportunity tables and their reports."""
    spark = get_session()
    if options.raw:
        raw = spark.read.parquet(options.raw)
    else:
        raw = CsvLoads(spark, options.csv_loads).raw_listings()
    rebuild_market_tables(raw, options.output, options.rules).show(truncate=False)
    warehouse = Warehouse(spark, options.output, options.rules)
    if options.database:
        register_tables(
            warehouse, options.database, CLEAN_TABLE, BENCHMARK_TABLE, OPPORTUNITY_TABLE
        )
    if options.quarantine:
        warehouse.write_quarantine(
            conform_raw(raw), kept=warehouse.table(CLEAN_TABLE).read()
        )


def _publish(options: argparse.Namespace) -> None:
    """Build and validate the market and dimension tables, and register them in the catalog."""
    spark = get_session()
    warehouse = Warehouse(spark, options.output, options.rules)
    publish_market_catalog(spark.read.parquet(options.raw), warehouse, options.database)


def _storage(options: argparse.Namespace) -> None:
    """Print a location's live and obsolete paths without modifying it."""
    spark = get_session()
    if options.warehouse:
        tables = list_stored_tables(Warehouse(spark, options.warehouse))
    else:
        tables = [CsvLoads(spark, options.csv_loads)]
    for table in tables:
        for state, paths in (
            ("live", table.live_paths()),
            ("obsolete", table.obsolete_paths()),
        ):
            for path in paths:
                print(f"{state}\t{path}")


def _marts(options: argparse.Namespace) -> None:
    """Publish the star schema and the two lookup tables from the stored tables."""
    warehouse = Warehouse(get_session(), options.warehouse)
    opportunities = warehouse.table(OPPORTUNITY_TABLE).read()
    publish_star_schema(opportunities, warehouse)
    warehouse.write_flag_lookup(opportunities)
    warehouse.write_peer_lookup(warehouse.table(CLEAN_TABLE).read())


def _show(options: argparse.Namespace) -> None:
    """Show the first rows of a stored table or report."""
    Table(get_session(), options.table).read().show(truncate=False)


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job, resuming from its checkpoint, and show its output table."""
    static_input = _STATIC_INPUTS.get(options.job)
    if static_input and not options.warehouse:
        raise SystemExit(
            f"the {options.job} job needs --warehouse, to read {static_input}"
        )
    spark = get_session()
    inputs = []
    if static_input:
        inputs.append(Warehouse(spark, options.warehouse).table(static_input).read())
    job = _STREAM_JOBS[options.job](spark, options.output, *inputs, rules=options.rules)
    job.run(options.landing, StreamOptions(options.every, options.files_per_batch))
    job.result().show(truncate=False)
