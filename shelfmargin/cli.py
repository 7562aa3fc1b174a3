"""Command-line interface, run with ``python -m shelfmargin <command>`` or ``spark-submit``."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfmargin.jobs import (
    analysis,
    backfill,
    dashboard,
    delivery,
    housekeeping,
    ingest,
    publish,
)
from shelfmargin.jobs.exploration import run_exploration, findings_by_vendor
from shelfmargin.jobs.incremental import IncrementalSummary
from shelfmargin.queries import (
    audit,
    business,
    loading,
    models,
    profile,
    storage,
    streams,
    summary,
)
from shelfmargin.schemas import SOURCE_SCHEMAS, SUMMARY_SCHEMA
from shelfmargin.scratch import materialize
from shelfmargin.session import build_session
from shelfmargin.sources.csv_declared import ACCEPTED, BLANK
from shelfmargin.sources.csv_lines import CsvFormatError
from shelfmargin.sources.database import Database
from shelfmargin.sources.store import TableError
from shelfmargin.sources.tables import Sources, conform_to_schema, read_table
from shelfmargin.sources.warehouse import Warehouse
from shelfmargin.streaming import feeds
from shelfmargin.streaming.csv_ingest import start_csv_ingest
from shelfmargin.streaming.sinks import StreamTarget

log = logging.getLogger(__name__)

REPORTS = {
    name: func
    for module in (summary, audit, profile, business, models, loading, storage, streams)
    for name, func in inspect.getmembers(module, inspect.isfunction)
    if func.__module__ == module.__name__
    and func.__annotations__.get("return") is DataFrame
    and not name.startswith("_")
}

_ARGUMENTS = {
    "folder": {"help": "the folder to read"},
    "file": {"help": "the CSV file to read"},
    "source": {"choices": list(SOURCE_SCHEMAS)},
    "feed": {
        "choices": [
            "csv_sales",
            "daily_sales",
            "live_kpis",
            "live_freight",
            "price_alerts",
        ]
    },
    "table": {"nargs": "?", "help": "a stored table"},
    "name": {
        "choices": sorted(REPORTS),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "--warehouse": {"required": True, "help": "the folder of the stored tables"},
    "--database": {
        "action": "store_true",
        "help": "keep the tables in the database instead",
    },
    "--from-database": {
        "action": "store_true",
        "help": "read the input from the database",
    },
    "--sources": {"help": "read the sources from <folder>/<table>.parquet"},
    "--sales-table": {"help": "the name of the stored sales, if not retail_sales"},
    "--summary": {
        "default": publish.SUMMARY_TABLE,
        "help": "the name of the summary table",
    },
    "--load": {"help": "a name under which the new rows count only once"},
    "--interval": {
        "help": "keep running, and look for new files this often, as in '1 minute'"
    },
    "--output": {"help": "write the result to this new Parquet folder"},
    "--as-exported": {
        "action": "store_true",
        "help": "accept sales.csv, column names like VendorNumber, and further columns",
    },
    "--ignore-case": {
        "action": "store_true",
        "help": "total texts together that differ only in case or trailing spaces",
    },
    "--vendor": {
        "type": int,
        "required": True,
        "help": "the number of the vendor to spot-check",
    },
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a parameter of the report, as in vendor=7",
    },
}
_PARAMETER_TYPES = {
    int: int,
    date: date.fromisoformat,
    bool: lambda text: bool(json.loads(text)),
}
_STORE_OPTIONS = ("--warehouse", "--database")
_SOURCE_OPTIONS = ["--sources", "--from-database", "--sales-table"]

# A command returns True if its input is invalid.
Command = Callable[[SparkSession, Namespace], bool | None]
_COMMANDS: dict[str, tuple[Command, tuple]] = {}


def _command(
    name: str, *arguments: str | tuple[str, ...]
) -> Callable[[Command], Command]:
    """Register a command and its arguments. A tuple is a required, mutually exclusive group."""

    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


@_command("ingest", "folder", _STORE_OPTIONS)
def _ingest(spark: SparkSession, options: Namespace) -> bool:
    """Load each CSV file in a directory into a new table, inferring its schema."""
    target = _open_store(spark, options)
    results = ingest.ingest_folder(spark, options.folder, target)
    _print_rows(ingest.ingest_report(spark, results, target), options)
    return any(result.status == ingest.FAILED for result in results)


@_command("validate", "folder", "--as-exported")
def _validate(spark: SparkSession, options: Namespace) -> bool:
    """Validate a delivery's files and headers and count records by status, without loading them."""
    counts, errors = delivery.validate_delivery(
        spark, options.folder, options.as_exported
    )
    counts = materialize(counts)
    _print_rows(counts.orderBy(counts.columns), options)
    return (
        bool(errors)
        or not counts.filter(~counts.verdict.isin(ACCEPTED, BLANK)).isEmpty()
    )


@_command("load", "folder", "--warehouse", "--as-exported", "--ignore-case")
def _load(spark: SparkSession, options: Namespace) -> None:
    """Load a delivery into four new tables, publish its summary and print control totals."""
    warehouse = Warehouse(spark, options.warehouse)
    delivery.load_and_publish(
        options.folder, warehouse, options.as_exported, options.ignore_case
    )
    _print_rows(delivery.load_report(warehouse), options)


@_command("take", "folder", "--warehouse", "--summary", "--as-exported")
def _take(spark: SparkSession, options: Namespace) -> None:
    """Load an incremental delivery into all four source tables and update the summary."""
    warehouse = Warehouse(spark, options.warehouse)
    delivery.take_delivery(
        options.folder, warehouse, options.summary, options.as_exported
    )


@_command("append", "source", "file", "--warehouse", "--load", "--as-exported")
def _append(spark: SparkSession, options: Namespace) -> None:
    """Idempotently append a CSV file to a source table, keyed by load ID or by path and content."""
    warehouse = Warehouse(spark, options.warehouse)
    delivery.append_file(
        options.file, options.source, warehouse, options.load, options.as_exported
    )


@_command("upsert-prices", "file", "--warehouse", "--as-exported")
def _upsert_prices(spark: SparkSession, options: Namespace) -> None:
    """Upsert a CSV price list into the price table."""
    warehouse = Warehouse(spark, options.warehouse)
    delivery.upsert_price_list(options.file, warehouse, as_exported=options.as_exported)


@_command("explore", "--warehouse", "--vendor")
def _explore(spark: SparkSession, options: Namespace) -> None:
    """Write a profile of the source tables, a drill-down for one vendor and the main aggregates."""
    warehouse = Warehouse(spark, options.warehouse)
    run_exploration(warehouse, options.vendor)
    findings = findings_by_vendor(warehouse)
    _print_rows(findings.filter(findings.vendor_number == options.vendor), options)


@_command("arrange", "--warehouse", *_SOURCE_OPTIONS)
def _arrange(spark: SparkSession, options: Namespace) -> None:
    """Write the source tables sorted by their join keys."""
    warehouse = Warehouse(spark, options.warehouse)
    in_place = not (options.sources or options.from_database)
    housekeeping.arrange_sources(_read_sources(spark, options), warehouse, in_place)
    _print_rows(housekeeping.layout_report(warehouse), options)


@_command("compact", "table", "--warehouse")
def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the small files left by appends and streaming writes, in one table or all tables."""
    warehouse = Warehouse(spark, options.warehouse)
    for name in _get_selected_tables(warehouse, options):
        warehouse.compact(name)


@_command("superseded", "table", "--warehouse")
def _superseded(spark: SparkSession, options: Namespace) -> None:
    """List superseded directories that can be deleted, for one table or all tables."""
    warehouse = Warehouse(spark, options.warehouse)
    for name in _get_selected_tables(warehouse, options):
        for path in warehouse.superseded(name):
            print(path)


@_command("publish", _STORE_OPTIONS, "--summary", "--ignore-case", *_SOURCE_OPTIONS)
def _publish(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the summary table from the source tables."""
    sources = _read_sources(spark, options)
    target = _open_store(spark, options)
    publish.publish_summary(sources, target, options.summary, options.ignore_case)


@_command("update", "folder", "--warehouse", "--summary", "--load")
def _update(spark: SparkSession, options: Namespace) -> None:
    """Build the summary and monthly sales tables from a directory of Parquet sources.

    With --load, the directory holds the price list and only new rows, which are merged
    incrementally.
    """
    sources = Sources.from_folder(spark, options.folder)
    warehouse = Warehouse(spark, options.warehouse)
    if options.load is None:
        publish.publish_summary(sources, warehouse, options.summary)
        backfill.rebuild_monthly_sales(sources.retail_sales, warehouse)
    else:
        IncrementalSummary(warehouse, options.summary).merge(sources, options.load)
        backfill.backfill_monthly_sales(sources.retail_sales, warehouse, options.load)


@_command("analyze", "--warehouse", "--summary", "--from-database")
def _analyze(spark: SparkSession, options: Namespace) -> None:
    """Write the data profile, business reports and statistical tests, and print the findings."""
    warehouse = Warehouse(spark, options.warehouse)
    if options.from_database:
        summary_df = Database.from_session(spark).read(options.summary)
        warehouse.replace(
            options.summary, conform_to_schema(summary_df, SUMMARY_SCHEMA)
        )
    analysis.run_analysis(warehouse, options.summary).show(
        vertical=True, truncate=False
    )


@_command("dashboard", "--warehouse", "--summary", *_SOURCE_OPTIONS)
def _dashboard(spark: SparkSession, options: Namespace) -> None:
    """Refresh the five dashboard feeds."""
    sales = _read_sources(spark, options).retail_sales
    dashboard.refresh_feeds(sales, Warehouse(spark, options.warehouse), options.summary)


@_command("export", "--warehouse", "--summary")
def _export(spark: SparkSession, options: Namespace) -> None:
    """Export the published summary to the database."""
    summary_df = Warehouse(spark, options.warehouse).read(options.summary)
    publish.export_summary(summary_df, Database.from_session(spark), options.summary)


@_command("stream", "feed", "folder", "table", "--warehouse", "--interval")
def _stream(spark: SparkSession, options: Namespace) -> None:
    """Stream new files from a directory into a table, named after the feed by default."""
    warehouse = Warehouse(spark, options.warehouse)
    source_dir = options.folder
    target = StreamTarget(warehouse, options.table or options.feed, options.interval)

    def read_stream(table: str) -> DataFrame:
        return feeds.read_table_stream(spark, source_dir, table)

    match options.feed:
        case "csv_sales":
            query = start_csv_ingest(source_dir, "retail_sales", target)
        case "daily_sales":
            query = feeds.start_daily_vendor_sales(read_stream("retail_sales"), target)
        case "live_kpis":
            sales = read_stream("retail_sales")
            query = feeds.start_vendor_brand_kpis(
                read_stream("purchases"), sales, target
            )
        case "live_freight":
            query = feeds.start_invoice_freight(read_stream("vendor_invoice"), target)
        case _:
            prices = read_table(spark, source_dir, "purchase_prices")
            query = feeds.start_price_alerts(read_stream("purchases"), prices, target)
    query.awaitTermination()


@_command("inspect", "table", _STORE_OPTIONS)
def _inspect(spark: SparkSession, options: Namespace) -> None:
    """Print the columns, row count and missing values of one table or all tables."""
    store = _open_store(spark, options)
    names = _get_selected_tables(store, options)
    if isinstance(store, Database):
        _print_rows(housekeeping.profile_database(store, names), options)
    else:
        _print_rows(
            housekeeping.profile_tables({name: store.read(name) for name in names}),
            options,
        )


@_command("show", "table", _STORE_OPTIONS)
def _show(spark: SparkSession, options: Namespace) -> None:
    """Print the first rows of a table, or list all tables if none is specified."""
    store = _open_store(spark, options)
    if options.table is None:
        print(*store.tables(), sep="\n")
    elif isinstance(store, Database):
        _print_rows(store.preview(options.table, options.rows), options)
    else:
        _print_rows(store.read(options.table), options)


@_command("report", "name", "folder", "--set", "--output")
def _report(spark: SparkSession, options: Namespace) -> None:
    """Run a report on a warehouse or a directory of Parquet sources."""
    report = REPORTS[options.name]
    report_df = report(
        spark, options.folder, **_parse_report_parameters(report, options.set)
    )
    if options.output:
        report_df.write.parquet(options.output)
    else:
        _print_rows(report_df, options)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "shelfmargin", description="Vendor and brand performance analytics."
    )
    parser.add_argument(
        "--log-file", help="append the log to this file instead of printing it"
    )
    parser.add_argument(
        "--rows", type=int, default=40, help="how many rows of a table to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        doc = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            if isinstance(argument, str):
                subparser.add_argument(argument, **_ARGUMENTS[argument])
                continue
            group = subparser.add_mutually_exclusive_group(required=True)
            for option in argument:
                group.add_argument(option, **{**_ARGUMENTS[option], "required": False})
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 for invalid or unavailable input."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(
        filename=options.log_file, format="%(asctime)s %(levelname)s %(message)s"
    )
    logging.getLogger("shelfmargin").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"shelfmargin {options.command}"
    )
    try:
        return 1 if options.run(spark, options) else 0
    except (ConnectionError, CsvFormatError, FileNotFoundError, TableError) as error:
        log.error("%s: %s", type(error).__name__, error)
        return 1


def _open_store(spark: SparkSession, options: Namespace) -> Warehouse | Database:
    if options.warehouse:
        return Warehouse(spark, options.warehouse)
    return Database.from_session(spark)


def _read_sources(spark: SparkSession, options: Namespace) -> Sources:
    if options.sources:
        return Sources.from_folder(spark, options.sources)
    store = (
        Database.from_session(spark)
        if options.from_database
        else _open_store(spark, options)
    )
    if isinstance(store, Warehouse) and not options.sales_table:
        return Sources.from_warehouse(store)
    return Sources.from_tables(
        store.read, {"retail_sales": options.sales_table or "retail_sales"}
    )


def _parse_report_parameters(report: Callable, settings: Sequence[str]) -> dict:
    """Parse settings such as ``vendor=7`` using the report's parameter type annotations."""
    params = dict(list(inspect.signature(report).parameters.items())[2:])
    try:
        pairs = [setting.split("=", 1) for setting in settings]
        return {
            name: _PARAMETER_TYPES[params[name].annotation](value)
            for name, value in pairs
        }
    except (KeyError, ValueError):
        supported = ", ".join(map(str, params.values())) or "no parameters"
        raise SystemExit(
            f"Cannot set {' '.join(settings)}: the report takes {supported}"
        ) from None


def _get_selected_tables(store: Warehouse | Database, options: Namespace) -> list[str]:
    return store.tables() if options.table is None else [options.table]


def _print_rows(df: DataFrame, options: Namespace) -> None:
    df.show(options.rows, truncate=60)
