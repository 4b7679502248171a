"""The command line: ``python -m orderlens <command> ...``. A failed job exits with an error."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderlens.jobs.files_to_reports import load_and_report
from orderlens.jobs.load import load_tables
from orderlens.jobs.publish import publish_tables
from orderlens.jobs.report_run import run_reports
from orderlens.operators.profiling import column_catalog
from orderlens.queries.catalog import discover_queries
from orderlens.reports.overview import overview
from orderlens.session import build_session
from orderlens.sources.bucketed import read_bucketed_book, save_bucketed_book
from orderlens.sources.csv_lines import CsvFolder
from orderlens.sources.database import Database
from orderlens.sources.export_layout import EXACT_TYPES
from orderlens.sources.exports import ExportFolder
from orderlens.sources.tables import read_order_book, read_tables, run_sql

MAX_DISPLAY_ROWS = 50

_OPTIONS = {
    "manifest": "CSV file with the columns target_table and folder",
    "tables": "folder that receives the loaded tables",
    "input": "folder that holds the tables",
    "from-database": "read the configured database",
    "schema": "catalog schema of the bucketed tables",
    "output": "folder that receives the reports",
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(arguments)
    spark = build_session(options.master)
    spark.sparkContext.setLogLevel(options.log_level)
    return options.command(spark, options) or 0


def load(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load the CSV folders of a manifest into stored tables."""
    manifest = _read_manifest(spark, options.manifest)
    open_folder = partial(CsvFolder.read, spark, repair=options.repair)
    outcomes = load_tables(spark, manifest, open_folder, options.tables, EXACT_TYPES)
    _show(outcomes)
    return 0 if outcomes.filter("status = 'failed'").isEmpty() else 1


def report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write all datasets, reports and chart data of an order book."""
    if options.schema:
        book = read_bucketed_book(spark, options.schema)
    else:
        book = read_order_book(spark, _resolve_source(spark, options))
    _show(
        run_reports(book, ExportFolder(options.output, options.single_file)).artifacts
    )


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the CSV folders of a manifest, then write all reports from them."""
    manifest = _read_manifest(spark, options.manifest)
    reports = ExportFolder(options.output, options.single_file)
    open_folder = partial(CsvFolder.read, spark, repair=options.repair)
    _show(
        load_and_report(spark, manifest, open_folder, options.tables, reports).artifacts
    )


def publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy all tables of a folder to the configured database, replacing those of their name."""
    database = Database.from_config(spark)
    _show(publish_tables(read_tables(spark, options.input), database))


def bucket(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store an order book in the catalog, laid out so that orders join without a shuffle."""
    save_bucketed_book(
        read_order_book(spark, options.input), options.schema, options.buckets
    )


def explore(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show an order book's columns, sizes and leading accounts. Nothing is written to it."""
    book = read_order_book(spark, _resolve_source(spark, options))
    results = {
        "columns": column_catalog(book.tables()),
        **overview(book, options.account),
    }
    for name, result in results.items():
        print(name)
        _show(result)


def sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run SQL text over all tables of a folder, or over the order book in the database."""
    tables = read_tables(spark, _resolve_source(spark, options))
    _write_or_show(run_sql(spark, options.text, tables), options.save)


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run one of the named queries."""
    function = discover_queries()[options.name]
    writes = "out_dir" in inspect.signature(function).parameters
    outputs = {"out_dir": options.output} if writes else {}
    _write_or_show(
        function(spark, _resolve_source(spark, options), **outputs), options.save
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="orderlens", description="Order book analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, if spark-submit doesn't set one"
    )
    parser.add_argument(
        "--log-level", default="ERROR", help="Spark's log level (%(default)s)"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *required: str) -> argparse.ArgumentParser:
        purpose = command.__doc__
        sub = commands.add_parser(command.__name__, help=purpose, description=purpose)
        sub.set_defaults(command=command)
        for name in required:
            sub.add_argument(f"--{name}", required=True, help=_OPTIONS[name])
        return sub

    loading = add(load, "manifest", "tables")
    reporting = add(report, "output")
    running = add(run, "manifest", "tables", "output")
    for sub in (loading, running):
        sub.add_argument(
            "--repair", action="store_true", help="mend lines with too many fields"
        )
    for sub in (reporting, running):
        sub.add_argument(
            "--single-file", action="store_true", help="every artifact as one file"
        )
    exploring = add(explore)
    free_form = add(sql)
    named = add(query)
    for sub in (reporting, exploring, free_form, named):
        source = sub.add_mutually_exclusive_group(required=True)
        source.add_argument("--input", help=_OPTIONS["input"])
        source.add_argument(
            "--from-database", action="store_true", help=_OPTIONS["from-database"]
        )
        if sub is reporting:
            source.add_argument("--schema", help=_OPTIONS["schema"])

    add(publish, "input")
    bucketing = add(bucket, "input", "schema")
    bucketing.add_argument(
        "--buckets", type=int, required=True, help="about one per GB of lines"
    )

    exploring.add_argument(
        "--account", help="company name to drill into, instead of the largest"
    )
    free_form.add_argument("text", help="the SQL text")
    named.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of %(choices)s"
    )
    named.add_argument(
        "--output", help="folder for the exports or state that the query writes"
    )
    for sub in (free_form, named):
        sub.add_argument(
            "--save", help="new Parquet folder for the result, instead of showing it"
        )
    return parser


def _resolve_source(spark: SparkSession, options: argparse.Namespace) -> str:
    return Database.from_config(spark).url if options.from_database else options.input


def _read_manifest(spark: SparkSession, path: str) -> dict[str, str]:
    return dict(
        spark.read.csv(path, header=True).select("target_table", "folder").collect()
    )


def _write_or_show(result: DataFrame, path: str | None) -> None:
    if path:
        result.write.parquet(path)
    else:
        _show(result)


def _show(result: DataFrame) -> None:
    result.show(MAX_DISPLAY_ROWS, truncate=False)
