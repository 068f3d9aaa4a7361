"""Command-line interface. See ``python -m tallyframe --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyframe.jobs import (
    alerts,
    cases,
    deaths,
    deliveries,
    exports,
    indexing,
    integration,
    locations,
    nightly,
    refresh,
    uploads,
)
from tallyframe.model import DIMENSIONS
from tallyframe.plans.filters import ALL_TIME, Interval
from tallyframe.queries import all_queries
from tallyframe.queries.deployment import all_sources, read_full_catalog
from tallyframe.session import build_session
from tallyframe.sources.datasource import Datasource
from tallyframe.sources.delimited import read_lines, read_numbered_lines
from tallyframe.sources.outputs import Output
from tallyframe.sources.tables import read_table


def _query(spark: SparkSession, args: argparse.Namespace) -> Output | None:
    """Run a predefined query, and show the first rows or export the full result as CSV."""
    result_df = all_queries()[args.name](spark, args.tables)
    if args.output:
        return exports.export_csv(result_df, args.output)
    result_df.show(truncate=False)
    return None


def _nightly(spark: SparkSession, args: argparse.Namespace) -> Datasource:
    """Ingest the feed, canonicalize its locations and publish it, resuming any interrupted run."""
    mapping_df = read_table(spark, args.tables, "location_mapping")
    return nightly.nightly_refresh(
        spark,
        args.files,
        mapping_df,
        args.output,
        args.run_date,
        args.dates,
        stop_on=args.stop_on,
    )


def _integrate(spark: SparkSession, args: argparse.Namespace) -> Datasource:
    """Process all sources, or reprocess selected ones, and publish the combined datasource."""
    sources = {source.name: source for source in all_sources(spark, args.tables)}
    selected_sources = [sources[name] for name in args.only or sources]
    return integration.integrate_sources(
        spark, selected_sources, args.output, args.run_date, args.dates, args.downloads
    )


def _uploads(spark: SparkSession, args: argparse.Namespace) -> Output:
    """Convert wide-format CSV uploads to base rows."""
    lines_df = read_numbered_lines(spark, args.files)
    return uploads.ingest_uploads(lines_df, args.output, stop_on=args.stop_on)


def _merge(spark: SparkSession, args: argparse.Namespace) -> Output:
    """Merge CSV files with different encodings, delimiters and schemas into one table."""
    return deliveries.merge_deliveries(
        spark, args.files, args.output, stop_on=args.stop_on, delimiter=args.delimiter
    )


def _load_input(
    spark: SparkSession,
    args: argparse.Namespace,
    input_path: str,
    subdir: str,
    *columns: str,
) -> DataFrame:
    options = {"delimiter": args.delimiter} if args.delimiter else {}
    return deliveries.load_delivery(
        spark, input_path, columns, f"{args.output}/{subdir}", args.stop_on, **options
    )


def _cases(spark: SparkSession, args: argparse.Namespace) -> Output:
    """Convert the case line list to base rows, by onset date and by outcome date."""
    reports_df = _load_input(spark, args, args.files, "received", *cases.COLUMNS)
    return cases.ingest_case_reports(
        reports_df, args.output, args.run_date, args.stop_on
    )


def _deaths(spark: SparkSession, args: argparse.Namespace) -> Output:
    """Convert death certificates to base rows, by place of residence and by place of death."""
    layout_dfs = [
        _load_input(spark, args, path, f"received-{n}")
        for n, path in enumerate(args.layouts)
    ]
    return deaths.ingest_death_records(
        deaths.union_layouts(*layout_dfs), args.output, args.stop_on
    )


def _canonicalize(spark: SparkSession, args: argparse.Namespace) -> Output:
    """Convert base rows to fact rows with canonical locations."""
    mapping_df = read_table(spark, args.tables, "location_mapping")
    gazetteer_df = read_table(spark, args.tables, "gazetteer")
    return locations.canonicalize_base_rows(
        read_lines(spark, args.files),
        mapping_df,
        gazetteer_df,
        args.output,
        stop_on=args.stop_on,
    )


def _index(spark: SparkSession, args: argparse.Namespace) -> Datasource:
    """Build a datasource from fact rows."""
    lines_df = read_lines(spark, args.files)
    return indexing.index_fact_files(
        lines_df, args.output, args.dimensions, args.dates, args.stop_on
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> Datasource:
    """Incrementally refresh a datasource from Parquet fact files, rebuilding changed months."""
    datasource = Datasource(spark, args.datasource)
    refresh.refresh_datasource(args.files, datasource, args.dates, reread=args.reread)
    return datasource


def _compact(spark: SparkSession, args: argparse.Namespace) -> Datasource:
    """Compact a datasource to one stored row per key."""
    datasource = Datasource(spark, args.datasource)
    datasource.compact(args.dates)
    return datasource


def _alerts(spark: SparkSession, args: argparse.Namespace) -> Output:
    """Evaluate all alerts against a datasource and update the notifications table."""
    notifications_dir = f"{args.output}/notifications"
    if not Output(spark, notifications_dir).exists:
        alerts.import_notifications(
            read_table(spark, args.tables, "alert_notifications"), notifications_dir
        )
    facts_df = Datasource(spark, args.datasource).read()
    definitions_df = read_table(spark, args.tables, "alert_definitions")
    catalog_df = read_full_catalog(spark, args.tables) if args.indicators else None
    fired_df = alerts.check_alerts(
        facts_df, definitions_df, f"{args.output}/checks", catalog_df
    ).read("fired")
    alerts.reconcile_notifications(spark, fired_df, notifications_dir, args.run_date)
    return Output(spark, notifications_dir)


def _interval(text: str) -> Interval:
    start_date, end_date = map(date.fromisoformat, text.split("/"))
    return Interval.through(start_date, end_date)


def _build_parser() -> argparse.ArgumentParser:
    argument_specs = {
        "name": {
            "choices": sorted(all_queries()),
            "metavar": "name",
            "help": "see: list",
        },
        "files": {"help": "a path or a pattern"},
        "layouts": {
            "nargs": "+",
            "help": "a path or a pattern for each layout of the files",
        },
        "tables": {"help": "the folder of the deployment's Parquet tables"},
        "output": {"help": "the folder to publish in"},
        "--output": {"help": "the folder to publish in"},
        "datasource": {"help": "the folder of a datasource"},
        "--run-date": {"type": date.fromisoformat, "required": True},
        "--dates": {"type": _interval, "default": ALL_TIME, "metavar": "FIRST/LAST"},
        "--delimiter": {"help": "by default each file tells its own"},
        "--reread": {
            "action": "store_true",
            "help": "also read files that look unchanged",
        },
        "--dimensions": {"nargs": "+", "default": DIMENSIONS},
        "--stop-on": {"nargs": "+", "default": (), "metavar": "REASON"},
        "--only": {
            "nargs": "+",
            "metavar": "SOURCE",
            "help": "feed, cases, deaths or census",
        },
        "--downloads": {"nargs": "+", "default": (), "metavar": "SOURCE"},
        "--indicators": {
            "action": "store_true",
            "help": "alerts name catalogued indicators",
        },
    }
    commands = {
        _query: "name tables --output",
        _nightly: "files tables output --run-date --dates --stop-on",
        _integrate: "tables output --run-date --dates --only --downloads",
        _uploads: "files output --stop-on",
        _merge: "files output --delimiter --stop-on",
        _cases: "files output --run-date --delimiter --stop-on",
        _deaths: "layouts output --delimiter --stop-on",
        _canonicalize: "files tables output --stop-on",
        _index: "files output --dimensions --dates --stop-on",
        _refresh: "files datasource --dates --reread",
        _compact: "datasource --dates",
        _alerts: "datasource tables output --run-date --indicators",
    }
    parser = argparse.ArgumentParser(prog="tallyframe")
    subparsers = parser.add_subparsers(required=True, dest="command")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for handler, arg_names in commands.items():
        subparser = subparsers.add_parser(
            handler.__name__.lstrip("_"), help=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for name in arg_names.split():
            subparser.add_argument(name, **argument_specs[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:30}{query.__doc__}")
    elif published := args.run(
        SparkSession.getActiveSession() or build_session(), args
    ):
        print(f"Version {published.version.number} is current in {published.folder}")
