"""The command line: `python -m shelfline <command>`, or the same file through `spark-submit`."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import logging
import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfline.analytics import queries as reports
from shelfline.config import (
    CATEGORY_RULES,
    CURATED_AREA,
    FEED_FOLDERS,
    TABLE_KINDS,
    CategoryRule,
    FeedGroup,
)
from shelfline.models import queries as models
from shelfline.operators import previews
from shelfline.operators import queries as steps
from shelfline.plans import cleaning, loading
from shelfline.plans.ledger import clean_and_audit_lake
from shelfline.plans.rejections import reload_rejected
from shelfline.plans.resync import resync_lake
from shelfline.quality import queries as audits
from shelfline.schemas import COLUMNS, WarehouseTable, scratch_tables
from shelfline.session import build_session
from shelfline.sinks.batches import BatchStore
from shelfline.sinks.catalog import CatalogWarehouse
from shelfline.sinks.drafts import PENDING_FILES_DIR
from shelfline.sinks.jdbc import JdbcWarehouse
from shelfline.sinks.layouts import DatedTables, Layout, SnapshotFolders
from shelfline.sinks.warehouse import Warehouse, create_tables, warehouse_tables
from shelfline.sources import raw, tables
from shelfline.streaming.ingest import start_file_ingestion

# Credentials come from the environment, so that they stay out of process lists and shell history.
CREDENTIAL_VARIABLES = {
    "user": "SHELFLINE_JDBC_USER",
    "password": "SHELFLINE_JDBC_PASSWORD",
}
OUTPUT_AREAS = (CURATED_AREA, PENDING_FILES_DIR, loading.JOURNAL_AREA)


def available_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The audits, reports, models and step previews that run on a data folder, by name."""
    return {
        name: query
        for module in (audits, reports, models, steps, previews)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _pair(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _date(text: str) -> str:
    try:
        return raw.format_run_date(text)
    except ValueError:
        raise argparse.ArgumentTypeError(
            f"expected yyyyMMdd or yyyy-MM-dd, got {text!r}"
        ) from None


def _resolve_feed_groups(
    spark: SparkSession, args: argparse.Namespace
) -> list[FeedGroup]:
    groups = [
        FeedGroup.standard(feed, name)
        for feed, names in args.groups
        for name in names.split(",")
    ]
    if not groups and not args.settings:
        raise SystemExit("name the directories to visit with --groups or --settings")
    return groups or tables.feed_groups(spark, args.settings)


def _resolve_category_rules(
    spark: SparkSession, args: argparse.Namespace
) -> Sequence[CategoryRule]:
    return (
        tables.category_rules(spark, args.settings) if args.settings else CATEGORY_RULES
    )


def _build_layout(spark: SparkSession, args: argparse.Namespace) -> Layout:
    if args.layout == "folders":
        return SnapshotFolders(spark, args.root)
    return DatedTables.in_lake(spark, args.root)


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    if not args.jdbc_url:
        return CatalogWarehouse(spark, args.schema, args.location, track_loads=True)
    variables = CREDENTIAL_VARIABLES.items()
    credentials = {
        key: os.environ[name] for key, name in variables if name in os.environ
    }
    return JdbcWarehouse(
        spark, args.jdbc_url, args.schema, {**credentials, **dict(args.jdbc_option)}
    )


def _format_rejections(rejections: loading.Rejections) -> str:
    return "\n".join(
        f"{table.name}: {count} rows rejected" for table, count in rejections.items()
    )


def clean(spark: SparkSession, args: argparse.Namespace) -> object:
    """Clean one JSON snapshot, or all below a folder, into per-snapshot Parquet folders."""
    return cleaning.clean_snapshot_files(
        spark, args.input, args.output, _resolve_category_rules(spark, args)
    )


def clean_day(spark: SparkSession, args: argparse.Namespace) -> object:
    """Clean one feed's snapshots of one date."""
    job = (
        spark,
        args.root,
        args.feed,
        args.date,
        _resolve_feed_groups(spark, args),
        _resolve_category_rules(spark, args),
    )
    if not args.replace:
        return cleaning.run_daily_cleaning(*job, _build_layout(spark, args))
    if args.layout == "folders":
        raise SystemExit("--replace needs the dated layout")
    return cleaning.reclean_day(*job)


def backfill(spark: SparkSession, args: argparse.Namespace) -> object:
    """Clean every snapshot that is not done yet. It can be stopped and started again."""
    return cleaning.backfill_cleaning(
        spark,
        args.root,
        _resolve_feed_groups(spark, args),
        _resolve_category_rules(spark, args),
    )


def watch(spark: SparkSession, args: argparse.Namespace) -> object:
    """Clean snapshots as they land."""
    job = (
        spark,
        args.root,
        _resolve_feed_groups(spark, args),
        DatedTables.in_lake(spark, args.root),
    )
    start_file_ingestion(
        *job, _resolve_category_rules(spark, args), args.interval, args.max_files
    ).awaitTermination()
    return "all landed files are cleaned"


def account(spark: SparkSession, args: argparse.Namespace) -> object:
    """Clean the dated snapshots that are not done yet, and store a ledger of every file."""
    job = (
        spark,
        args.root,
        _resolve_feed_groups(spark, args),
        _resolve_category_rules(spark, args),
    )
    ledger = clean_and_audit_lake(*job, skipped=[*OUTPUT_AREAS, *args.skip])
    outcomes = sorted(ledger.groupBy("outcome").count().collect())
    return "\n".join(f"{outcome}: {count} files" for outcome, count in outcomes)


def publish(spark: SparkSession, args: argparse.Namespace) -> object:
    """Finish showing the per-snapshot folders of a run that stopped, instead of repeating it."""
    return f"{SnapshotFolders(spark, args.output).drafts.resume()} rows published"


def create(spark: SparkSession, args: argparse.Namespace) -> object:
    """Create the warehouse tables of each feed, or the three tables of a scratch schema."""
    warehouse = _build_warehouse(spark, args)
    if args.scratch:
        created = create_tables(warehouse, scratch_tables(), args.reset)
    else:
        created = warehouse_tables(warehouse, args.feeds, args.reset)
    return "\n".join(table.name for table in created)


def load(spark: SparkSession, args: argparse.Namespace) -> object:
    """Append one Parquet folder to one warehouse table."""
    kind = args.kind or args.folder.rstrip("/").rpartition("_")[2]
    if kind not in TABLE_KINDS:
        raise SystemExit("the folder's name does not end in its kind, so give --kind")
    table = WarehouseTable(args.table, kind, COLUMNS[kind])
    table = next(
        (t for t in scratch_tables() if args.scratch and t.name == args.table), table
    )
    table = table.renamed(dict(args.rename))
    journal = BatchStore(spark, args.journal)
    return _format_rejections(
        {
            table: loading.load_folder(
                spark, args.folder, table, _build_warehouse(spark, args), journal
            )
        }
    )


def load_day(spark: SparkSession, args: argparse.Namespace) -> object:
    """Load what one feed has stored for one date into its three tables."""
    job = (
        spark,
        args.root,
        args.feed,
        args.date,
        _resolve_feed_groups(spark, args),
        _build_warehouse(spark, args),
    )
    options = (_build_layout(spark, args), args.load_id, dict(args.rename))
    return _format_rejections(loading.run_daily_load(*job, *options))


def reload(spark: SparkSession, args: argparse.Namespace) -> object:
    """Widen the columns that kept rows out of the feeds' tables, and load those rows."""
    warehouse = _build_warehouse(spark, args)
    journal = BatchStore(spark, args.journal)
    for table in warehouse_tables(warehouse, args.feeds):
        reload_rejected(table, warehouse, journal)
    return "all rejected rows are loaded"


def resync(spark: SparkSession, args: argparse.Namespace) -> object:
    """Remove surplus rows from the warehouse tables and add missing ones, to match the lake."""
    job = (
        spark,
        args.root,
        _build_warehouse(spark, args),
        args.feeds,
        _build_layout(spark, args),
    )
    changes = sorted(
        resync_lake(*job).groupBy("table_name").sum("removed", "added").collect()
    )
    return "\n".join(
        "{}: {} rows removed, {} added".format(*change) for change in changes
    )


def run_day(spark: SparkSession, args: argparse.Namespace) -> object:
    """Clean and load one date of all feeds."""
    job = (
        spark,
        args.root,
        args.date,
        _resolve_feed_groups(spark, args),
        _build_warehouse(spark, args),
    )
    cleaned, rejections = loading.run_day(
        *job, _resolve_category_rules(spark, args), args.load_id
    )
    return f"{cleaned}\n{_format_rejections(rejections)}"


def report(spark: SparkSession, args: argparse.Namespace) -> object:
    """Run an audit, report or model on a data folder, and write it or show its first rows."""
    result = available_reports()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
        return f"written to {args.output}"
    result.show(truncate=40)
    return None


def _build_parent_parsers() -> dict[str, argparse.ArgumentParser]:
    names = ("rules", "lake", "day", "feed", "warehouse", "once", "names", "layout")
    shared = {name: argparse.ArgumentParser(add_help=False) for name in names}
    add = {name: options.add_argument for name, options in shared.items()}
    add["rules"](
        "--settings", help="folder with the tables feed_groups and category_rules"
    )
    add["lake"]("root", help="folder or URI that holds raw_data")
    add["lake"](
        "--groups", type=_pair, action="append", default=[], metavar="FEED=NAME,NAME"
    )
    add["day"]("--date", type=_date, default=dt.date.today(), help="default: today")
    add["feed"]("--feed", required=True)
    add["layout"]("--layout", choices=("dated", "folders"), default="dated")
    add["warehouse"]("--schema", default="preprocessed_data")
    add["warehouse"]("--jdbc-url", help="default: tables in Spark's own catalog")
    add["warehouse"](
        "--jdbc-option", type=_pair, action="append", default=[], metavar="KEY=VALUE"
    )
    add["warehouse"]("--location", help="where new catalog tables keep their files")
    add["once"]("--load-id", help="runs with one id load a feed and date only once")
    add["names"](
        "--rename", type=_pair, action="append", default=[], metavar="COLUMN=NAME_THERE"
    )
    return shared


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfline", description="Jobs on crawled shop snapshots."
    )
    parser.add_argument(
        "--master", help="default: what spark-submit or Spark's defaults say"
    )
    parser.add_argument(
        "--conf", type=_pair, action="append", default=[], metavar="KEY=VALUE"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    shared = _build_parent_parsers()

    def command(run: Callable, *options: str) -> Callable:
        name = run.__name__.replace("_", "-")
        parents = [shared[option] for option in options]
        subparser = commands.add_parser(
            name, parents=parents, help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        return subparser.add_argument

    add = command(clean, "rules")
    add("input")
    add("output")
    add = command(clean_day, "lake", "rules", "day", "feed", "layout")
    add(
        "--replace",
        action="store_true",
        help="replace the date's output instead of appending",
    )
    command(backfill, "lake", "rules")
    add = command(watch, "lake", "rules")
    add(
        "--interval",
        help="such as '1 minute'; without it the job ends when it has caught up",
    )
    add("--max-files", type=int, help="about so many per batch")
    add = command(account, "lake", "rules")
    add(
        "--skip",
        nargs="+",
        default=[],
        metavar="FOLDER",
        help="of the lake, to leave out",
    )
    add = command(publish)
    add("output", help="the folder that the stopped run wrote to")
    add = command(create, "warehouse")
    add("--feeds", nargs="+", default=list(FEED_FOLDERS))
    add("--scratch", action="store_true")
    add("--reset", action="store_true", help="drop existing tables first")
    add = command(load, "warehouse", "names")
    add("folder")
    add("table")
    add("--journal", required=True, help="folder that keeps the rejected rows")
    add("--kind", choices=TABLE_KINDS)
    add(
        "--scratch",
        action="store_true",
        help="the table is one of the scratch schema's",
    )
    command(
        load_day, "lake", "rules", "day", "feed", "layout", "warehouse", "once", "names"
    )
    add = command(reload, "warehouse")
    add(
        "journal",
        help="folder that keeps the rejected rows, such as <root>/load_journal",
    )
    add("--feeds", nargs="+", default=list(FEED_FOLDERS))
    add = command(resync, "layout", "warehouse")
    add("root", help="folder or URI that holds the cleaned tables")
    add("--feeds", nargs="+", help="default: all that have cleaned rows")
    command(run_day, "lake", "rules", "day", "warehouse", "once")
    add = command(report)
    add(
        "name",
        choices=sorted(available_reports()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    add("data_dir")
    add("--output", help="a folder that does not exist yet")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(arguments)
    logging.basicConfig(level=logging.WARNING, format="%(levelname)s %(message)s")
    outcome = args.run(
        build_session(master=args.master, settings=dict(args.conf)), args
    )
    if outcome is not None:
        print(outcome)
