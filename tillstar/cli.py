"""Command-line interface to load the star schema, run jobs, start streams and inspect tables."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from dataclasses import fields
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

from tillstar.jobs import all_jobs
from tillstar.operators.cleaning import Corrections
from tillstar.operators.frames import column_named
from tillstar.plans.export import export_star
from tillstar.plans.loads import StrictLoadError
from tillstar.plans.refresh import LOAD_COMMANDS, OPTION_FLAGS, refresh
from tillstar.plans.star import StoredStar
from tillstar.quality.profiling import (
    compute_column_profiles,
    compute_numeric_profiles,
    preview,
    read_raw_extracts,
)
from tillstar.reports.self_service import ad_hoc_star_sql
from tillstar.schema import ORDERS, SALE_TIMES
from tillstar.session import build_session
from tillstar.sources import catalogue
from tillstar.sources.card_pdfs import CARD_PDFS
from tillstar.sources.checks import SourceCheckError
from tillstar.storage.database import Database
from tillstar.storage.warehouse import Warehouse
from tillstar.streaming.arrivals import read_file_stream, read_table_stream
from tillstar.streaming.cards import start_card_merge
from tillstar.streaming.orders import (
    start_order_load,
    start_orphan_watch,
    start_store_type_totals,
)
from tillstar.streaming.pace import start_daily_sale_pace
from tillstar.streaming.revenue import start_monthly_revenue
from tillstar.streaming.sink import StreamSettings

log = logging.getLogger(__name__)

# Maps each stream to its start function and its input folders under the landing folder.
STREAMS = {
    "orders": (start_order_load, [ORDERS.extract]),
    "store_type_totals": (start_store_type_totals, [ORDERS.extract]),
    "orphan_watch": (start_orphan_watch, [ORDERS.extract]),
    "monthly_revenue": (start_monthly_revenue, [ORDERS.extract, SALE_TIMES.extract]),
    "daily_sale_pace": (start_daily_sale_pace, [SALE_TIMES.extract]),
    "cards": (start_card_merge, [CARD_PDFS.name]),
}

MAX_DISPLAY_ROWS = 50


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    if args.settings:
        sources = catalogue.get_live_sources(
            spark, catalogue.read_settings(args.settings)
        )
    elif args.extracts:
        sources = catalogue.get_initial_sources(spark, args.extracts, args.all_columns)
    elif args.deliveries:
        sources = catalogue.get_latest_sources(spark, args.deliveries)
    else:
        sources = catalogue.get_snapshot_sources(warehouse)
    corrections = Corrections(**dict.fromkeys(args.correct, True))
    options = {
        "corrections": corrections,
        "load_id": args.load_id,
        "strict": args.strict,
    }
    audit_df = refresh(args.words, sources, warehouse, **options)
    if audit_df is not None:
        _write_or_show(audit_df.orderBy("table_name"), None)


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    options = dict(args.set)
    if args.warehouse:
        options["warehouse"] = Warehouse(spark, args.warehouse)
    _write_or_show(all_jobs()[args.job](spark, args.folder, **options), args.output)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.folder)
    for name, stored_table in warehouse.tables().items():
        warehouse.scan(stored_table).createOrReplaceTempView(name)
    _write_or_show(
        ad_hoc_star_sql(spark, args.folder, statement=args.statement), args.output
    )


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    def read_input_stream(name: str) -> DataFrame:
        folder = f"{args.landing}/{name}"
        if name == CARD_PDFS.name:
            return read_file_stream(spark, folder, CARD_PDFS)
        return read_table_stream(spark, folder, name)

    start_query, input_names = STREAMS[args.stream]
    warehouse = Warehouse(spark, args.warehouse)
    start_query(
        *map(read_input_stream, input_names), warehouse, StreamSettings(args.every)
    ).awaitTermination()


def _run_export(spark: SparkSession, args: argparse.Namespace) -> None:
    database = Database(
        spark, **catalogue.read_settings(args.settings)["target_database"]
    )
    star = StoredStar(Warehouse(spark, args.warehouse))
    export_star(star, database, all_columns=args.all_columns)


def _run_preview(spark: SparkSession, args: argparse.Namespace) -> None:
    for name, df in preview(read_raw_extracts(spark, args.folder)).items():
        print(name)
        df.show()


def _run_explore(spark: SparkSession, args: argparse.Namespace) -> None:
    database = Database(
        spark, **catalogue.read_settings(args.settings)["source_database"]
    )
    if args.table is None:
        print(*database.table_names(), sep="\n")
        return
    tables = {args.table: database.read(args.table, args.split_by)}
    preview(tables)[args.table].show()
    _write_or_show(compute_column_profiles(tables), None)
    df = tables[args.table]
    if numeric_columns := [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]:
        _write_or_show(
            compute_numeric_profiles(df.select(*map(column_named, numeric_columns))),
            None,
        )


def _run_tidy(spark: SparkSession, args: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, args.warehouse)
    for name in args.compact:
        warehouse.compact(name)
    print(*warehouse.unused_folders(max(args.keep, 1)), sep="\n")


def _validate_identifier(text: str) -> str:
    if text not in (*LOAD_COMMANDS, *OPTION_FLAGS):
        raise argparse.ArgumentTypeError(f"unknown word {text}")
    return text


def _parse_option(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _find_unknown_options(args: argparse.Namespace) -> set[str]:
    provided_options = {*dict(args.set), *(["warehouse"] if args.warehouse else [])}
    return provided_options - set(all_jobs()[args.job].__kwdefaults__ or {})


def _format_job_list() -> str:
    summaries = {
        name: inspect.getdoc(job).splitlines()[0] for name, job in all_jobs().items()
    }
    return "jobs:\n" + "\n".join(
        f"  {name}\n      {text}" for name, text in summaries.items()
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``action`` to its handler function."""
    parser = argparse.ArgumentParser(prog="tillstar", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, description: str, **kwargs
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description, **kwargs
        )
        subparser.set_defaults(action=handler)
        return subparser

    load = add_command(
        "load", _run_load, "Load all tables of the star, or the named ones."
    )
    load.add_argument(
        "words",
        nargs="*",
        type=_validate_identifier,
        help=", ".join((*LOAD_COMMANDS, *OPTION_FLAGS)),
    )
    load.add_argument("--warehouse", required=True)
    source_group = load.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--settings", help="TOML file that describes the source systems"
    )
    source_group.add_argument("--extracts", help="folder with the six raw tables")
    source_group.add_argument(
        "--deliveries", help="folder with raw tables and later deliveries"
    )
    source_group.add_argument(
        "--snapshots", action="store_true", help="clean the kept raw tables again"
    )
    correction_names = [field.name for field in fields(Corrections)]
    load.add_argument(
        "--correct", action="append", default=[], choices=correction_names
    )
    load.add_argument(
        "--load-id", help="name under which a stopped load can be resumed"
    )
    load.add_argument(
        "--strict", action="store_true", help="fail rather than set anything aside"
    )
    load.add_argument(
        "--all-columns", action="store_true", help="keep what else --extracts hold"
    )

    formatter = argparse.RawDescriptionHelpFormatter
    run = add_command(
        "run", _run, "Run a job.", epilog=_format_job_list(), formatter_class=formatter
    )
    run.add_argument(
        "job", choices=all_jobs(), metavar="job", help="one of the jobs below"
    )
    run.add_argument("--warehouse", help="where a job that stores tables keeps them")
    run.add_argument(
        "--set", action="append", default=[], type=_parse_option, help="such as top=3"
    )
    sql = add_command("sql", _run_sql, "Run a SQL statement on the star.")
    sql.add_argument("statement")
    for subparser in (run, sql):
        subparser.add_argument(
            "folder", help="a warehouse, or a folder of raw extracts"
        )
        subparser.add_argument(
            "--output", help="new folder for the whole result, as Parquet"
        )

    stream = add_command(
        "stream", _run_stream, "Work off the rows or files that land in a folder."
    )
    stream.add_argument("stream", choices=STREAMS)
    stream.add_argument("--landing", required=True)
    stream.add_argument("--warehouse", required=True)
    stream.add_argument("--every", help="keep running, with this time between batches")

    export = add_command(
        "export", _run_export, "Copy the published star to a relational database."
    )
    export.add_argument("--warehouse", required=True)
    export.add_argument(
        "--settings", required=True, help="TOML file with [target_database]"
    )
    export.add_argument(
        "--all-columns", action="store_true", help="copy undeclared columns too"
    )

    add_command(
        "preview", _run_preview, "Show five rows of each raw extract."
    ).add_argument("folder")

    explore = add_command(
        "explore", _run_explore, "List the source database's tables, or profile one."
    )
    explore.add_argument("table", nargs="?")
    explore.add_argument(
        "--settings", required=True, help="TOML file with [source_database]"
    )
    explore.add_argument(
        "--split-by", help="integer column by which to read in parallel"
    )

    tidy = add_command(
        "tidy", _run_tidy, "List the folders that a warehouse no longer needs."
    )
    tidy.add_argument("--warehouse", required=True)
    tidy.add_argument(
        "--keep", type=int, default=2, help="releases that must stay readable"
    )
    tidy.add_argument(
        "--compact", action="append", default=[], help="table to rewrite first"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Parse the arguments, run the selected command and return the exit code."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.action is _run and (unknown_options := _find_unknown_options(args)):
        parser.error(f"{args.job} has no option {', '.join(sorted(unknown_options))}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillstar").setLevel(logging.INFO)
    try:
        args.action(spark or build_session(), args)
    except (SourceCheckError, StrictLoadError) as error:
        log.error("%s", error)
        return 1
    return 0
