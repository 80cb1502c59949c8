"""Command-line interface. Run `python -m tallylake --help` for usage; the same arguments work with `spark-submit`."""

import argparse
import datetime as dt
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallylake.finance.validation import validate_workbooks
from tallylake.functions.dates import run_timestamp
from tallylake.payments.inputs import merchants, pending, posted
from tallylake.plans import (
    daily_load,
    full_refresh,
    maintenance,
    reporting_model,
    upload_load,
)
from tallylake.quality.files import validate_landing
from tallylake.session import build_session
from tallylake.sources.json_ranges import RANGE_BYTES
from tallylake.sources.lakehouse import Lakehouse
from tallylake.sources.landing import read_landing
from tallylake.sources.tables import read_table
from tallylake.streaming import folder_load

PACKAGES = (
    "ingest",
    "payments",
    "finance",
    "revenue",
    "quality",
    "operations",
    "models",
    "plans",
)

_DATA_HELP = "folder of input tables"
_LANDING_HELP = "landing folder, or a .parquet snapshot of one"


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    queries = {}
    for package in PACKAGES:
        module = importlib.import_module(f"tallylake.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallylake", description="Payments and subscription revenue analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the ready-made queries")

    query = subparsers.add_parser(
        "query", help="run a ready-made query over a folder of input tables"
    )
    query.add_argument("name", choices=sorted(discover_queries()), metavar="NAME")
    query.add_argument("--data", required=True, help=_DATA_HELP)
    query.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it, the first rows are shown",
    )

    refresh = subparsers.add_parser(
        "refresh",
        help="load new landed files and rebuild everything up to the report feed",
    )
    refresh.add_argument("--landing", required=True, help=_LANDING_HELP)
    daily = subparsers.add_parser(
        "daily", help="merge what is new and carry only its changes to the report feed"
    )
    source_group = daily.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--landing", help=_LANDING_HELP)
    source_group.add_argument(
        "--data", help=f"{_DATA_HELP}, for raw transactions that are already loaded"
    )
    daily.add_argument(
        "--cutoff",
        type=dt.datetime.fromisoformat,
        help="take only what arrived before this UTC time",
    )
    uploads = subparsers.add_parser(
        "uploads", help="store new uploads and carry their records to the report feed"
    )
    model = subparsers.add_parser(
        "model",
        help="refresh the feed, worksheet and calendar tables that reports read",
    )
    for subparser in (uploads, model):
        subparser.add_argument("--data", required=True, help=_DATA_HELP)
    watch = subparsers.add_parser(
        "watch",
        help="stream new and overwritten files to silver and on to the report feed",
    )
    watch.add_argument("--landing", required=True, help="landing folder")
    watch.add_argument(
        "--checkpoint", required=True, help="folder for the stream's progress"
    )
    watch.add_argument(
        "--every",
        help='how often to look, like "5 minutes"; without it, catch up and stop',
    )
    watch.add_argument(
        "--envelopes",
        action="store_true",
        help="the files are uploads, with their records inside",
    )
    workbooks = subparsers.add_parser(
        "workbooks", help="check the finance workbooks before they are loaded"
    )
    exports = subparsers.add_parser(
        "exports",
        help="check the structure and fields of exports before they are loaded",
    )
    for subparser in (workbooks, exports):
        subparser.add_argument("--landing", required=True, help=_LANDING_HELP)
    compact = subparsers.add_parser(
        "compact", help="fold small loads and merges into few large files"
    )
    for subparser in (
        refresh,
        daily,
        uploads,
        model,
        watch,
        workbooks,
        exports,
        compact,
    ):
        subparser.add_argument(
            "--root", required=True, help="folder for the stored tables"
        )
        subparser.add_argument(
            "--prefix", default="", help="put before every namespace in the catalog"
        )
    return parser


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = discover_queries()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def _run_watch(lake: Lakehouse, args: argparse.Namespace) -> None:
    load_args = (lake, args.landing, args.checkpoint)
    load_kwargs = {"envelopes": args.envelopes, "reports": True}
    if args.every:
        folder_load.watch_landing(
            *load_args, args.every, **load_kwargs
        ).awaitTermination()
    else:
        folder_load.load_available_files(*load_args, **load_kwargs)


def _read_workbook_files(spark: SparkSession, landing_path: str) -> DataFrame:
    files_df = read_landing(spark, landing_path, "*.xlsx")
    return files_df.filter(
        files_df.workbook.isNotNull() | files_df.path.endswith(".xlsx")
    )


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    lake = Lakehouse(spark, args.root, args.prefix)
    if args.command == "refresh":
        full_refresh.refresh_all(lake, args.landing)
    elif args.command == "uploads":
        upload_load.uploads_to_report(
            lake, read_table(spark, args.data, "upload_requests")
        )
    elif args.command == "watch":
        _run_watch(lake, args)
    elif args.command == "workbooks":
        validate_workbooks(lake, _read_workbook_files(spark, args.landing)).groupBy(
            "verdict"
        ).count().show()
    elif args.command == "exports":
        validate_landing(lake, args.landing).groupBy("verdict").count().show()
    elif args.command == "compact":
        for table, compacted_count in maintenance.compact_all(lake).items():
            print(f"{table:40}{compacted_count} folded")
    elif args.command == "model":
        finance_dfs = [
            read_table(spark, args.data, name)
            for name in ("sheet_cells", "dim_customer")
        ]
        reporting_model.refresh_model(
            lake, posted(spark, args.data), merchants(spark, args.data), *finance_dfs
        ).show()
    elif args.data:
        daily_load.run_daily_load(
            lake, pending(spark, args.data), merchants(spark, args.data), args.cutoff
        )
    else:
        files_df = read_landing(spark, args.landing, whole_up_to=RANGE_BYTES)
        if args.cutoff:
            files_df = files_df.filter(
                files_df.modified_at < run_timestamp(args.cutoff)
            )
        daily_load.load_new_files(lake, files_df)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in discover_queries().items():
            print(f"{name:34}{inspect.getdoc(function).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tallylake").setLevel(logging.INFO)
    is_query = args.command == "query"
    spark = SparkSession.getActiveSession() or build_session(metastore=not is_query)
    if is_query:
        _run_query(spark, args)
    else:
        _run_job(spark, args)


if __name__ == "__main__":
    main()
