"""Command-line interface: ``python -m tickwarden {list,run,ingest,audit,refresh,compact,serve}``."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickwarden.catalog import jobs, writes_output
from tickwarden.plans.access.lookups import read_requests
from tickwarden.plans.maintenance.compaction import compact_store, list_row_groups
from tickwarden.plans.vendor.gap_audit import audit_folder
from tickwarden.plans.vendor.ingest import ingest_folder
from tickwarden.plans.vendor.refresh import make_refreshable, refresh_folder
from tickwarden.plans.warehouse.build import summarize
from tickwarden.plans.warehouse.serve import CLOSE_COLUMN_BY_API, serve_requests
from tickwarden.session import build_session
from tickwarden.sources.tables import read_feeds, read_markets
from tickwarden.storage.formats import create_parquet_writer
from tickwarden.storage.warehouse import Warehouse

log = logging.getLogger("tickwarden")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status: 0 on success, 1 if the job failed."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in sorted(jobs().items()):
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return 0
    if args.command == "run" and args.out and not writes_output(jobs()[args.job]):
        parser.error(f"{args.job} stores nothing; use --save to keep its result")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        result = _execute(build_session(args.master), args)
        if args.save:
            create_parquet_writer(result).save(args.save)
        else:
            result.show(args.rows, truncate=False)
    except Exception as error:
        log.error("%s failed: %s", args.command, error, exc_info=args.traceback)
        return 1
    return 0


def _execute(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.command == "ingest":
        return summarize(ingest_folder(spark, args.source, args.warehouse))
    if args.command == "audit":
        history = read_feeds(spark, args.data)
        return audit_folder(spark, args.source, args.calendar, history, args.out)
    if args.command == "refresh":
        warehouse = Warehouse(spark, args.warehouse)
        if args.built_from and warehouse.state() == "complete":
            make_refreshable(warehouse, read_markets(spark, args.built_from))
        return summarize(refresh_folder(spark, args.source, args.warehouse))
    if args.command == "compact":
        compact_store(spark, args.store)
        return list_row_groups(spark, args.store)
    if args.command == "serve":
        requests = read_requests(spark, args.data, *CLOSE_COLUMN_BY_API)
        return serve_requests(requests, args.warehouse, args.answers)
    job = jobs()[args.job]
    return job(spark, args.data, args.out) if args.out else job(spark, args.data)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    common.add_argument("--save", help="write the result as Parquet to this new folder")
    common.add_argument(
        "--rows", type=int, default=20, help="rows to show if it is not saved"
    )
    common.add_argument(
        "--traceback", action="store_true", help="show where a failure arose"
    )

    parser = argparse.ArgumentParser(prog="tickwarden")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe all jobs")

    run = subparsers.add_parser(
        "run", parents=[common], help="run a job on the raw tables"
    )
    run.add_argument("job", choices=sorted(jobs()), metavar="JOB")
    run.add_argument("--data", required=True, help="folder of the raw Parquet tables")
    run.add_argument("--out", help="folder for what the job stores")

    ingest = subparsers.add_parser(
        "ingest", parents=[common], help="build a warehouse from CSV"
    )
    ingest.add_argument(
        "--source", required=True, help="folder of the vendor's CSV files"
    )
    ingest.add_argument("--warehouse", required=True, help="folder of the warehouse")

    audit = subparsers.add_parser(
        "audit", parents=[common], help="list the gaps in vendor files"
    )
    audit.add_argument(
        "--source", required=True, help="folder of the vendor's CSV files"
    )
    audit.add_argument(
        "--calendar", required=True, help="the trading calendar as a CSV file"
    )
    audit.add_argument(
        "--data", required=True, help="folder of the raw tables loaded so far"
    )
    audit.add_argument(
        "--out", required=True, help="folder for the gaps and the rejected lines"
    )

    refresh = subparsers.add_parser(
        "refresh", parents=[common], help="apply CSV to a warehouse"
    )
    refresh.add_argument(
        "--source", required=True, help="folder of the vendor's CSV files"
    )
    refresh.add_argument("--warehouse", required=True, help="folder of the warehouse")
    refresh.add_argument(
        "--built-from", help="the raw tables of its build; needed the first time"
    )

    compact = subparsers.add_parser(
        "compact", parents=[common], help="merge small option files"
    )
    compact.add_argument(
        "--store", required=True, help="folder of quotes by day and expiry"
    )

    serve = subparsers.add_parser(
        "serve", parents=[common], help="answer requests from a warehouse"
    )
    serve.add_argument(
        "--warehouse", required=True, help="folder of a finished warehouse"
    )
    serve.add_argument(
        "--data", required=True, help="folder that holds access_requests.parquet"
    )
    serve.add_argument(
        "--answers", required=True, help="folder for the tables of answers"
    )
    return parser
