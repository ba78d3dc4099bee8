"""Command-line interface."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyhouse.assistant import discovery
from tallyhouse.assistant.adhoc import ReadOnlySqlExecutor
from tallyhouse.bronze.ingest import load_landed_files
from tallyhouse.bronze.promote import promote_landed_files
from tallyhouse.jobs import all_jobs
from tallyhouse.plans.warehouse import DEFAULT_AS_OF, Warehouse
from tallyhouse.session import build_session
from tallyhouse.sources.extracts import RAW_FX_RATES
from tallyhouse.sources.lake import READ_OPTIONS
from tallyhouse.streaming.balances import CostCenterStream, StockBalanceStream
from tallyhouse.streaming.freight import FreightOfferStream
from tallyhouse.streaming.orders import OrderLineStream
from tallyhouse.streaming.sessions import SessionContextStream

_STREAMS = {
    stream.name: stream
    for stream in (
        OrderLineStream,
        StockBalanceStream,
        CostCenterStream,
        FreightOfferStream,
        SessionContextStream,
    )
}
# CLI arguments forwarded to a job when the subcommand defines them.
_JOB_OPTIONS = (
    "location",
    "as_of",
    "schema_prefix",
    "source_format",
    "resume",
    "sections",
)


def _options(arguments: argparse.Namespace) -> dict[str, Any]:
    return {
        name: value for name, value in vars(arguments).items() if name in _JOB_OPTIONS
    }


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> int:
    result = all_jobs()[arguments.job](spark, arguments.source, **_options(arguments))
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows, truncate=40)
    return 0


def _run_sql(spark: SparkSession, arguments: argparse.Namespace) -> int:
    result = ReadOnlySqlExecutor(spark, arguments.source, **_options(arguments)).run(
        arguments.statement, arguments.rows
    )
    if result.rows is None:
        print(f"{result.status}: {result.message}", file=sys.stderr)
        return 1
    for row in result.rows:
        print(row.asDict())
    print(f"{len(result.rows)} of {result.row_count} rows")
    return 0


def _describe(spark: SparkSession, arguments: argparse.Namespace) -> int:
    try:
        table = discovery.resolve_table(
            Warehouse(spark, arguments.source, **_options(arguments)), arguments.table
        )
    except discovery.UnknownTableError as error:
        print(error, file=sys.stderr)
        return 1
    if arguments.command == "profile":
        discovery.profile_table(spark, *table, arguments.top).show(
            arguments.top, truncate=False
        )
    else:
        sample = discovery.sample_rows(spark, *table)
        discovery.describe_table(spark, *table).show(
            len(sample.columns), truncate=False
        )
        sample.show(vertical=True)
    return 0


def _run_stream(spark: SparkSession, arguments: argparse.Namespace) -> int:
    warehouse = Warehouse(spark, arguments.source, **_options(arguments))
    _STREAMS[arguments.stream](warehouse).start(
        warehouse.source, arguments.every
    ).awaitTermination()
    return 0


def _load_files(spark: SparkSession, arguments: argparse.Namespace) -> int:
    warehouse = Warehouse(spark, arguments.source, **_options(arguments))
    if arguments.silver:
        report = promote_landed_files(
            warehouse, arguments.source, warehouse.read(RAW_FX_RATES)
        )
    else:
        report = load_landed_files(warehouse, arguments.source).orderBy(
            F.desc("bad_lines"), "file_path"
        )
    report.show(arguments.rows, truncate=False)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    warehouse_parser = argparse.ArgumentParser(add_help=False)
    warehouse_parser.add_argument(
        "--source", required=True, help="the folder of raw extracts"
    )
    warehouse_parser.add_argument(
        "--source-format", choices=READ_OPTIONS, default="parquet"
    )
    warehouse_parser.add_argument(
        "--location",
        help="where tables are stored; commands that only read can do without",
    )
    warehouse_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=DEFAULT_AS_OF,
        help="default %(default)s",
    )
    warehouse_parser.add_argument(
        "--schema-prefix", default="", help="put before the catalog's schema names"
    )
    warehouse_parser.add_argument(
        "--master", help="the Spark master, when not run by spark-submit"
    )
    display_parser = argparse.ArgumentParser(add_help=False, parents=[warehouse_parser])
    display_parser.add_argument(
        "--rows", type=int, default=30, help="how many rows to print"
    )
    job_parser = argparse.ArgumentParser(add_help=False, parents=[display_parser])
    job_parser.add_argument(
        "--output", help="write the whole result to this new folder instead of printing"
    )
    job_parser.set_defaults(action=_run_job)

    parser = argparse.ArgumentParser(
        prog="tallyhouse", description="A procurement warehouse on Apache Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="list all jobs and what they do")

    run = commands.add_parser("run", parents=[job_parser], help="run one job")
    run.add_argument("job", choices=all_jobs(), metavar="JOB")

    rebuild = commands.add_parser(
        "rebuild", parents=[job_parser], help="rebuild all silver tables and gold marts"
    )
    rebuild.add_argument(
        "--resume",
        action="store_true",
        help="keep the tables that the last build finished",
    )
    rebuild.set_defaults(job="warehouse_full_rebuild")

    dashboards = commands.add_parser(
        "dashboards", parents=[job_parser], help="refresh the dashboards' datasets"
    )
    dashboards.add_argument("--sections", help="a comma-separated list; all by default")
    dashboards.set_defaults(job="dashboard_refresh")

    sql = commands.add_parser(
        "sql", parents=[display_parser], help="run one read-only statement"
    )
    sql.add_argument("statement")
    sql.set_defaults(action=_run_sql)

    describe = commands.add_parser(
        "describe",
        parents=[warehouse_parser],
        help="show a table's columns and sample rows",
    )
    describe.add_argument("table")
    describe.set_defaults(action=_describe)

    profile = commands.add_parser(
        "profile", parents=[warehouse_parser], help="show a table's best filled columns"
    )
    profile.add_argument("table")
    profile.add_argument(
        "--top",
        type=int,
        default=discovery.DEFAULT_PROFILE_COLUMN_LIMIT,
        help="default %(default)s",
    )
    profile.set_defaults(action=_describe)

    load = commands.add_parser(
        "load",
        parents=[display_parser],
        help="add the source's new JSON and CSV files to bronze",
    )
    load.add_argument(
        "--silver",
        action="store_true",
        help="go on to rebuild the silver tables that they feed",
    )
    load.set_defaults(action=_load_files)

    stream = commands.add_parser(
        "stream",
        parents=[warehouse_parser],
        help="follow files as they arrive in the source",
    )
    stream.add_argument("stream", choices=_STREAMS)
    stream.add_argument(
        "--every", help="keep running and look for files this often, such as '1 minute'"
    )
    stream.set_defaults(action=_run_stream)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "jobs":
        for name, job in sorted(all_jobs().items()):
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    if not arguments.location and arguments.command not in ("run", "sql", "describe"):
        parser.error(f"{arguments.command} needs a --location to keep its tables in")
    return arguments.action(build_session(arguments.master), arguments)
