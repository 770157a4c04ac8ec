"""Command-line interface to refresh a store, publish its reports or run a single job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from civicdesk.catalog import Job, all_jobs
from civicdesk.defaults import PAGE_SIZE, PAUSE_SECONDS
from civicdesk.plans.loads.refresh import (
    Source,
    csv_source,
    refresh,
    remote_source,
    table_source,
)
from civicdesk.plans.reports.suite import MATRIX_TABLE, REPORTS, publish_reports
from civicdesk.session import build_session
from civicdesk.sources.remote import HttpFetcher, PagedSource
from civicdesk.storage.store import Store
from civicdesk.storage.versions import Snapshot


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("civicdesk").setLevel(logging.INFO)
    args.command(build_session(args.master), args)


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    store = Store.open(spark, args.store)
    store = refresh(
        store.emptied() if args.afresh else store,
        _build_source(spark, args),
        args.run_date,
    )
    reports = publish_reports(store)
    for name in (*REPORTS, MATRIX_TABLE):
        print(name)
        report_df = reports.read(name)
        _show(
            report_df.orderBy(*report_df.columns[: 1 if name == MATRIX_TABLE else 2]),
            args,
        )


def _build_source(spark: SparkSession, args: argparse.Namespace) -> Source:
    if args.url:
        return remote_source(
            spark, PagedSource(HttpFetcher(args.url), args.page_size, args.pause)
        )
    if args.csv:
        return csv_source(spark, args.csv)
    return table_source(spark.read.parquet(args.parquet))


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(args.job)
    }
    result_df = args.job(spark, args.data, **options)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        _show(result_df, args)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    _show(Store.open(spark, args.store).sql(args.query), args)


def _run_compact(spark: SparkSession, args: argparse.Namespace) -> None:
    Store.open(spark, args.store).compacted()


def _list_tables(spark: SparkSession, args: argparse.Namespace) -> None:
    snapshot = Snapshot.latest(spark, args.root)
    if args.superseded:
        print(*snapshot.superseded_folders(), sep="\n")
        return
    print(f"version {snapshot.version}", snapshot.notes)
    for name in snapshot.tables:
        for part in snapshot.parts(name):
            print(name, part.path, sep="\t")


def _show(df: DataFrame, args: argparse.Namespace) -> None:
    df.show(args.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="civicdesk", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; by default spark-submit's, or local"
    )
    parser.add_argument(
        "--rows", type=int, default=200, help="how many rows of a result to print"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, func: Callable[..., None], summary: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=func)
        return subparser

    load = add_command(
        "refresh",
        _run_refresh,
        "Refresh a store, then write and print the five reports.",
    )
    load.add_argument("store", help="the store's root folder")
    source_group = load.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--url", help="a service that takes $limit, $offset and $where"
    )
    source_group.add_argument("--csv", help="a folder of saved CSV pages")
    source_group.add_argument(
        "--parquet", help="a table with seq and the 41 source columns"
    )
    load.add_argument("--run-date", type=date.fromisoformat, default=date.today())
    load.add_argument(
        "--afresh", action="store_true", help="discard the store's content first"
    )
    load.add_argument("--page-size", type=int, default=PAGE_SIZE)
    load.add_argument(
        "--pause", type=float, default=PAUSE_SECONDS, help="seconds between pages"
    )

    jobs = add_command("run", _run, "Run one job.").add_subparsers(
        required=True, metavar="JOB"
    )
    for name, job in all_jobs().items():
        doc = inspect.getdoc(job)
        _add_job_arguments(
            jobs.add_parser(name, help=doc.splitlines()[0], description=doc), job
        )

    sql = add_command(
        "sql", _run_sql, "Query a store's requests, agencies and agency_totals."
    )
    sql.add_argument("store")
    sql.add_argument("query")

    compact = add_command(
        "compact", _run_compact, "Fold a store's recent changes into its main table."
    )
    compact.add_argument("store")

    tables = add_command(
        "tables", _list_tables, "List the folders of a store's or an output's tables."
    )
    tables.add_argument("root")
    tables.add_argument(
        "--superseded", action="store_true", help="list those no longer in use"
    )
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    """Add a CLI option for each keyword-only job parameter, inferring its type from the default."""
    parser.set_defaults(job=job)
    parser.add_argument(
        "data", help="a folder of input tables, or a store's root folder"
    )
    parser.add_argument("--save", help="write the result as Parquet to this new folder")
    for option in _get_job_options(job):
        flag = f"--{option.name.replace('_', '-')}"
        default = option.default
        if isinstance(default, bool):
            parser.add_argument(flag, action="store_true")
        elif isinstance(default, tuple):
            parser.add_argument(
                flag, type=_infer_arg_type(default[0]), default=default, nargs="+"
            )
        else:
            parser.add_argument(flag, type=_infer_arg_type(default), default=default)


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _infer_arg_type(default: Any) -> Callable[[str], Any]:
    if isinstance(default, date | datetime):
        return type(default).fromisoformat
    return str if default is None else type(default)
