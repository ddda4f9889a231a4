"""Command-line interface: ``python -m fibreledger <command>``."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from importlib import import_module

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fibreledger.config import BRAND_GROUPS, HISTORY_START, Period, Scope, utc_today
from fibreledger.plans.erasure import erase_customers
from fibreledger.plans.history import UNIFIED_HISTORY_TABLE
from fibreledger.plans.load import (
    build_control_log,
    delete_months,
    resume_load,
    run_load,
)
from fibreledger.plans.request import Mode, Staging
from fibreledger.plans.transfer import export_history, import_history
from fibreledger.quality.validation import validate_feeds
from fibreledger.session import build_session, configure_shuffle_partitions
from fibreledger.sources.catalog import expose, register_temporary_views
from fibreledger.sources.feeds import Feeds
from fibreledger.sources.files import ConcurrentWriteError
from fibreledger.sources.schemas import FEED_SCHEMAS
from fibreledger.sources.warehouse import Warehouse
from fibreledger.streaming.devices import (
    BoxActivity,
    CurrentRouters,
    RouterMonths,
    RouterSpells,
)
from fibreledger.streaming.job import read_landing_feeds
from fibreledger.streaming.services import InstallConfirmations, ServiceAccess
from fibreledger.streaming.snapshots import ClosedMonthQueue, LivePortfolio

QUERY_MODULES = (
    "stages.queries",
    "plans.queries",
    "quality.queries",
    "reports.queries",
    "estimates.queries",
    "linkage.queries",
    "models.queries",
    "streaming.queries",
    "extracts.filters",
    "extracts.columns",
    "extracts.candidates",
    "extracts.tables",
)

STREAM_JOBS = {
    job.name: job
    for job in (
        BoxActivity,
        ClosedMonthQueue,
        CurrentRouters,
        InstallConfirmations,
        LivePortfolio,
        RouterMonths,
        RouterSpells,
        ServiceAccess,
    )
}

Command = Callable[[SparkSession, Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        summaries = {
            name: inspect.getdoc(query).splitlines()[0]
            for name, query in available_queries().items()
        }
        sys.stdout.write(
            "".join(f"{name:30} {summary}\n" for name, summary in summaries.items())
        )
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("fibreledger").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    try:
        if getattr(options, "feeds", None):
            configure_shuffle_partitions(spark, options.feeds)
        options.run(spark, options)
    except (ValueError, LookupError, AnalysisException, ConcurrentWriteError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public query functions by name. Each takes a Spark session and a feed directory."""
    modules = [import_module(f"fibreledger.{name}") for name in QUERY_MODULES]
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def _load(spark: SparkSession, options: Namespace) -> None:
    scope = _build_scope(options)
    warehouse = run_load(
        _build_feeds(spark, options),
        options.warehouse,
        start=scope.period.start,
        run_date=scope.period.end,
        groups=scope.groups,
        mode=options.mode,
        months=Period(*options.months) if options.months else None,
        staging=options.staging,
        strict=options.strict,
        stop_after=options.stop_after,
        database=options.database,
    )
    if options.stop_after is None:
        build_control_log(warehouse).show()


def _resume(spark: SparkSession, options: Namespace) -> None:
    resume_load(_build_feeds(spark, options), options.warehouse)


def _delete(spark: SparkSession, options: Namespace) -> None:
    delete_months(
        spark, options.warehouse, Period(*options.months), _build_scope(options).groups
    )


def _erase(spark: SparkSession, options: Namespace) -> None:
    _write_or_show(
        erase_customers(
            Warehouse(spark, options.warehouse), spark.read.parquet(options.requests)
        ),
        options,
    )


def _export(spark: SparkSession, options: Namespace) -> None:
    export_history(
        Warehouse(spark, options.warehouse).table(UNIFIED_HISTORY_TABLE).read(),
        options.folder,
    )


def _import(spark: SparkSession, options: Namespace) -> None:
    import_history(
        options.folder,
        Warehouse(spark, options.warehouse),
        _build_scope(options).groups,
    )


def _validate(spark: SparkSession, options: Namespace) -> None:
    feeds = _build_feeds(spark, options)
    warehouse = Warehouse(spark, options.warehouse)
    counts_df = validate_feeds(
        feeds, warehouse, _build_scope(options).groups, options.strict
    )
    _write_or_show(counts_df.orderBy("source_table", "verdict"), options)


def _query(spark: SparkSession, options: Namespace) -> None:
    query = available_queries()[options.name]
    optional_kwargs = {"scope": _build_scope(options), "output": options.warehouse}
    query_kwargs = {
        name: value
        for name, value in optional_kwargs.items()
        if name in inspect.signature(query).parameters
    }
    _write_or_show(query(spark, options.feeds, **query_kwargs), options)


def _sql(spark: SparkSession, options: Namespace) -> None:
    register_temporary_views(Warehouse(spark, options.warehouse))
    _write_or_show(spark.sql(options.statement), options)


def _stream(spark: SparkSession, options: Namespace) -> None:
    job = STREAM_JOBS[options.job](
        Warehouse(spark, options.warehouse), _build_scope(options)
    )
    if options.enrich_from and isinstance(job, LivePortfolio):
        job.fix_enrichment(Feeds.in_folder(spark, options.enrich_from))
    streams = read_landing_feeds(spark, options.landing, options.files_per_batch)
    if options.every:
        job.start(streams, processingTime=options.every).awaitTermination()
    else:
        job.drain(streams)
        _write_or_show(job.result(), options)


def _expose(spark: SparkSession, options: Namespace) -> None:
    expose(Warehouse(spark, options.warehouse), options.database)


def _unused(spark: SparkSession, options: Namespace) -> None:
    for folder in Warehouse(spark, options.warehouse).unused_folders():
        print(folder)


def _build_feeds(spark: SparkSession, options: Namespace) -> Feeds:
    table_overrides = dict(
        override.partition("=")[::2] for override in options.feed_table
    )
    if table_overrides and (
        options.feeds or not set(table_overrides) <= set(FEED_SCHEMAS)
    ):
        raise ValueError(
            f"--feed-table goes with --feed-database and takes one of {', '.join(FEED_SCHEMAS)}"
        )
    if options.feeds:
        return Feeds.in_folder(spark, options.feeds)
    tables = {
        feed: f"{options.feed_database}.{table_overrides.get(feed, feed)}"
        for feed in FEED_SCHEMAS
    }
    return Feeds.in_catalog(spark, tables)


def _build_scope(options: Namespace) -> Scope:
    groups = {group.name: group for group in BRAND_GROUPS}
    for name, _, brands in (override.partition("=") for override in options.brands):
        if name not in groups or not brands:
            raise ValueError(
                f"--brands takes GROUP=BRAND,BRAND with one of the groups {', '.join(groups)}"
            )
        groups[name] = groups[name].with_brands(brands.split(","))
    end_date = options.run_date or (
        date.max if options.command == "stream" else utc_today()
    )
    return Scope(
        Period(options.start, end_date),
        tuple(groups[name] for name in options.group or groups),
    )


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.to:
        df.write.format(options.format).option("header", True).save(options.to)
    else:
        df.show(options.show, truncate=40)


def _build_parser() -> ArgumentParser:
    feed_args, warehouse_args, scope_args, output_args = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    source_group = feed_args.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--feeds", help="folder of the raw feeds")
    source_group.add_argument(
        "--feed-database",
        metavar="DATABASE",
        help="catalog database with one table per feed",
    )
    feed_args.add_argument(
        "--feed-table",
        action="append",
        default=[],
        metavar="FEED=TABLE",
        help="PREFIX* names shards",
    )
    warehouse_args.add_argument(
        "--warehouse", required=True, help="folder of the result tables"
    )
    scope_args.add_argument(
        "--start",
        type=date.fromisoformat,
        default=HISTORY_START,
        help="first day of the history",
    )
    scope_args.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="last day (default: today; streams have none)",
    )
    scope_args.add_argument(
        "--group",
        action="append",
        choices=[group.name for group in BRAND_GROUPS],
        help="default: all",
    )
    scope_args.add_argument(
        "--brands",
        action="append",
        default=[],
        metavar="GROUP=A,B",
        help="replace a brand list",
    )
    output_args.add_argument(
        "--to", help="write the whole result to this new folder instead of showing it"
    )
    output_args.add_argument(
        "--format", choices=["parquet", "orc", "json", "csv"], default="parquet"
    )
    output_args.add_argument(
        "--show", type=int, default=40, metavar="ROWS", help="how many rows to show"
    )
    month_range_kwargs = {
        "nargs": 2,
        "type": date.fromisoformat,
        "metavar": ("FROM", "TO"),
    }

    parser = ArgumentParser(
        prog="fibreledger",
        description="The monthly history of broadband services and devices.",
    )
    parser.add_argument(
        "--master", help="Spark master, unless spark-submit has set one"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command | None, summary: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    load = add_command(
        "load",
        _load,
        "stage the feeds, update the histories and publish them",
        feed_args,
        warehouse_args,
        scope_args,
    )
    load.add_argument(
        "--mode", choices=[mode.value for mode in Mode], default=Mode.DAILY.value
    )
    load.add_argument(
        "--months", **month_range_kwargs, help="range of a backfill or replacement"
    )
    load.add_argument(
        "--strict",
        action="store_true",
        help="fail on unreadable dates and non-integer ids",
    )
    load.add_argument(
        "--staging",
        choices=[staging.value for staging in Staging],
        default=Staging.FULL.value,
    )
    load.add_argument(
        "--stop-after", metavar="STEP", help="stages, portfolios or <group>_history"
    )
    load.add_argument(
        "--database",
        help="keep the tables current under their names in this catalog database",
    )

    add_command("resume", _resume, "finish the latest load", feed_args, warehouse_args)

    delete = add_command(
        "delete",
        _delete,
        "remove months from the histories",
        warehouse_args,
        scope_args,
    )
    delete.add_argument(
        "--months",
        **month_range_kwargs,
        required=True,
        help="compared with each month's first day",
    )

    erase = add_command(
        "erase",
        _erase,
        "remove customers from all tables and from later runs",
        warehouse_args,
        output_args,
    )
    erase.add_argument("requests", help="Parquet rows with brand_ds and customer_id")

    add_command(
        "export", _export, "write the unified history as CSV", warehouse_args
    ).add_argument("folder")

    add_command(
        "import",
        _import,
        "fill empty histories from an export",
        warehouse_args,
        scope_args,
    ).add_argument("folder")

    validate = add_command(
        "validate",
        _validate,
        "quarantine faulty rows of the feeds",
        feed_args,
        warehouse_args,
        scope_args,
        output_args,
    )
    validate.add_argument(
        "--strict", action="store_true", help="fail if a fault would stop a strict load"
    )

    add_command("list", None, "list the queries")

    query = add_command(
        "query",
        _query,
        "run a report, check, model or extract",
        scope_args,
        output_args,
    )
    query.add_argument("--feeds", required=True, help="folder of the raw feeds")
    query.add_argument("name", choices=available_queries(), metavar="NAME")
    query.add_argument(
        "--warehouse",
        help="keep the tables or models that the query stores (default: scratch space)",
    )

    add_command(
        "sql", _sql, "run Spark SQL on the result tables", warehouse_args, output_args
    ).add_argument("statement")

    stream = add_command(
        "stream",
        _stream,
        "process the files in a landing folder",
        warehouse_args,
        scope_args,
        output_args,
    )
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--landing",
        required=True,
        help="folder with one subfolder of arriving files per feed",
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, as in '5 minutes' (default: stop when done)",
    )
    stream.add_argument("--files-per-batch", type=int)
    stream.add_argument(
        "--enrich-from",
        metavar="FEEDS",
        help="for live_portfolio: store its services and boxes anew",
    )

    add_command(
        "expose", _expose, "offer the tables by name, from now on", warehouse_args
    ).add_argument("database")

    add_command(
        "unused",
        _unused,
        "list the data folders that no table needs any more",
        warehouse_args,
    )
    return parser
