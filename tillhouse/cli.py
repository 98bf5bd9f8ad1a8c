"""The command line: `python -m tillhouse <command>`."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import jobs as analytics_jobs
from tillhouse.governance import jobs as governance_jobs
from tillhouse.governance import row_access
from tillhouse.models import jobs as model_jobs
from tillhouse.operators.frames import literal_rows
from tillhouse.plans import jobs as plan_jobs
from tillhouse.plans import refresh
from tillhouse.plans.backfill import backfill_history
from tillhouse.plans.daily_run import run_warehouse
from tillhouse.plans.increment import refresh_changed
from tillhouse.plans.regions import store_regions
from tillhouse.plans.rollback import roll_back_deliveries
from tillhouse.quality import jobs as quality_jobs
from tillhouse.quality.checks import BUSINESS_KEYS
from tillhouse.schemas import TEXT, TIME, record
from tillhouse.session import build_session, scratch_scope, set_shuffle_partitions
from tillhouse.sources.consumer import REFRESH_INTERVAL
from tillhouse.sources.files import Location
from tillhouse.sources.landing import LandingArea, quarantine_bad_lines, store_listing
from tillhouse.sources.loader import load_new_files
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.brands import BrandRefresh
from tillhouse.streaming.countries import CountryRefresh
from tillhouse.streaming.customers import CustomerRefresh
from tillhouse.streaming.partners import PartnerRefresh, PartnerPipeline

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (plan_jobs, quality_jobs, governance_jobs, analytics_jobs, model_jobs)
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}

STREAMS = {
    stream.name: stream
    for stream in (PartnerRefresh, BrandRefresh, CustomerRefresh, CountryRefresh)
}

_OPTIONS = {
    "landing": {
        "required": True,
        "help": "folder that files land in, with one subfolder per feed",
    },
    "warehouse": {"required": True, "help": "folder of the warehouse"},
    "loaded-at": {
        "type": datetime.fromisoformat,
        "help": "load time to stamp on new rows (default: now, in UTC)",
    },
    "as-of": {
        "type": date.fromisoformat,
        "help": "history after this date is invalid (default: today)",
    },
    "strict": {
        "action": "store_true",
        "help": "stop at an unreadable number and quarantine such documents",
    },
    "skip-quarantined": {
        "action": "store_true",
        "help": "leave out the documents that stopped a strict refresh",
    },
    "role": {"required": True},
    "once": {"action": "store_true", "help": "handle what is pending, then stop"},
    "every": {
        "default": REFRESH_INTERVAL,
        "help": "how often to look for new data (default: %(default)s)",
    },
}

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its report, if it has one."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    spark = build_session()
    folders = [
        getattr(arguments, name)
        for name in ("landing", "warehouse", "data_dir")
        if name in arguments
    ]
    set_shuffle_partitions(
        spark, lambda: max(Location(spark, folder).total_bytes() for folder in folders)
    )
    with scratch_scope(spark):
        report = arguments.command(spark, arguments)
        if report is not None:
            report.show(_MAX_DISPLAY_ROWS, truncate=False)


def _run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Load new files, rebuild all tables, run the checks and publish per role."""
    warehouse = run_warehouse(
        spark,
        arguments.landing,
        arguments.warehouse,
        arguments.loaded_at,
        arguments.as_of,
    )
    return refresh.stored_summary(warehouse)


def _list(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """List the landing area."""
    return store_listing(*_open_storage(spark, arguments)).orderBy("file_name")


def _validate(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Find the lines that would get a landed file refused, loading nothing."""
    return (
        quarantine_bad_lines(*_open_storage(spark, arguments))
        .drop("line_bytes")
        .orderBy("file_name", "line_no")
    )


def _load(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Append new files to the raw tables."""
    return load_new_files(
        *_open_storage(spark, arguments), arguments.loaded_at
    ).orderBy("file_name")


def _refresh(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame | None:
    """Rebuild the refined layer, the final layer, or both."""
    warehouse = Warehouse(spark, arguments.warehouse)
    if arguments.layer != "final":
        refresh.refresh_refined(
            warehouse,
            None,
            arguments.as_of,
            arguments.strict,
            arguments.skip_quarantined,
        )
    if arguments.layer == "ref":
        return None
    refresh.refresh_final(warehouse)
    return refresh.stored_summary(warehouse)


def _update(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Load new files and renew only what they affect in the refined and final tables."""
    landing, warehouse = _open_storage(spark, arguments)
    load_new_files(landing, warehouse, arguments.loaded_at)
    return refresh_changed(warehouse, arguments.as_of)


def _withdraw(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Take some files of one load back out of the warehouse."""
    files = [(arguments.feed, arguments.load, name) for name in arguments.files]
    deliveries = literal_rows(
        spark, files, record(feed=TEXT, _loaded_at=TIME, _file_name=TEXT)
    )
    return roll_back_deliveries(
        Warehouse(spark, arguments.warehouse), deliveries, arguments.as_of
    )


def _regions(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Replace the map from country to region, and restate the tables built on it."""
    warehouse = Warehouse(spark, arguments.warehouse)
    stored = store_regions(
        warehouse, dict(pair.split("=", 1) for pair in arguments.pairs)
    )
    if refresh.refreshed_parts_file(warehouse).exists():
        refresh.refresh_regions(warehouse)
    return stored


def _entitlements(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Replace all entitlements with those of a Parquet table."""
    return row_access.store_entitlements(
        Warehouse(spark, arguments.warehouse), spark.read.parquet(arguments.table)
    )


def _grant(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Entitle a role to a country."""
    return row_access.grant(
        Warehouse(spark, arguments.warehouse), arguments.role, arguments.country
    )


def _revoke(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    """Take one country, or all, from a role."""
    return row_access.revoke(
        Warehouse(spark, arguments.warehouse), arguments.role, arguments.country
    )


def _backfill(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Add late history files and renew their days of the category KPIs."""
    days = backfill_history(*_open_storage(spark, arguments), arguments.as_of)
    print("renewed days:", ", ".join(map(str, days)) or "none")


def _watch(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Load partner files as they land and keep the partner KPIs current."""
    _follow(
        spark,
        PartnerPipeline(*_open_storage(spark, arguments), arguments.loaded_at),
        arguments,
    )


def _stream(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Keep one set of tables current from the raw layer."""
    _follow(
        spark,
        STREAMS[arguments.name](
            Warehouse(spark, arguments.warehouse), arguments.files_per_batch
        ),
        arguments,
    )


def _job(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame | None:
    """Run one named job on a folder of source tables."""
    job = JOBS[arguments.name]
    result = job(
        spark, **{name: getattr(arguments, name) for name in _get_job_parameters(job)}
    )
    if not arguments.output:
        return result
    result.write.parquet(arguments.output)
    return None


def _open_storage(
    spark: SparkSession, arguments: argparse.Namespace
) -> tuple[LandingArea, Warehouse]:
    return LandingArea(spark, arguments.landing), Warehouse(spark, arguments.warehouse)


def _follow(spark: SparkSession, stream, arguments: argparse.Namespace) -> None:
    if arguments.once:
        stream.drain()
    else:
        stream.start(arguments.every)
        spark.streams.awaitAnyTermination()


def _get_job_parameters(job: Callable[..., DataFrame]) -> dict[str, inspect.Parameter]:
    return {
        name: parameter
        for name, parameter in inspect.signature(job).parameters.items()
        if name != "spark"
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A retail data warehouse on PySpark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *options: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            command.__name__[1:], help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        return subparser

    add(_run, "landing", "warehouse", "loaded-at", "as-of")
    add(_list, "landing", "warehouse")
    add(_validate, "landing", "warehouse")
    add(_load, "landing", "warehouse", "loaded-at")
    rebuild = add(_refresh, "warehouse", "as-of", "strict", "skip-quarantined")
    rebuild.add_argument("--layer", choices=("ref", "final", "all"), default="all")
    add(_update, "landing", "warehouse", "loaded-at", "as-of")
    withdraw = add(_withdraw, "warehouse", "as-of")
    withdraw.add_argument("feed", choices=BUSINESS_KEYS)
    withdraw.add_argument(
        "load", type=datetime.fromisoformat, help="the load time of the files"
    )
    withdraw.add_argument("files", nargs="+", help="their names, as in the load log")
    add(_regions, "warehouse").add_argument(
        "pairs", nargs="+", metavar="COUNTRY=REGION"
    )
    add(_entitlements, "warehouse").add_argument(
        "table", help="Parquet table of role_name and country"
    )
    add(_grant, "warehouse", "role").add_argument("--country", required=True)
    add(_revoke, "warehouse", "role").add_argument("--country")
    add(_backfill, "landing", "warehouse", "as-of")
    add(_watch, "landing", "warehouse", "loaded-at", "once", "every")
    stream = add(_stream, "warehouse", "once", "every")
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--files-per-batch",
        type=int,
        help="split a backlog into batches of this many raw files",
    )
    _add_job_subcommands(add(_job))
    return parser


def _add_job_subcommands(parser: argparse.ArgumentParser) -> None:
    """One subcommand per named job, with an option for each of its parameters."""
    names = parser.add_subparsers(dest="name", required=True, metavar="name")
    for name, job in JOBS.items():
        subparser = names.add_parser(
            name, help=job.__doc__.replace("%", "%%"), description=job.__doc__
        )
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of printing it",
        )
        for parameter in _get_job_parameters(job).values():
            required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=required,
                default=None if required else parameter.default,
                type=date.fromisoformat if parameter.annotation == date | None else str,
                help=(
                    None
                    if required or parameter.default is None
                    else "default: %(default)s"
                ),
            )
