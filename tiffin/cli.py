"""Command-line interface: ``python -m tiffin <command>``. Scheduling is handled externally."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone
from pathlib import Path
from types import UnionType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame, SparkSession

from tiffin.jobs import JOBS
from tiffin.marts.export import export_marts
from tiffin.marts.ledger import courier_ledger
from tiffin.marts.settlement import settlement_report
from tiffin.marts.terms import STANDARD_TERMS, Terms
from tiffin.plans.detail import run_detail
from tiffin.plans.detail_export import export_detail
from tiffin.plans.refresh import run_marts
from tiffin.plans.repair import repair_deliveries
from tiffin.plans.runs import control_totals, run_warehouse
from tiffin.plans.schema import DETAIL_TABLES, MART_TABLES
from tiffin.plans.staging import STAGED_SOURCES, run_staging
from tiffin.plans.warehouse import Warehouse
from tiffin.quality.audit import VIOLATIONS, report_violations
from tiffin.session import build_session
from tiffin.sources.extract import PagedDeliveries, extract, landed_counts
from tiffin.sources.feeds import SYSTEMS, read_feeds
from tiffin.sources.jdbc import Database
from tiffin.sources.settings import connectors_from_json, database_from_settings
from tiffin.storage.folders import scratch_space
from tiffin.streaming import bonuses, deliveries, marts, orders
from tiffin.streaming.runner import read_streams, start

_DETAIL_TABLES = {spec.name: spec for spec in DETAIL_TABLES}

_STREAMS = {
    "orders": orders.ORDERS_JOB,
    "menus": orders.MENUS_JOB,
    "alerts": orders.ALERTS_JOB,
    "bonus-totals": bonuses.BONUS_TOTALS_JOB,
    "members": bonuses.MEMBERS_JOB,
    "matches": deliveries.MATCH_JOB,
    "hourly": deliveries.HOURLY_JOB,
}
_MART_STREAMS = {"ledger": marts.ledger_job, "settlement": marts.settlement_job}


def _text_of(path: str) -> str:
    return Path(path).read_text(encoding="utf-8")


def _terms_in(path: str) -> Terms:
    return Terms.from_json(_text_of(path))


_VALUE_PARSERS: dict[type, Callable[[str], object]] = {
    **{kind: kind for kind in (int, float, str)},
    **{kind: kind.fromisoformat for kind in (date, datetime)},
    Terms: _terms_in,
    Database: lambda path: database_from_settings(json.loads(_text_of(path))),
}


def _parse_value(kind: type, text: str) -> object:
    """Parse a CLI value. Lists are comma-separated; terms and databases are JSON file paths."""
    if get_origin(kind) is UnionType:
        return _parse_value(get_args(kind)[0], text) if text else None
    if get_origin(kind):
        return tuple(
            _parse_value(get_args(kind)[0], item) for item in text.split(",") if item
        )
    if kind not in _VALUE_PARSERS:
        raise ValueError("it can only be given from Python")
    return _VALUE_PARSERS[kind](text)


def _parse_job_arguments(
    job: Callable[..., DataFrame], assignments: Sequence[str]
) -> dict[str, object]:
    type_hints, arguments = get_type_hints(job), {}
    param_names = [
        name for name in list(inspect.signature(job).parameters)[2:] if name != "output"
    ]
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in param_names:
            raise SystemExit(
                f"{job.__name__} has no parameter {name}; it has {param_names}"
            )
        try:
            arguments[name] = _parse_value(type_hints[name], raw_value)
        except ValueError as error:
            raise SystemExit(f"Cannot read {name}: {error}") from error
    return arguments


_OPTIONS = {
    "--source": {"required": True, "help": "the folder of the source tables"},
    "--warehouse": {"required": True, "help": "the root folder of the warehouse"},
    "--output": {
        "required": True,
        "help": "the folder for the tables that are written",
    },
    "--settings": {
        "required": True,
        "type": _text_of,
        "help": "a JSON file, as in the README",
    },
    "--until": {
        "type": datetime.fromisoformat,
        "help": "leave rows from this time on for later",
    },
    "--strict": {"action": "store_true", "help": "fail if any row breaks a rule"},
    "--terms": {
        "type": _terms_in,
        "default": STANDARD_TERMS,
        "help": "a JSON file of pay terms",
    },
    "--system": {
        "choices": SYSTEMS,
        "action": "append",
        "help": "only this source system",
    },
    "--table": {
        "choices": _DETAIL_TABLES,
        "action": "append",
        "help": "only this and its parents",
    },
    "--daily": {
        "action": "store_true",
        "help": "one folder per day instead of per month",
    },
    "--rebuild": {
        "action": "store_true",
        "help": "refresh all groups, not only touched ones",
    },
    "--every": {"help": "keep running at this interval, such as '1 minute'"},
    "--batch-bytes": {
        "type": int,
        "help": "the most input per source in one micro-batch",
    },
    "--from": {
        "type": datetime.fromisoformat,
        "dest": "start",
        "help": "default: 7 days earlier",
    },
    "--to": {
        "type": datetime.fromisoformat,
        "dest": "end",
        "help": "not included; default: today",
    },
    "--restaurant": {"help": "only the deliveries of this restaurant"},
    "--detail": {
        "action": "store_true",
        "help": "publish the dimensions and facts too",
    },
    "--set": {
        "action": "append",
        "metavar": "NAME=VALUE",
        "help": "a parameter of the job",
    },
    "stream": {"choices": [*_STREAMS, *_MART_STREAMS]},
    "job": {
        "choices": JOBS,
        "metavar": "job",
        "help": "a name from the command 'jobs'",
    },
    "statement": {
        "help": "SQL over views such as dds_dm_orders and cdm_dm_courier_ledger"
    },
}


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, strict=getattr(args, "strict", False))


def _extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract data from the live source systems into the source folder."""
    connectors = connectors_from_json(args.settings)
    cutoff = args.until or datetime.now(timezone.utc).replace(
        tzinfo=None, microsecond=0
    )
    extract(spark, args.source, connectors, cutoff)
    return landed_counts(
        spark, args.source, [connector.source for connector in connectors]
    )


def _init(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create the staging, detail and mart layers, skipping existing tables."""
    warehouse = _open_warehouse(spark, args)
    warehouse.create(daily=args.daily)
    return warehouse.inventory()


def _stage(spark: SparkSession, args: Namespace) -> None:
    """Copy new source rows into the staging layer."""
    sources = [
        source for source in STAGED_SOURCES if source.system in (args.system or SYSTEMS)
    ]
    feeds = read_feeds(spark, args.source, sources)
    for source, batch in run_staging(
        _open_warehouse(spark, args), feeds, args.until
    ).items():
        print(
            f"{source.name}: {batch.rows_read} rows read in load {batch.cursor.load_no}"
        )


def _detail(spark: SparkSession, args: Namespace) -> None:
    """Load staged rows into the dimension and fact tables."""
    tables = [_DETAIL_TABLES[name] for name in args.table or _DETAIL_TABLES]
    run_detail(_open_warehouse(spark, args), tables)


def _marts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Refresh both marts from the facts."""
    warehouse = _open_warehouse(spark, args)
    run_marts(warehouse, terms=args.terms, rebuild=args.rebuild)
    return control_totals(warehouse)


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run an incremental load of staging, dimensions, facts and marts."""
    warehouse = _open_warehouse(spark, args)
    feeds = read_feeds(spark, args.source, STAGED_SOURCES)
    run_warehouse(warehouse, feeds, args.until, terms=args.terms)
    return control_totals(warehouse)


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill deliveries for a time range and propagate the changes to the courier ledger."""
    warehouse = _open_warehouse(spark, args)
    connectors = [
        c for c in connectors_from_json(args.settings) if isinstance(c, PagedDeliveries)
    ]
    if not connectors:
        raise SystemExit("The settings name no source for delivery_feed")
    time_range = args.start, args.end
    changed_count = repair_deliveries(
        warehouse, connectors[0].fetch, *time_range, args.restaurant, args.terms
    )
    print(f"{changed_count} deliveries were added or changed")
    return control_totals(warehouse)


def _audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run data quality checks on dimensions, facts and marts, and store the violations."""
    violations = report_violations(
        spark, args.warehouse, (*DETAIL_TABLES, *MART_TABLES)
    )
    if args.strict and not violations.isEmpty():
        raise SystemExit(
            f"{violations.count()} violations; see {args.warehouse}/{VIOLATIONS.path}"
        )
    return violations.groupBy("table_name", "rule").count()


def _export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish the stored marts to a relational database."""
    warehouse = _open_warehouse(spark, args)
    database = database_from_settings(json.loads(args.settings))
    if args.detail:
        export_detail(warehouse, database)
    return export_marts(
        spark, {mart: warehouse[mart].read() for mart in MART_TABLES}, database
    )


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Query the warehouse."""
    _open_warehouse(spark, args).register_views()
    return spark.sql(args.statement)


def _ledger(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute and store the courier ledger directly from the source tables."""
    return courier_ledger(spark, args.source, args.output, args.terms)


def _settlement(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compute and store the daily settlement directly from the source tables."""
    return settlement_report(spark, args.source, args.output, args.terms)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job over files arriving in the source table folders."""
    job = _STREAMS.get(args.stream) or _MART_STREAMS[args.stream](args.terms)
    streams = read_streams(spark, args.source, job.sources, args.batch_bytes)
    start(job, streams, Warehouse(spark, args.output), args.every).awaitTermination()


def _job(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in job and write its result to a new output subfolder, alongside its tables."""
    job = JOBS[args.job]
    arguments = _parse_job_arguments(job, args.set or ())
    if "output" in inspect.signature(job).parameters:
        arguments["output"] = args.output
    result = job(spark, args.source, **arguments)
    result_path = (
        f"{args.output}/results/{args.job}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
    )
    result.write.parquet(result_path)
    print(f"The result is in {result_path}")
    return spark.read.parquet(result_path)


_COMMANDS = {
    "extract": (_extract, "--settings", "--source", "--until"),
    "init": (_init, "--warehouse", "--daily"),
    "stage": (_stage, "--source", "--warehouse", "--system", "--until", "--strict"),
    "detail": (_detail, "--warehouse", "--table", "--strict"),
    "marts": (_marts, "--warehouse", "--terms", "--rebuild", "--strict"),
    "run": (_run, "--source", "--warehouse", "--until", "--terms", "--strict"),
    "backfill": (
        _backfill,
        "--warehouse",
        "--settings",
        "--from",
        "--to",
        "--restaurant",
        "--terms",
    ),
    "audit": (_audit, "--warehouse", "--strict"),
    "export": (_export, "--warehouse", "--settings", "--detail"),
    "sql": (_sql, "--warehouse", "statement"),
    "ledger": (_ledger, "--source", "--output", "--terms"),
    "settlement": (_settlement, "--source", "--output", "--terms"),
    "stream": (
        _stream,
        "stream",
        "--source",
        "--output",
        "--every",
        "--batch-bytes",
        "--terms",
    ),
    "job": (_job, "job", "--source", "--output", "--set"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tiffin", description="A food-delivery warehouse on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (handler, *options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    subparsers.add_parser("jobs", help="List the ready-made jobs.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and show the first rows of its result, if any."""
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in JOBS.items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tiffin").setLevel(logging.INFO)
    spark = build_session(args.master)
    with scratch_space(spark):
        result = args.action(spark, args)
        if result is not None:
            result.show(n=30, truncate=40)
    return 0
