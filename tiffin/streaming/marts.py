"""Streaming jobs that maintain the courier ledger and settlement marts.

Each micro-batch runs the same loads as a scheduled warehouse run, so users, menus and couriers
may arrive late: dependent records stay pending and are included in payouts once that data arrives.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tiffin.marts.ledger import COURIER_LEDGER
from tiffin.marts.settlement import SETTLEMENT_REPORT
from tiffin.marts.terms import STANDARD_TERMS, Terms
from tiffin.plans import schema
from tiffin.plans.detail import load_tables, sources_of
from tiffin.plans.loads import Load
from tiffin.plans.refresh import FACTS_OF, refresh_ledger, refresh_settlement
from tiffin.plans.staging import stage_rows
from tiffin.session import run_concurrently
from tiffin.sources.feeds import COURIERS, RESTAURANTS, USERS, Feeds
from tiffin.storage.tables import TableSpec
from tiffin.streaming.runner import StreamJob, backfill_stream

_REFERENCE_SOURCES = (USERS, RESTAURANTS, COURIERS)


def _mart_job(mart: TableSpec, refresh: Callable[[Load], None]) -> StreamJob:
    facts = [FACTS_OF[mart]]

    def update_mart(load: Load, batch: Feeds) -> None:
        warehouse = load.warehouse
        staging_tasks = (
            partial(stage_rows, warehouse, *feed, load.number) for feed in batch.items()
        )
        run_concurrently(warehouse.spark, staging_tasks)
        load_tables(warehouse, load.number, facts, lambda _: load.after)
        refresh(load)

    return StreamJob(tuple(sources_of(facts)), update_mart)


def ledger_job(terms: Terms = STANDARD_TERMS) -> StreamJob:
    """Build the streaming job that maintains the courier ledger."""

    def refresh(load: Load) -> None:
        if not load.is_first:
            # Files can arrive out of order, so a courier's original name may follow a newer one.
            courier_names = load.read(schema.DM_COURIERS).select(
                "courier_id", "courier_name"
            )
            name_mismatches = load.read(COURIER_LEDGER).join(
                courier_names, courier_names.columns, "anti"
            )
            load.note(schema.STALE_COURIER_MONTHS, [name_mismatches])
        refresh_ledger(load, terms)

    return _mart_job(COURIER_LEDGER, refresh)


def settlement_job(terms: Terms = STANDARD_TERMS) -> StreamJob:
    """Build the streaming job that maintains the daily settlement report."""
    return _mart_job(SETTLEMENT_REPORT, partial(refresh_settlement, terms=terms))


def stream_courier_ledger(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Maintain the monthly courier ledger from order and delivery streams, with no late-data cutoff."""
    return backfill_stream(
        spark, ledger_job(), source, output, known=_REFERENCE_SOURCES
    )[COURIER_LEDGER].read()


def stream_settlement_report(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Maintain the daily settlement from order and bonus streams, with no late-data cutoff."""
    warehouse = backfill_stream(
        spark, settlement_job(), source, output, known=_REFERENCE_SOURCES
    )
    return warehouse[SETTLEMENT_REPORT].read()
