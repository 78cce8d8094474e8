"""Orchestrate the dimension and fact loads in dependency order."""

from __future__ import annotations

import logging
from collections import ChainMap
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future
from dataclasses import dataclass
from functools import partial
from itertools import filterfalse

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tiffin.operators.joins import union_all
from tiffin.plans import dimensions, facts, schema
from tiffin.plans.loads import Load
from tiffin.plans.staging import STAGING_BY_SOURCE
from tiffin.plans.warehouse import Warehouse
from tiffin.session import side_by_side
from tiffin.sources.feeds import (
    COURIERS,
    DELIVERIES,
    ORDERS,
    OUTBOX,
    RESTAURANTS,
    USERS,
    Source,
)
from tiffin.storage.cursors import Cursor, last_load
from tiffin.storage.folders import materialize, scratch_space
from tiffin.storage.recovery import recover_interrupted_overwrites
from tiffin.storage.tables import TableSpec

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadStep:
    """A single table's load, with its staged source and upstream tables.

    ``also_writes`` lists the change logs and pending tables that downstream loads read.
    """

    table: TableSpec
    run: Callable[[Load], None]
    source: Source | None = None
    also_needs: tuple[TableSpec, ...] = ()
    also_writes: tuple[TableSpec, ...] = ()

    @property
    def needs(self) -> tuple[TableSpec, ...]:
        return (*self.table.parents.values(), *self.also_needs)


# Must be in topological order: parent tables before their children.
_STEPS = (
    LoadStep(schema.DM_USERS, dimensions.load_users, USERS),
    LoadStep(schema.DM_RESTAURANTS, dimensions.load_restaurants, RESTAURANTS),
    LoadStep(
        schema.DM_TIMESTAMPS,
        dimensions.load_timestamps,
        ORDERS,
        also_writes=(schema.VACATED_DAYS,),
    ),
    LoadStep(schema.DM_COURIERS, dimensions.load_couriers, COURIERS),
    LoadStep(schema.BONUS_LINES, facts.load_bonus_lines, OUTBOX),
    LoadStep(schema.DM_PRODUCTS, dimensions.load_products, RESTAURANTS),
    LoadStep(
        schema.DM_ORDERS,
        dimensions.load_orders,
        ORDERS,
        also_writes=(schema.CHANGED_ORDERS, schema.PENDING_ORDERS),
    ),
    LoadStep(
        schema.DM_DELIVERIES,
        dimensions.load_deliveries,
        DELIVERIES,
        also_writes=(schema.CHANGED_DELIVERIES,),
    ),
    LoadStep(
        schema.FCT_PRODUCT_SALES,
        facts.load_product_sales,
        ORDERS,
        (schema.BONUS_LINES,),
    ),
    LoadStep(schema.FCT_ORDER_DELIVERY, facts.load_order_deliveries),
)


def _resolve_steps(tables: Iterable[TableSpec]) -> list[LoadStep]:
    """Return the steps for ``tables`` and their transitive dependencies, in dependency order."""
    required = set(tables)
    for step in reversed(_STEPS):
        if step.table in required:
            required.update(step.needs)
    return [step for step in _STEPS if step.table in required]


def sources_of(tables: Iterable[TableSpec]) -> list[Source]:
    """Return the sources that the given detail tables depend on, directly or transitively."""
    return list(
        dict.fromkeys(step.source for step in _resolve_steps(tables) if step.source)
    )


def _run_step(step: LoadStep, load: Load) -> None:
    """Run a step and propagate its success or failure to the futures downstream steps await."""
    try:
        with scratch_space(load.warehouse.spark):
            step.run(load)
    except BaseException as error:
        for future in filterfalse(Future.done, load.promised.values()):
            future.set_exception(error)
        raise
    for future in filterfalse(Future.done, load.promised.values()):
        future.set_result(None)
    log.info("Load %d is in %s", load.number, step.table.name)


def load_tables(
    warehouse: Warehouse,
    load_no: int,
    tables: Iterable[TableSpec],
    get_watermark: Callable[[str], int],
) -> list[TableSpec]:
    """Incrementally load ``tables`` and their dependencies up to ``load_no``.

    ``get_watermark`` maps a table name to its last processed load number. All steps start
    concurrently. Each blocks on an upstream table only when reading it, and waits for all its
    parents before writing. Returns the tables that were out of date.
    """

    def parse_orders(watermark: int) -> DataFrame:
        envelopes = warehouse[schema.STG_ORDERS].read_after(watermark)
        return materialize(dimensions.parse_staged_orders(envelopes), compact=True)

    steps = [
        step
        for step in _resolve_steps(tables)
        if get_watermark(step.table.name) < load_no
    ]
    futures = {
        step: {spec: Future() for spec in (step.table, *step.also_writes)}
        for step in steps
    }
    with scratch_space(warehouse.spark), side_by_side(warehouse.spark) as submit:
        watermarks = {
            get_watermark(step.table.name) for step in steps if step.source == ORDERS
        }
        new_orders = {
            watermark: submit(partial(parse_orders, watermark)).result
            for watermark in watermarks
        }
        for step in steps:
            watermark = get_watermark(step.table.name)
            upstream = ChainMap(
                *(futures.get(parent, {}) for parent in _resolve_steps(step.needs))
            )
            load = Load(
                warehouse,
                watermark,
                load_no,
                new_orders.get(watermark),
                upstream,
                futures[step],
            )
            submit(partial(_run_step, step, load))
    return [step.table for step in steps]


def _find_up_to_date_tables(
    warehouse: Warehouse, watermarks: Mapping[TableSpec, int]
) -> set[str]:
    """Return the names of tables with no source rows staged after their watermark."""
    if not watermarks:
        return set()

    def read_load_numbers(source: Source) -> DataFrame:
        staging = STAGING_BY_SOURCE[source]
        df = warehouse[staging.journal or staging.table].read_after(
            min(watermarks.values())
        )
        return df.select(lit(source.name).alias("source"), "load_no")

    staged = union_all(map(read_load_numbers, sources_of(watermarks)))
    latest_loads = dict(staged.groupBy("source").max("load_no").collect())
    return {
        table.name
        for table, watermark in watermarks.items()
        if all(
            latest_loads.get(source.name, 0) <= watermark
            for source in sources_of([table])
        )
    }


def write_detail(
    warehouse: Warehouse, load_no: int, tables: Iterable[TableSpec]
) -> dict[str, Cursor]:
    """Load ``tables`` and their dependencies up to ``load_no`` and return the cursors to save.

    A table with no new source data only has its cursor advanced. This is checked against staged
    rows, not source cursors, since a source may fail between staging rows and saving its cursor.
    """
    cursors = warehouse.cursors(schema.DETAIL).read()
    watermarks = {
        step.table: cursors[step.table.name].load_no for step in _resolve_steps(tables)
    }
    stale = {
        table: watermark
        for table, watermark in watermarks.items()
        if watermark < load_no
    }
    up_to_date = _find_up_to_date_tables(
        warehouse, {table: watermark for table, watermark in stale.items() if watermark}
    )
    cursors.update(dict.fromkeys(up_to_date, Cursor(load_no)))
    load_tables(warehouse, load_no, stale, lambda name: cursors[name].load_no)
    return {table.name: Cursor(load_no) for table in stale}


def run_detail(
    warehouse: Warehouse, tables: Iterable[TableSpec] = schema.DETAIL_TABLES
) -> None:
    """Load staged data into the given detail tables and their dependencies, then save cursors."""
    recover_interrupted_overwrites(warehouse.spark, warehouse.root)
    load_no = last_load(warehouse.cursors(schema.STAGING).read().values())
    warehouse.cursors(schema.DETAIL).save(write_detail(warehouse, load_no, tables))
