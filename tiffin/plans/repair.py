"""Backfill the warehouse after an outage of the delivery system or its poller."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, time, timedelta, timezone

from pyspark.sql.functions import lit

from tiffin.functions.times import at
from tiffin.marts.ledger import COURIER_LEDGER
from tiffin.marts.terms import STANDARD_TERMS, Terms
from tiffin.operators.dedupe import latest_per_key
from tiffin.plans import schema
from tiffin.plans.detail import run_detail
from tiffin.plans.refresh import run_marts
from tiffin.plans.staging import STAGING_BY_SOURCE
from tiffin.plans.warehouse import Warehouse
from tiffin.sources.delivery_api import DELIVERY_ORDER
from tiffin.sources.feeds import DELIVERIES
from tiffin.sources.paged import FetchPage, read_paged_window
from tiffin.sources.rejects import set_aside
from tiffin.storage.cursors import last_load
from tiffin.storage.folders import materialize, scratch_space
from tiffin.storage.recovery import recover_interrupted_overwrites

DEFAULT_LOOKBACK = timedelta(days=7)

_MIN_POSITION = -(2**63)


def repair_deliveries(
    warehouse: Warehouse,
    fetch_page: FetchPage,
    start: datetime | None = None,
    end: datetime | None = None,
    restaurant_id: str | None = None,
    terms: Terms = STANDARD_TERMS,
) -> int:
    """Refetch deliveries in a time window and propagate any changes to the courier ledger.

    The window is half-open and defaults to the seven days before today. The window and restaurant
    filters are pushed down to the source. Fetched records replace staged ones and take the current
    cursor position, so the incremental load resumes normally and its later rows take precedence.
    Returns the number of changed records. The repair is idempotent.
    """
    spark = warehouse.spark
    table = warehouse[schema.STG_DELIVERIES]
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    end = end or datetime.combine(now.date(), time())
    recover_interrupted_overwrites(spark, warehouse.root)
    cursor_store = warehouse.cursors(schema.STAGING)
    cursors = cursor_store.read()
    cursor = cursors[DELIVERIES.name]
    load_no = last_load(cursors.values()) + 1
    position = _MIN_POSITION if cursor.last_position is None else cursor.last_position
    params = {**DELIVERY_ORDER, "restaurant_id": restaurant_id}
    with scratch_space(spark):
        pages = read_paged_window(
            spark, fetch_page, start or end - DEFAULT_LOOKBACK, end, params
        )
        rows = materialize(
            pages.withColumns({"seq": lit(position), "fetched_at": at(now)})
        )
        set_aside(warehouse.root, DELIVERIES, rows, range(load_no, load_no + 1))
        envelopes = STAGING_BY_SOURCE[DELIVERIES].shape(DELIVERIES.sound(rows))
        fetched = latest_per_key(
            envelopes, ["object_id"], ["delivery_ts", "object_value"]
        )
        fetched = materialize(fetched.withColumn("load_no", lit(load_no)))
        staged = table.fetch(fetched.select("object_id"))
        changed_rows = materialize(
            fetched.join(staged, ["object_id", "object_value"], "anti")
        )
        table.merge(changed_rows, changed_rows.select("object_id"), materialized=True)
    # Count from the table to include rows written by an earlier attempt that failed before here.
    if changed_count := table.read_after(load_no - 1).count():
        cursor_store.save({DELIVERIES.name: replace(cursor, load_no=load_no)})
    run_detail(warehouse, [schema.FCT_ORDER_DELIVERY])
    run_marts(warehouse, [COURIER_LEDGER], terms)
    return changed_count
