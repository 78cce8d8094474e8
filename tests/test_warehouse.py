"""Test that incremental loads match a full load, regardless of batch boundaries or failures."""

from __future__ import annotations

import shutil
import threading

import pytest

from tests.sample_data import APRIL, DECEMBER, FEBRUARY, JANUARY, Sources
from tests.support import assert_same_rows, list_data_files, run_reference_sql
from tiffin.plans import schema
from tiffin.plans.detail_jobs import sales_fact_corrections
from tiffin.plans.late_data import (
    PENDING_DELIVERIES,
    RELEASED_DELIVERIES,
    release_deliveries,
)
from tiffin.plans.loads import Load
from tiffin.plans.order_tables import (
    ORDER_KEYS,
    ORDER_TOTALS,
    assign_order_ids,
    rewrite_order_months,
)
from tiffin.plans.staging import STAGED_SOURCES
from tiffin.plans.warehouse import Warehouse
from tiffin.sources.feeds import ORDERS, USERS, read_feeds
from tiffin.sources.increments import MID_MARCH, split_into_batches
from tiffin.storage.tables import Table


def expected_changes_after_mid_march(
    query_name: str, source_dir: str, key: list[int]
) -> list[tuple]:
    """Return (old row, new row, change type) per key by diffing two runs of the reference SQL."""
    before, after = (
        {
            tuple(row[index] for index in key): row
            for row in run_reference_sql(query_name, source_dir, cutoff)
        }
        for cutoff in (MID_MARCH, None)
    )
    changes = []
    for row_key in before.keys() | after.keys():
        old, new = before.get(row_key), after.get(row_key)
        change_type = "unchanged" if old == new else "updated"
        changes.append(
            (old, new, "inserted" if not old else "deleted" if not new else change_type)
        )
    return changes


def build_late_arriving_sources() -> Sources:
    """Build a January load plus a late-arriving row for each way stored rows can become stale."""
    late_arrival = {"fetched_at": APRIL}
    sources = Sources().parties()

    def add_sale(order_key: str, product_id: str = "p", **overrides: object) -> None:
        sources.order(order_key, [(product_id, 100, 1)], **overrides)
        sources.delivery(order_key).transaction(order_key, [(product_id, 0, 5)])

    add_sale("kept")
    add_sale("cancelled", order_date=DECEMBER)
    sources.order(
        "cancelled", final_status="CANCELLED", order_date=DECEMBER, **late_arrival
    )
    add_sale("reopened")
    sources.order("reopened", final_status="OPEN", **late_arrival)
    add_sale("redated")
    sources.order("redated", order_date=FEBRUARY, **late_arrival)
    add_sale("late user", user="new")
    sources.user("new", **late_arrival)
    add_sale("still held", user="new", restaurant="never")
    add_sale("late restaurant and product", "new", restaurant="new")
    add_sale("late product", "new")
    sources.restaurant("new", {"new": 1}, **late_arrival)
    sources.order("late courier").delivery("late courier", courier_id="new").courier(
        "new", **late_arrival
    )
    sources.order("late bonus").transaction("late bonus", event_ts=APRIL)
    sources.delivery("late order").transaction("late order").order(
        "late order", **late_arrival
    )
    add_sale("loses delivery")
    sources.delivery("kept", delivery_id="d-loses delivery", rate=1, **late_arrival)
    add_sale("taken over", "q")
    sources.restaurant("first", {"q": 1}).restaurant(
        "second", {"q": 1}, update_ts=JANUARY, **late_arrival
    )
    add_sale("renamed", "x", restaurant="replaced")
    add_sale("rival takes over", "y")
    add_sale("product vanishes", "z")
    sources.restaurant("rival", {"y": 1}).restaurant(
        "replaced", {"x": 1, "y": 1, "z": 1}
    )
    sources.restaurant("replaced", {"x": 1}, name="New name", **late_arrival)
    add_sale("older than its menu", "w", restaurant="young")
    sources.restaurant("young", {"w": 1}, update_ts=FEBRUARY)
    return sources.restaurant(
        "young", {"w": 1}, name="Newest", update_ts=APRIL, **late_arrival
    )


class SimulatedFailure(Exception):
    pass


def test_only_changed_month_partitions_are_rewritten(spark, tmp_path):
    sources = Sources().order("same", order_date=DECEMBER).order("moves")
    sources.order("stays", order_date=FEBRUARY)
    sources.order("same", order_date=DECEMBER, update_ts=APRIL, fetched_at=APRIL)
    sources.order("moves", order_date=FEBRUARY, update_ts=APRIL, fetched_at=APRIL)
    first_batch, second_batch = split_into_batches(
        read_feeds(spark, sources.write(tmp_path / "in"), [ORDERS]), [MID_MARCH]
    )
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    rewrite_order_months(Load(warehouse, 0, 1), first_batch[ORDERS])
    december_files = list_data_files(
        f"{warehouse[ORDER_TOTALS].location}/period=202312"
    )
    rewrite_order_months(Load(warehouse, 1, 2), second_batch[ORDERS])
    assert december_files and december_files < list_data_files(warehouse.root)
    order_months = warehouse[ORDER_TOTALS].read().select("order_key", "order_month")
    assert_same_rows(order_months, [("same", 12), ("moves", 2), ("stays", 2)])


def test_pending_delivery_is_released_exactly_once(spark, tmp_path):
    sources = (
        Sources()
        .courier()
        .delivery("late")
        .delivery("never")
        .order("late", fetched_at=APRIL)
    )
    feeds = read_feeds(spark, sources.write(tmp_path / "in"), STAGED_SOURCES)
    first_batch, second_batch = split_into_batches(feeds, [MID_MARCH])
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    for batch, load_no in [(first_batch, 1), (second_batch, 2), (feeds, 3)]:
        release_deliveries(warehouse, batch, load_no)
    assert_same_rows(
        warehouse[RELEASED_DELIVERIES].read(), [("d-late", "late", "c", 1, 2)]
    )
    assert_same_rows(
        warehouse[PENDING_DELIVERIES].read(), [("d-never", "never", "c", 1)]
    )


def test_order_id_collision_fails_load(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "out"))
    warehouse[ORDER_KEYS].append(
        spark.createDataFrame([("a", 1, 7), ("b", 1, 7)], ORDER_KEYS.columns)
    )
    with pytest.raises(ValueError, match="share the id 7"):
        assign_order_ids(
            warehouse, ORDERS.read(spark, Sources().order().write(tmp_path / "in")), 2
        )
