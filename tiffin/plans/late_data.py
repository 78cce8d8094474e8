"""Jobs for late-arriving data: rows with missing parents and late dimension versions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tiffin.model.catalog import get_restaurant_documents, get_restaurant_versions
from tiffin.model.deliveries import get_courier_records, get_delivery_records
from tiffin.model.orders import IS_FINISHED, current_orders, get_order_states
from tiffin.operators.as_of import join_as_of
from tiffin.operators.dedupe import first_per_key
from tiffin.operators.history import find_affected_rows
from tiffin.operators.joins import (
    filter_to_scope,
    mark_missing_parents,
    split_ready_and_pending,
    union_all,
)
from tiffin.plans.warehouse import Warehouse
from tiffin.session import run_concurrently
from tiffin.sources.feeds import (
    COURIERS,
    DELIVERIES,
    ORDERS,
    RESTAURANTS,
    Feeds,
    read_feeds,
)
from tiffin.sources.increments import MID_FEBRUARY, MID_MARCH, split_into_batches
from tiffin.storage.folders import materialize, scratch_space
from tiffin.storage.tables import SINGLE_PARTITION, Partitioning, TableSpec, by_month

_DELIVERY_DDL = (
    "delivery_id string, order_id string, courier_id string, arrived_load int"
)

PENDING_DELIVERIES = TableSpec(
    "gate/pending_deliveries",
    _DELIVERY_DDL,
    ("delivery_id",),
    Partitioning("arrived_load"),
)
RELEASED_DELIVERIES = TableSpec(
    "gate/released_deliveries",
    f"{_DELIVERY_DDL}, released_load int",
    ("delivery_id",),
    Partitioning("released_load"),
)
_SEEN_ORDERS = TableSpec(
    "gate/orders", "order_id string", ("order_id",), SINGLE_PARTITION
)
_SEEN_COURIERS = TableSpec(
    "gate/couriers", "courier_id string", ("courier_id",), SINGLE_PARTITION
)

ORDER_VERSIONS = TableSpec(
    "restatement/order_versions",
    """order_key string, restaurant_id string, update_ts timestamp_ntz, active_from timestamp_ntz,
    restaurant_name string""",
    key=("order_key",),
    partitioning=by_month("update_ts"),
)


def _with_missing_parents(warehouse: Warehouse, deliveries: DataFrame) -> DataFrame:
    parents = {
        "order": warehouse[_SEEN_ORDERS].read(),
        "courier": warehouse[_SEEN_COURIERS].read(),
    }
    return mark_missing_parents(deliveries, parents)


def release_deliveries(warehouse: Warehouse, batch: Feeds, load_no: int) -> None:
    """Release new and pending deliveries whose finished order and courier have both arrived.

    Released rows are written before the pending table is replaced and are never reprocessed, so
    a failure between the two writes neither loses nor duplicates a delivery.
    """
    orders = (
        get_order_states(batch[ORDERS])
        .filter(IS_FINISHED)
        .selectExpr("order_key AS order_id")
    )
    couriers = get_courier_records(batch[COURIERS]).select("courier_id")
    insert_jobs = [
        partial(warehouse[_SEEN_ORDERS].insert_new, orders.distinct()),
        partial(warehouse[_SEEN_COURIERS].insert_new, couriers.distinct()),
    ]
    run_concurrently(warehouse.spark, insert_jobs)

    incoming = get_delivery_records(batch[DELIVERIES]).selectExpr(
        "delivery_id",
        "order_key AS order_id",
        "courier_id",
        f"{load_no:d} AS arrived_load",
        "seq",
    )
    records = union_all(
        [warehouse[PENDING_DELIVERIES].read(), incoming], fill_missing=True
    )
    deduplicated = first_per_key(
        records, ["delivery_id"], ["arrived_load", "seq"]
    ).drop("seq")
    unreleased = deduplicated.join(
        warehouse[RELEASED_DELIVERIES].read(), "delivery_id", "left_anti"
    )
    with scratch_space(warehouse.spark):
        ready, pending = split_ready_and_pending(
            _with_missing_parents(warehouse, unreleased)
        )
        warehouse[RELEASED_DELIVERIES].append(
            ready.withColumn("released_load", lit(load_no))
        )
        warehouse[PENDING_DELIVERIES].merge(pending, scope=None, materialized=True)


def delivery_hold_and_retry(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cuts: Sequence[datetime] = (MID_FEBRUARY, MID_MARCH),
) -> DataFrame:
    """Return each delivery's arrival load and either its release load or its missing parents."""
    warehouse = Warehouse.at(spark, output)
    feeds = read_feeds(spark, source, (DELIVERIES, ORDERS, COURIERS))
    for load_no, batch in enumerate(split_into_batches(feeds, cuts), start=1):
        release_deliveries(warehouse, batch, load_no)
    pending = _with_missing_parents(
        warehouse, warehouse[PENDING_DELIVERIES].read()
    ).withColumn(
        "waiting_for", expr("IF(size(waiting_for) > 1, 'both', waiting_for[0])")
    )
    return union_all(
        [warehouse[RELEASED_DELIVERIES].read(), pending], fill_missing=True
    )


def _join_restaurant_versions(orders: DataFrame, documents: DataFrame) -> DataFrame:
    versions = get_restaurant_versions(documents).drop("menu", "source_seq")
    return join_as_of(orders, versions, "restaurant_id", "update_ts").dropna(
        subset="active_from"
    )


def restate_orders(
    warehouse: Warehouse, documents: DataFrame, new_documents: DataFrame
) -> DataFrame:
    """Restate stored orders against the versions in ``new_documents`` and return the changes.

    ``documents`` contains all restaurant documents, old and new. Only orders that a new document
    may affect are rejoined, and only those whose result changes are written.
    """
    existing = warehouse[ORDER_VERSIONS].read()
    affected = find_affected_rows(
        existing, new_documents, "restaurant_id", "update_ts", "active_from"
    )
    previous = affected.withColumnsRenamed(
        {"active_from": "old_active_from", "restaurant_name": "old_name"}
    )
    joined = _join_restaurant_versions(
        previous,
        filter_to_scope(documents, new_documents.select("restaurant_id").distinct()),
    )
    restated = materialize(
        joined.filter("old_active_from <> active_from OR old_name <> restaurant_name")
    )
    warehouse[ORDER_VERSIONS].merge(
        restated, restated.select("order_key"), materialized=True
    )
    return restated.selectExpr(
        "order_key",
        "restaurant_id",
        "old_active_from",
        "active_from AS new_active_from",
        "old_name",
        "restaurant_name AS new_name",
    )


def late_version_restatement(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cut: datetime = MID_FEBRUARY,
) -> DataFrame:
    """Load the finished orders as of ``cut``, then restate them with later restaurant versions."""
    warehouse = Warehouse.at(spark, output)
    feeds = read_feeds(spark, source, (ORDERS, RESTAURANTS))
    initial_batch, late_batch = split_into_batches(feeds, [cut])
    finished = current_orders(initial_batch[ORDERS]).filter(IS_FINISHED)
    orders = finished.select("order_key", "restaurant_id", "update_ts")
    warehouse[ORDER_VERSIONS].upsert(
        _join_restaurant_versions(
            orders, get_restaurant_documents(initial_batch[RESTAURANTS])
        )
    )
    return restate_orders(
        warehouse,
        get_restaurant_documents(feeds[RESTAURANTS]),
        get_restaurant_documents(late_batch[RESTAURANTS]),
    )
