"""The seven dimension loads. Each reads staged JSON and incrementally updates one table.

Surrogate keys do not compress, so joins use business keys and surrogate keys are added last.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tiffin.functions.keys import surrogate_id
from tiffin.functions.times import calendar_parts, truncate_to_second
from tiffin.model.catalog import (
    flatten_restaurants,
    explode_menu_entries,
    get_product_versions,
    get_restaurant_versions,
)
from tiffin.model.deliveries import get_latest_delivery_per_order
from tiffin.model.orders import IS_FINISHED, flatten_orders
from tiffin.operators.as_of import join_as_of
from tiffin.operators.history import close_intervals, merge_versions, find_affected_rows
from tiffin.operators.joins import (
    filter_to_scope,
    lookup,
    find_unblocked_rows,
    split_ready_and_pending,
)
from tiffin.operators.rules import violated_rules, not_null
from tiffin.plans import schema
from tiffin.plans.loads import Load
from tiffin.session import run_concurrently
from tiffin.sources.documents import parse_documents
from tiffin.sources.feeds import COURIERS, DELIVERIES, ORDERS, RESTAURANTS, USERS
from tiffin.storage.folders import materialize
from tiffin.storage.tables import TableSpec, Write

# Referential integrity rules. The name of a violated rule identifies the missing parent.
_ORDER_DEPENDENCY_RULES = (
    not_null("user", "has_user"),
    not_null("restaurant", "active_from"),
)
_DELIVERY_DEPENDENCY_RULES = (
    not_null("order", "has_order"),
    not_null("courier", "has_courier"),
)


def load_users(load: Load) -> None:
    """Upsert users, overwriting the name and login on change (SCD Type 1)."""
    staged = load.new_rows(schema.STG_USERS)
    users = parse_documents(USERS, staged, "object_value", ["name", "login"])
    load.warehouse[schema.DM_USERS].upsert(
        users.selectExpr(
            "id", "object_id AS user_id", "name AS user_name", "login AS user_login"
        )
    )


def load_couriers(load: Load) -> None:
    """Insert new couriers, reading from the journal to keep the original name (SCD Type 0)."""
    records = load.new_rows(schema.COURIER_JOURNAL).withColumnRenamed(
        "object_value", "payload"
    )
    load.warehouse[schema.DM_COURIERS].upsert(
        COURIERS.typed(records).selectExpr(
            "id", "object_id AS courier_id", "name AS courier_name", "source_seq"
        )
    )


def _restaurant_documents(envelopes: DataFrame) -> DataFrame:
    documents = parse_documents(
        RESTAURANTS, envelopes, "object_value", ["name", "menu"]
    )
    return flatten_restaurants(
        documents.withColumnsRenamed(
            {"object_id": "restaurant_id", "source_seq": "seq"}
        )
    )


def load_restaurants(load: Load) -> None:
    """Merge new restaurant documents into the SCD Type 2 history of the affected restaurants."""
    table = load.warehouse[schema.DM_RESTAURANTS]
    documents = _restaurant_documents(load.new_rows(schema.RESTAURANT_JOURNAL))
    changes = materialize(documents.drop("menu"))
    history = merge_versions(table.read(), changes, ["restaurant_id"], "source_seq")
    table.amend(
        history.withColumn("id", surrogate_id("restaurant_id", "active_from")),
        scope=changes.select("restaurant_id").distinct(),
    )


def changed_product_versions(load: Load) -> DataFrame:
    """Return ``product_id`` and ``active_from`` for versions added or removed by new documents."""
    version_keys = (
        load.new_rows(schema.RESTAURANT_JOURNAL)
        .select("object_id", "update_ts")
        .distinct()
    )
    new_and_replaced = filter_to_scope(
        load.read(schema.RESTAURANT_JOURNAL), version_keys
    )
    entries = explode_menu_entries(_restaurant_documents(new_and_replaced))
    return entries.select("product_id", "active_from").distinct()


def load_products(load: Load) -> None:
    """Merge new menus into the product history, linking each version to its restaurant version.

    A changed version is recomputed from all documents with the same effective timestamp: when a
    document is replaced, another restaurant's entry for that product and timestamp may apply.
    """
    table = load.warehouse[schema.DM_PRODUCTS]
    journal = load.read(schema.RESTAURANT_JOURNAL)
    if load.is_first:
        product_ids = None
        versions = get_product_versions(
            get_restaurant_versions(_restaurant_documents(journal))
        )
    else:
        changed = materialize(changed_product_versions(load))
        product_ids = changed.select("product_id").distinct()
        candidates = filter_to_scope(
            journal, changed.selectExpr("active_from AS update_ts").distinct()
        )
        recomputed = get_product_versions(
            get_restaurant_versions(_restaurant_documents(candidates))
        )
        existing = filter_to_scope(read_product_history(load), product_ids).select(
            *recomputed.columns
        )
        unchanged = existing.join(changed, changed.columns, "left_anti")
        versions = unchanged.unionByName(filter_to_scope(recomputed, changed))
    history = close_intervals(
        materialize(versions, compact=True), ["product_id"]
    ).withColumns(
        {
            "id": surrogate_id("product_id", "active_from"),
            "restaurant_key": col("restaurant_id"),
            "restaurant_id": surrogate_id("restaurant_id", "active_from"),
        }
    )
    load.await_parents()
    table.amend(history, product_ids)


def read_product_history(load: Load) -> DataFrame:
    """Read the product history with the restaurant's business key as ``restaurant_id``."""
    return load.read(schema.DM_PRODUCTS).withColumn(
        "restaurant_id", col("restaurant_key")
    )


def _newly_staged_ids(load: Load, spec: TableSpec, key: str) -> DataFrame:
    """Return the object ids of newly staged rows, aliased as ``key``."""
    return load.new_rows(spec).select(col("object_id").alias(key))


def parse_staged_orders(envelopes: DataFrame) -> DataFrame:
    """Parse and flatten staged orders, keeping the fields used by dimensions and facts."""
    fields = ["order_date", "final_status", "restaurant", "order_user", "order_items"]
    renamed = envelopes.withColumnRenamed("object_id", "order_id")
    documents = parse_documents(ORDERS, renamed, "object_value", fields)
    return flatten_orders(documents.select("order_id", "update_ts", *fields))


def load_timestamps(load: Load) -> None:
    """Load one row of calendar fields per finished order, keyed by the order's surrogate key.

    The previous dates of changed orders are looked up once here and logged for the order dimension
    and both fact tables, so all four merges can prune to the affected partitions.
    """
    table = load.warehouse[schema.DM_TIMESTAMPS]
    scope = _newly_staged_ids(load, schema.STG_ORDERS, "order_key")
    load.scope(schema.VACATED_DAYS, lambda _: [filter_to_scope(table.read(), scope)])
    finished = load.new_orders().filter(IS_FINISHED)
    timestamps = finished.select(
        surrogate_id("order_key").alias("id"),
        "order_key",
        truncate_to_second("order_date").alias("ts"),
        *calendar_parts(col("order_date")),
    )
    partitions = table.partitions_on(load.order_days(timestamps.select("ts")))
    table.merge(timestamps, scope, materialized=True, among=partitions)


def read_staged_orders(load: Load, scope: DataFrame | None) -> DataFrame:
    """Read the staged orders in ``scope``, which must include all new orders.

    New orders are already parsed, so only older ones are parsed here.
    """
    if scope is None:
        return load.new_orders()
    object_ids = scope.toDF("object_id")
    table = load.warehouse[schema.STG_ORDERS]
    is_old = col("load_no") <= load.after
    old_orders = materialize(parse_staged_orders(table.fetch(object_ids, is_old)))
    return load.new_orders().unionByName(old_orders)


def _orders_to_resolve(load: Load) -> Iterator[DataFrame]:
    """Yield orders that changed, were unblocked, or are affected by new restaurant versions."""
    yield _newly_staged_ids(load, schema.STG_ORDERS, "order_key")
    pending = load.read(schema.PENDING_ORDERS)
    yield find_unblocked_rows(
        pending, "user", _newly_staged_ids(load, schema.STG_USERS, "user_id")
    )
    restaurant_ids = _newly_staged_ids(load, schema.STG_RESTAURANTS, "restaurant_id")
    yield find_unblocked_rows(pending, "restaurant", restaurant_ids)
    versions = load.new_rows(schema.RESTAURANT_JOURNAL).selectExpr(
        "object_id AS restaurant_key", "update_ts AS active_from"
    )
    candidates = load.restatable(schema.DM_ORDERS, versions)
    yield find_affected_rows(
        candidates, versions, "restaurant_key", "update_ts", "restaurant_active_from"
    )


def load_orders(load: Load) -> None:
    """Link each finished order to its user, timestamp and restaurant version as of ``update_ts``.

    Orders whose user or restaurant has not arrived go to the pending table and are retried.
    """
    scope = load.scope(schema.CHANGED_ORDERS, _orders_to_resolve)
    table = load.warehouse[schema.DM_ORDERS]
    staged = read_staged_orders(load, scope)
    partitions = table.partitions_on(load.order_days(staged.select("order_date")))
    orders = staged.filter(IS_FINISHED).drop("items")
    users = load.read(schema.DM_USERS)
    restaurants = load.read(schema.DM_RESTAURANTS)
    joined = join_as_of(
        lookup(
            orders, users.selectExpr("user_id", "true AS has_user"), "user_id", "left"
        ),
        restaurants.select("restaurant_id", "active_from"),
        "restaurant_id",
        "update_ts",
    )
    ready, pending = split_ready_and_pending(
        joined.withColumn("waiting_for", violated_rules(_ORDER_DEPENDENCY_RULES))
    )
    derived_columns = {
        "id": surrogate_id("order_key"),
        "user_ref": surrogate_id("user_id"),
        "restaurant_ref": surrogate_id("restaurant_id", "active_from"),
        "order_ts": truncate_to_second("order_date"),
    }
    updates = ready.withColumns(derived_columns).selectExpr(
        "id",
        "user_ref AS user_id",
        "restaurant_ref AS restaurant_id",
        "id AS timestamp_id",
        "order_key",
        "final_status AS order_status",
        "order_ts",
        "update_ts",
        "order_sum",
        "restaurant_id AS restaurant_key",
        "active_from AS restaurant_active_from",
        "update_ts < active_from AS predates_version",
    )
    prepare = partial(table.prepare_merge, updates, scope, partitions)
    write_ready_and_pending(load, prepare, schema.PENDING_ORDERS, pending, scope)


def _delivery_refresh_keys(load: Load) -> Iterator[DataFrame]:
    """Yield orders that changed, gained or lost a delivery, or whose missing courier arrived."""
    changed = load.new_rows(schema.STG_DELIVERIES).withColumnRenamed(
        "object_id", "delivery_id"
    )
    pending = load.read(schema.PENDING_DM_DELIVERIES)
    yield load.new_rows(schema.CHANGED_ORDERS)
    yield changed
    yield filter_to_scope(
        load.read(schema.DM_DELIVERIES), changed.select("delivery_id")
    )
    yield filter_to_scope(pending, changed.select("delivery_id"))
    yield find_unblocked_rows(
        pending, "courier", _newly_staged_ids(load, schema.STG_COURIERS, "courier_id")
    )


def _read_staged_deliveries(load: Load, scope: DataFrame | None) -> DataFrame:
    """Read the staged deliveries in ``scope``, which must include all new deliveries.

    Only older deliveries are looked up by key.
    """
    table = load.warehouse[schema.STG_DELIVERIES]
    if scope is None:
        return table.read()
    old_deliveries = table.fetch(scope, col("load_no") <= load.after)
    return load.new_rows(schema.STG_DELIVERIES).unionByName(old_deliveries)


def load_deliveries(load: Load) -> None:
    """Link deliveries to their order and courier, keeping the latest delivery per order.

    Deliveries whose order or courier has not arrived go to the pending table and are retried.
    A pending delivery never supersedes another delivery.
    """
    scope = load.scope(schema.CHANGED_DELIVERIES, _delivery_refresh_keys)
    staged = _read_staged_deliveries(load, scope)
    deliveries = DELIVERIES.typed(
        staged.selectExpr("order_key", "object_value AS payload")
    ).select(
        "order_key",
        "delivery_id",
        "courier_id",
        "address",
        "delivery_ts",
        "rate",
        "tip_sum",
    )
    if not load.is_first:
        # Materialize to parse while orders are still loading and give the joins size statistics.
        deliveries = materialize(deliveries, compact=True)
    couriers = load.read(schema.DM_COURIERS).selectExpr(
        "courier_id", "true AS has_courier"
    )
    orders = filter_to_scope(load.read(schema.DM_ORDERS), scope)
    # Force a sort-merge join: Spark underestimates the size of one column from a table with many
    # id columns and would broadcast millions of keys.
    orders = orders.selectExpr("order_key", "true AS has_order").hint("merge")
    joined = lookup(
        lookup(deliveries, couriers, "courier_id", "left"), orders, "order_key", "left"
    )
    ready, pending = split_ready_and_pending(
        joined.withColumn("waiting_for", violated_rules(_DELIVERY_DEPENDENCY_RULES))
    )
    surrogate_keys = {
        "order_ref": surrogate_id("order_key"),
        "courier_ref": surrogate_id("courier_id"),
    }
    latest_deliveries = get_latest_delivery_per_order(ready).withColumns(surrogate_keys)
    updates = latest_deliveries.selectExpr(
        "order_ref AS id",
        "delivery_id",
        "courier_ref AS courier_id",
        "order_ref AS order_id",
        "address",
        "delivery_ts",
        "rate",
        "tip_sum",
        "order_key",
        "courier_id AS courier_key",
    )
    prepare = partial(
        load.warehouse[schema.DM_DELIVERIES].prepare_merge, updates, scope
    )
    write_ready_and_pending(load, prepare, schema.PENDING_DM_DELIVERIES, pending, scope)


def write_ready_and_pending(
    load: Load,
    prepare_ready: Callable[[], Write],
    pending_spec: TableSpec,
    pending: DataFrame,
    scope: DataFrame | None,
) -> None:
    """Merge ready and pending rows concurrently. Only the final writes wait for upstream loads."""

    def prepare_and_write(prepare: Callable[[], Write]) -> None:
        write = prepare()
        load.await_parents()
        write()

    prepare_pending = partial(
        load.warehouse[pending_spec].prepare_merge, pending, scope
    )
    jobs = [
        partial(prepare_and_write, prepare_ready),
        partial(prepare_and_write, prepare_pending),
    ]
    run_concurrently(load.warehouse.spark, jobs)
