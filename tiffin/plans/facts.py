"""The two fact loads. Each replaces all fact rows for the orders a batch may have changed."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tiffin.functions.keys import surrogate_id
from tiffin.functions.times import truncate_to_second
from tiffin.marts.ledger import with_courier_month
from tiffin.marts.settlement import with_restaurant_day
from tiffin.model.bonuses import extract_bonus_lines_with_digest
from tiffin.model.sales import SALE_DEPENDENCY_RULES, build_product_sales
from tiffin.operators.history import find_affected_rows
from tiffin.operators.joins import (
    filter_to_scope,
    find_unblocked_rows,
    split_ready_and_pending,
)
from tiffin.operators.rules import violated_rules
from tiffin.plans import schema
from tiffin.plans.dimensions import (
    changed_product_versions,
    read_staged_orders,
    write_ready_and_pending,
    read_product_history,
)
from tiffin.plans.loads import Load
from tiffin.storage.folders import materialize


def delivered_orders_of(facts: DataFrame) -> DataFrame:
    """Map stored delivery facts to the ledger mart's input schema."""
    return with_courier_month(
        facts.selectExpr(
            "courier_key AS courier_id",
            "order_ts AS order_date",
            "order_sum",
            "rate",
            "tip_sum",
        )
    )


def sales_of(facts: DataFrame) -> DataFrame:
    """Map stored sales facts to the settlement mart's input schema."""
    return with_restaurant_day(
        facts.withColumnsRenamed(
            {"restaurant_key": "restaurant_id", "order_ts": "order_date"}
        )
    )


def load_order_deliveries(load: Load) -> None:
    """Load the total, rating and tip of every closed order that has items and a delivery."""
    scope = load.noted(schema.CHANGED_DELIVERIES)
    days = load.order_days(
        filter_to_scope(load.read(schema.DM_ORDERS), scope).select("order_ts")
    )
    orders_table = load.warehouse[schema.DM_ORDERS]
    orders = filter_to_scope(orders_table.read(orders_table.partitions_on(days)), scope)
    payable_orders = orders.filter(
        "order_status = 'CLOSED' AND order_sum IS NOT NULL"
    ).select("order_key", "restaurant_id", "order_sum", "order_ts")
    deliveries = filter_to_scope(load.read(schema.DM_DELIVERIES), scope).select(
        "order_key", "courier_key", "rate", "tip_sum"
    )
    # The timestamp, delivery and fact rows all share the order's surrogate key.
    id_columns = ("id", "order_id", "order_timestamp_id", "delivery_id")
    surrogate_keys = dict.fromkeys(id_columns, surrogate_id("order_key"))
    # Force a sort-merge join: Spark underestimates the size of a few columns from a table with many
    # id columns and would broadcast too many rows.
    joined = payable_orders.join(deliveries.hint("merge"), "order_key")
    facts = joined.withColumns(
        {**surrogate_keys, "courier_id": surrogate_id("courier_key")}
    )
    table = schema.FCT_ORDER_DELIVERY
    stale_groups = schema.STALE_COURIER_MONTHS
    write = load.prepare_facts(
        table, facts, scope, stale_groups, delivered_orders_of, days
    )
    write()


def load_bonus_lines(load: Load) -> None:
    """Explode newly staged transactions into bonus lines, ignoring replays of any earlier event."""
    add_bonus_lines(load, load.new_rows(schema.STG_EVENTS))


def add_bonus_lines(load: Load, events: DataFrame) -> None:
    """Insert new bonus lines from valid outbox rows.

    A replay has the original event's timestamp, so deduplication only needs the batch's partitions.
    """
    table = load.warehouse[schema.BONUS_LINES]
    lines = extract_bonus_lines_with_digest(events, few_replays=True)
    table.insert_new(lines, None if load.is_first else table.partitions_of(events))


def _sales_refresh_keys(load: Load) -> Iterator[DataFrame]:
    """Yield orders that changed, have new bonus lines, or are affected by product changes."""
    changed_versions = materialize(changed_product_versions(load))
    yield load.new_rows(schema.CHANGED_ORDERS)
    yield load.new_rows(schema.BONUS_LINES)
    pending = load.read(schema.PENDING_ITEMS)
    yield find_unblocked_rows(
        pending, "product", changed_versions.select("product_id").distinct()
    )
    yield find_affected_rows(
        load.restatable(schema.FCT_PRODUCT_SALES, changed_versions),
        changed_versions.withColumnRenamed("product_id", "product_key"),
        "product_key",
        "update_ts",
        "product_active_from",
    )


def load_product_sales(load: Load) -> None:
    """Load the line items of each closed order with their product version and bonuses.

    Items whose bonus line or product has not arrived go to the pending table and are retried.
    """
    scope = load.scope(schema.CHANGED_SALES, _sales_refresh_keys)
    staged = read_staged_orders(load, scope)
    days = load.order_days(staged.select("order_date"))
    # Every finished order is either in the dimension or pending, so anti-join against the much
    # smaller pending table.
    orders = staged.join(load.read(schema.PENDING_ORDERS), "order_key", "anti")
    lines = filter_to_scope(load.read(schema.BONUS_LINES), scope)
    sales = build_product_sales(orders, lines, read_product_history(load))
    ready, pending = split_ready_and_pending(
        sales.withColumn("waiting_for", violated_rules(SALE_DEPENDENCY_RULES))
    )
    facts = ready.withColumns(
        {
            "id": surrogate_id("order_key", "product_id"),
            "product_key": col("product_id"),
            "product_id": surrogate_id("product_id", "product_active_from"),
            "order_id": surrogate_id("order_key"),
            "restaurant_key": col("restaurant_id"),
            "order_ts": truncate_to_second("order_date"),
            "predates_version": col("update_ts") < col("product_active_from"),
        }
    ).select(*schema.FCT_PRODUCT_SALES.schema.names)
    table = schema.FCT_PRODUCT_SALES
    stale_groups = schema.STALE_RESTAURANT_DAYS
    prepare = partial(
        load.prepare_facts,
        table,
        facts,
        scope,
        stale_groups,
        sales_of,
        days,
        materialized=True,
    )
    write_ready_and_pending(load, prepare, schema.PENDING_ITEMS, pending, scope)
