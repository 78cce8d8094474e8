"""Orders and the users who place them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, col, posexplode

from tiffin.functions.money import sum_line_items
from tiffin.operators.dedupe import latest_per_key
from tiffin.operators.joins import lookup
from tiffin.sources.feeds import ORDERS, RESTAURANTS, USERS

# A document's latest state is chosen by update time, with ties broken by ingestion order.
DOCUMENT_VERSION_COLUMNS = ("update_ts", "seq")

# Finished orders are loaded into the dimensions; only closed orders are payable.
IS_FINISHED = "final_status IN ('CLOSED', 'CANCELLED')"
IS_CLOSED = "final_status = 'CLOSED'"

ITEMS_SCHEMA = "array<struct<product_id: string, price: decimal(14,2), quantity: int>>"


def flatten_orders(documents: DataFrame) -> DataFrame:
    """Flatten valid order documents, extracting nested ids into top-level columns.

    ``items`` holds each item's ``product_id``, ``price`` and ``quantity``. ``order_sum`` is the
    sum of price times quantity, or null for an order without items.
    """
    ids, prices, quantities = (
        col(f"order_items.{field}") for field in ("id", "price", "quantity")
    )
    flattened = documents.withColumns(
        {
            "order_key": col("order_id"),
            "restaurant_id": col("restaurant.id"),
            "user_id": col("order_user.id"),
            "items": arrays_zip(ids, prices, quantities).cast(ITEMS_SCHEMA),
            "order_sum": sum_line_items(prices, quantities),
        }
    )
    return flattened.drop("order_id", "restaurant", "order_user", "order_items")


def get_order_states(order_feed: DataFrame) -> DataFrame:
    """Return all valid states of each order, flattened."""
    return flatten_orders(ORDERS.sound(order_feed))


def current_orders(
    order_feed: DataFrame, key: Sequence[Column | str] = ("order_key",)
) -> DataFrame:
    """Return the latest valid state of each order, regardless of status.

    ``key`` can be built with ``hash_prefixed_key``.
    """
    return latest_per_key(get_order_states(order_feed), key, DOCUMENT_VERSION_COLUMNS)


def closed_orders(order_feed: DataFrame) -> DataFrame:
    """Return orders whose latest state is CLOSED, which excludes those cancelled after closing."""
    return current_orders(order_feed).filter(IS_CLOSED)


def filter_payable_orders(orders: DataFrame) -> DataFrame:
    """Keep closed orders that have at least one item."""
    return orders.filter(IS_CLOSED).filter("order_sum IS NOT NULL")


def order_items(orders: DataFrame) -> DataFrame:
    """Return one row per item, with its position ``item_no`` and the order's columns."""
    items = orders.select("*", posexplode("items").alias("item_no", "item"))
    return items.select("*", "item.*").drop("items", "item")


def current_users(user_feed: DataFrame) -> DataFrame:
    """Return each user's latest valid state: ``user_id``, ``user_name`` and ``user_login``."""
    users = latest_per_key(
        USERS.sound(user_feed), ["user_id"], DOCUMENT_VERSION_COLUMNS
    )
    return users.selectExpr("user_id", "name AS user_name", "login AS user_login")


def valid_user_ids(user_feed: DataFrame) -> DataFrame:
    """Return the distinct ``user_id`` values with at least one valid record."""
    return USERS.sound(user_feed).select("user_id").distinct()


def valid_restaurant_ids(restaurant_feed: DataFrame) -> DataFrame:
    """Return the distinct ``restaurant_id`` values with at least one valid record."""
    return RESTAURANTS.sound(restaurant_feed).select("restaurant_id").distinct()


def filter_by_user_and_restaurant(
    orders: DataFrame, users: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Keep orders that have a match in both ``users`` and ``restaurants``."""
    return lookup(
        lookup(orders, restaurants, "restaurant_id", "semi"), users, "user_id", "semi"
    )
