"""Reports on menu and price history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tiffin.functions.times import at
from tiffin.model.catalog import (
    explode_menu_entries,
    build_product_catalog,
    get_restaurant_documents,
    get_restaurant_versions,
)
from tiffin.model.orders import closed_orders, order_items
from tiffin.operators.as_of import join_as_of
from tiffin.operators.dedupe import latest_per_key
from tiffin.operators.history import (
    merge_unchanged_versions,
    snapshot_changes,
    with_next_time,
)
from tiffin.operators.joins import lookup
from tiffin.sources.feeds import ORDERS, RESTAURANTS
from tiffin.sources.increments import MID_FEBRUARY
from tiffin.storage.folders import materialize


def catalog_as_of(
    spark: SparkSession, source: str, moment: datetime = MID_FEBRUARY
) -> DataFrame:
    """Return the catalog as of ``moment``, flagging the products that were still on a menu."""
    documents = get_restaurant_documents(RESTAURANTS.read(spark, source))
    versions = get_restaurant_versions(
        documents.filter(col("active_from") <= at(moment))
    )
    products = latest_per_key(
        explode_menu_entries(versions.drop("restaurant_name")),
        ["product_id"],
        ["active_from", "source_seq", "entry_no"],
    )
    restaurants = latest_per_key(
        versions, ["restaurant_id"], ["active_from"]
    ).selectExpr("restaurant_id", "restaurant_name", "active_from AS menu_from")
    # Each menu starts a new version of every product it lists, so a product is on the
    # restaurant's latest menu only if their start timestamps match.
    return lookup(products, restaurants, "restaurant_id").selectExpr(
        "product_id",
        "product_name",
        "product_price",
        "restaurant_id",
        "restaurant_name",
        "active_from",
        "active_from = menu_from AS on_menu",
    )


def item_price_audit(spark: SparkSession, source: str) -> DataFrame:
    """Return sold items whose price does not match the menu price at order time."""
    items = order_items(closed_orders(ORDERS.read(spark, source))).select(
        "order_key", "item_no", "product_id", "price", "order_date"
    )
    price_history = build_product_catalog(RESTAURANTS.read(spark, source)).selectExpr(
        "product_id", "active_from", "product_price AS menu_price"
    )
    price = col("price")
    menu_price = col("menu_price")
    is_effective = col("active_from") <= col("order_date")
    finding = (
        when(menu_price.isNull(), "unknown_product")
        .when(~is_effective, "not_yet_listed")
        .when(price > menu_price, "above_menu")
        .when(price < menu_price, "below_menu")
    )
    audited_items = join_as_of(items, price_history, "product_id", "order_date").select(
        "order_key",
        "item_no",
        "product_id",
        price,
        when(is_effective, menu_price).alias("menu_price"),
        finding.alias("finding"),
    )
    return audited_items.dropna(subset="finding")


def menu_change_log(spark: SparkSession, source: str) -> DataFrame:
    """Return the products added, removed, repriced or renamed in each menu version."""
    versions = get_restaurant_versions(
        get_restaurant_documents(RESTAURANTS.read(spark, source))
    )
    menus = versions.selectExpr("restaurant_id", "active_from AS taken_at", "menu")
    entries = explode_menu_entries(
        with_next_time(menus, ["restaurant_id"], "taken_at", "next_at")
    )
    changes = snapshot_changes(
        entries,
        ["restaurant_id", "product_id"],
        ["product_name", "product_price"],
        "entry_no",
    )
    old_price = col("old.product_price")
    new_price = col("new.product_price")
    change_type = (
        when(old_price.isNull(), "added")
        .when(new_price.isNull(), "removed")
        .when(old_price != new_price, "repriced")
        .otherwise("renamed")
    )
    return changes.select(
        "restaurant_id",
        "changed_at",
        "product_id",
        change_type.alias("change"),
        old_price.alias("old_price"),
        new_price.alias("new_price"),
    )


def product_history_compaction(spark: SparkSession, source: str) -> DataFrame:
    """Merge consecutive product versions that have the same restaurant, name and price."""
    tracked_columns = ["restaurant_id", "product_name", "product_price"]
    versions = materialize(build_product_catalog(RESTAURANTS.read(spark, source)))
    return merge_unchanged_versions(versions, ["product_id"], tracked_columns).select(
        "product_id", "active_from", "active_to", *tracked_columns, "versions_merged"
    )
