"""Jobs that catch uniqueness, foreign key and table rule violations before they reach consumers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, lit

from tiffin.marts.settlement import (
    SETTLEMENT_REPORT,
    SETTLEMENT_SOURCES,
    settlement_from_feeds,
)
from tiffin.model.bonuses import extract_outbox_bonus_lines
from tiffin.model.catalog import (
    get_latest_restaurants,
    explode_menu_entries,
    get_restaurant_documents,
    get_restaurant_versions,
)
from tiffin.model.deliveries import get_courier_records, get_current_deliveries
from tiffin.model.orders import current_orders, valid_user_ids, order_items
from tiffin.operators.dedupe import latest_per_key
from tiffin.operators.joins import union_all
from tiffin.operators.rules import (
    Rule,
    find_duplicate_keys,
    missing_parents,
    violations,
)
from tiffin.sources import feeds
from tiffin.sources.feeds import read_feeds
from tiffin.storage.folders import materialize_all


def check_unique_keys(spark: SparkSession, source: str) -> DataFrame:
    """List duplicate values of keys that the warehouse expects to be unique."""
    ranks = feeds.RANKS.sound(feeds.RANKS.read(spark, source))
    members = feeds.MEMBERS.sound(feeds.MEMBERS.read(spark, source))
    menus = explode_menu_entries(
        get_latest_restaurants(feeds.RESTAURANTS.read(spark, source))
    )
    items = order_items(current_orders(feeds.ORDERS.read(spark, source)))
    unique_keys = {
        "delivery_order": (
            get_current_deliveries(feeds.DELIVERIES.read(spark, source)),
            "order_key",
        ),
        "bonus_user": (members, "order_user_id"),
        "rank_name": (ranks, "name"),
        "menu_product": (menus, "product_id"),
        "order_product": (items, "order_key || '/' || product_id"),
    }
    key_values = union_all(
        df.select(lit(name).alias("check_name"), expr(key_expr).alias("key_value"))
        for name, (df, key_expr) in unique_keys.items()
    )
    return find_duplicate_keys(key_values, ["check_name", "key_value"])


def check_references(spark: SparkSession, source: str) -> DataFrame:
    """List foreign key values that have no valid parent row in the owning system."""
    orders, deliveries = materialize_all(
        current_orders(feeds.ORDERS.read(spark, source)).selectExpr(
            "order_key", "user_id", "restaurant_id", "items.product_id AS products"
        ),
        get_current_deliveries(feeds.DELIVERIES.read(spark, source)).select(
            "order_key", "courier_id"
        ),
    )
    users = valid_user_ids(feeds.USERS.read(spark, source))
    restaurants = get_restaurant_versions(
        get_restaurant_documents(feeds.RESTAURANTS.read(spark, source))
    )
    couriers = get_courier_records(feeds.COURIERS.read(spark, source))
    bonus_lines = extract_outbox_bonus_lines(feeds.OUTBOX.read(spark, source))
    members = feeds.MEMBERS.sound(feeds.MEMBERS.read(spark, source))
    items = orders.select(explode("products").alias("product_id"))
    foreign_keys = {
        "order_user": (orders, users, "user_id"),
        "order_restaurant": (orders, restaurants, "restaurant_id"),
        "item_product": (items, explode_menu_entries(restaurants), "product_id"),
        "delivery_order": (deliveries, orders, "order_key"),
        "delivery_courier": (deliveries, couriers, "courier_id"),
        "bonus_order": (bonus_lines, orders, "order_key"),
        "member_user": (
            members.selectExpr("order_user_id AS user_id"),
            users,
            "user_id",
        ),
    }
    return union_all(
        missing_parents(children, parents, key).select(
            lit(name).alias("check_name"), col(key).alias("missing_key"), "child_rows"
        )
        for name, (children, parents, key) in foreign_keys.items()
    )


def settlement_rule_violations(
    spark: SparkSession, source: str, rules: Sequence[Rule] | None = None
) -> DataFrame:
    """List rule violations per daily settlement row, using the declared rules by default."""
    report = settlement_from_feeds(read_feeds(spark, source, SETTLEMENT_SOURCES))
    return violations(
        report, SETTLEMENT_REPORT.rules if rules is None else rules
    ).select(
        "restaurant_id",
        "settlement_date",
        "rule",
        "orders_total_sum",
        "restaurant_reward_sum",
    )


def restaurant_cross_source_dedupe(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate restaurants across both systems by exact name, preferring order system ids."""
    order_restaurants = get_latest_restaurants(feeds.RESTAURANTS.read(spark, source))
    valid = feeds.DELIVERY_RESTAURANTS.sound(
        feeds.DELIVERY_RESTAURANTS.read(spark, source)
    )
    delivery_restaurants = latest_per_key(valid, ["_id"], ["seq"])
    records = [
        order_restaurants.selectExpr(
            "restaurant_name", "restaurant_id AS order_system_id"
        ),
        delivery_restaurants.selectExpr(
            "name AS restaurant_name", "_id AS delivery_system_id"
        ),
    ]
    canonical_id = coalesce(F.min("order_system_id"), F.min("delivery_system_id"))
    return (
        union_all(records, fill_missing=True)
        .groupBy("restaurant_name")
        .agg(
            canonical_id.alias("restaurant_id"),
            count("order_system_id").alias("order_system_rows"),
            count("delivery_system_id").alias("delivery_system_rows"),
        )
    )
