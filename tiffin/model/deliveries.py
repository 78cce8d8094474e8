"""Couriers and their deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from tiffin.model.orders import filter_payable_orders
from tiffin.operators.dedupe import first_per_key, latest_per_key
from tiffin.operators.joins import lookup
from tiffin.sources.feeds import COURIERS, DELIVERIES

# If an order has multiple deliveries, use the latest and break ties by delivery id.
DELIVERY_PRECEDENCE = ("delivery_ts", "delivery_id")

IS_LOW_RATING = "rate <= 3"


def get_courier_records(courier_feed: DataFrame) -> DataFrame:
    """Return the valid records from all snapshots of the courier list."""
    return COURIERS.sound(courier_feed).selectExpr(
        "seq", "fetched_at", "_id AS courier_id", "name AS courier_name"
    )


def listed_couriers(courier_feed: DataFrame) -> DataFrame:
    """Return one row per courier in the feed, with the earliest recorded name."""
    first_records = first_per_key(
        get_courier_records(courier_feed), ["courier_id"], ["seq"]
    )
    return first_records.select("courier_id", "courier_name")


def get_delivery_records(delivery_feed: DataFrame) -> DataFrame:
    """Return all valid, parsed delivery records, with ``order_id`` renamed to ``order_key``."""
    records = DELIVERIES.sound(delivery_feed).drop("payload")
    return records.withColumnRenamed("order_id", "order_key")


def get_current_deliveries(delivery_feed: DataFrame) -> DataFrame:
    """Return the most recently ingested valid record for each delivery."""
    return latest_per_key(get_delivery_records(delivery_feed), ["delivery_id"], ["seq"])


def filter_by_known_courier(deliveries: DataFrame, couriers: DataFrame) -> DataFrame:
    """Keep deliveries whose courier exists in ``couriers``."""
    return lookup(deliveries, couriers.select("courier_id"), "courier_id", "semi")


def get_latest_delivery_per_order(deliveries: DataFrame) -> DataFrame:
    """Return the latest delivery for each order."""
    return latest_per_key(deliveries, ["order_key"], DELIVERY_PRECEDENCE)


def get_delivered_orders(
    orders: DataFrame, deliveries: DataFrame, *extra_cols: str
) -> DataFrame:
    """Join each payable order to its latest delivery, keeping ``extra_cols`` from the order."""
    payable = filter_payable_orders(orders).select(
        "order_key", "order_date", "order_sum", *extra_cols
    )
    latest_deliveries = get_latest_delivery_per_order(deliveries).select(
        "order_key", "delivery_id", "courier_id", "delivery_ts", "rate", "tip_sum"
    )
    return payable.join(latest_deliveries, "order_key")


def mean_rating(rating_sum: Column, rating_count: Column) -> Column:
    """Compute the mean rating using decimal arithmetic, rounded half up to two places."""
    return (rating_sum.cast("decimal(19,0)") / rating_count).cast("decimal(3,2)")
