"""Streaming jobs that consume the order system's documents."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tiffin.functions.money import to_money
from tiffin.functions.times import at
from tiffin.model.orders import IS_FINISHED
from tiffin.plans import views
from tiffin.plans.dimensions import load_products, load_restaurants
from tiffin.plans.loads import Load
from tiffin.plans.order_tables import CURRENT_ORDERS, upsert_orders
from tiffin.plans.staging import stage_rows
from tiffin.sources.feeds import ORDERS, RESTAURANTS, Feeds
from tiffin.storage.tables import BY_LOAD, TableSpec, by_month
from tiffin.streaming.runner import StreamJob, backfill_stream

UNFINISHED_ORDERS = TableSpec(
    "alerts/unfinished_orders",
    "order_key string, restaurant_id string, final_status string, update_ts timestamp_ntz",
    key=("order_key",),
    partitioning=by_month("update_ts"),
)

# Event-time high-water mark: the latest order timestamp seen as of each batch.
_CLOCK = TableSpec(
    "state/clock", "clock timestamp_ntz, load_no bigint", ("load_no",), BY_LOAD
)


def _merge_orders(load: Load, batch: Feeds) -> None:
    upsert_orders(load, batch[ORDERS])


def _merge_menus(load: Load, batch: Feeds) -> None:
    stage_rows(load.warehouse, RESTAURANTS, batch[RESTAURANTS], load.number)
    load_restaurants(load)
    load_products(load)


def update_alerts(
    load: Load, batch: Feeds, patience: timedelta = timedelta(hours=2)
) -> None:
    """Raise an alert for each order unfinished for longer than ``patience``, and clear the rest.

    Timeouts use event time (the latest order timestamp), not processing time, so replays are
    deterministic. Only changed orders and orders that became overdue in this batch are evaluated.
    """
    upsert_orders(load, batch[ORDERS])
    clock_table = load.warehouse[_CLOCK]
    prev_clock_df = clock_table.read([load.after]).selectExpr(
        "clock AS before", "clock"
    )
    event_times = prev_clock_df.union(
        ORDERS.sound(batch[ORDERS]).selectExpr("NULL", "order_date")
    )
    prev_max_ts, max_ts = event_times.agg(F.max("before"), F.max("clock")).first()
    if max_ts is None:
        return
    clock_columns = {"clock": at(max_ts), "load_no": lit(load.number)}
    clock_table.overwrite_partitions(
        load.warehouse.spark.range(1, numPartitions=1).withColumns(clock_columns)
    )

    update_ts = col("update_ts")
    is_overdue = ~expr(IS_FINISHED) & (update_ts < at(max_ts - patience))
    is_newly_overdue = (
        is_overdue & (update_ts >= at(prev_max_ts - patience))
        if prev_max_ts
        else is_overdue
    )
    candidates = load.read(CURRENT_ORDERS).filter(
        (col("load_no") > load.after) | is_newly_overdue
    )
    load.warehouse[UNFINISHED_ORDERS].merge(
        candidates.filter(is_overdue), candidates.select("order_key")
    )


ORDERS_JOB = StreamJob((ORDERS,), _merge_orders)
MENUS_JOB = StreamJob((RESTAURANTS,), _merge_menus)
ALERTS_JOB = StreamJob((ORDERS,), update_alerts)


def stream_orders_upsert(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert each order's latest state from the change stream and return the stored table."""
    orders = backfill_stream(spark, ORDERS_JOB, source, output)[CURRENT_ORDERS].read()
    return orders.select(
        col("order_key").alias("order_id"),
        col("seq").alias("source_seq"),
        "update_ts",
        "final_status",
        "restaurant_id",
        "user_id",
        to_money(col("order_sum")).alias("item_total"),
    )


def stream_product_history(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Keep the restaurant and product histories from menus that arrive in any order."""
    return views.product_history(backfill_stream(spark, MENUS_JOB, source, output))


def stream_unfinished_orders(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Detect orders that stay unfinished for over two hours and return the open alerts."""
    alerts = backfill_stream(spark, ALERTS_JOB, source, output)[
        UNFINISHED_ORDERS
    ].read()
    return alerts.withColumnRenamed("order_key", "order_id")
