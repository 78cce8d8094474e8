"""Jobs that stage source tables and return the staged rows.

Each takes the source directory and an optional target warehouse location. History is loaded in
two batches, so the second merges into existing rows just as a scheduled run would.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, posexplode

from tiffin.functions.times import truncate_to_second
from tiffin.operators.joins import union_all
from tiffin.plans import schema
from tiffin.plans.staging import (
    STAGED_SOURCES,
    STAGING_BY_SOURCE,
    StagedBatch,
    run_staging,
    write_staging,
)
from tiffin.plans.warehouse import Warehouse
from tiffin.sources import feeds
from tiffin.sources.documents import parse_documents
from tiffin.sources.feeds import Feeds, Source, read_feeds
from tiffin.sources.increments import MID_FEBRUARY
from tiffin.sources.rejects import rejected_rows
from tiffin.storage.cursors import Cursor

_DOCUMENT_COLUMNS = ("object_id", "object_value", "update_ts", "source_seq")


def _stage_feed(
    spark: SparkSession, source_dir: str, output: str | None, source: Source
) -> DataFrame:
    warehouse = Warehouse.at(spark, output)
    for until in (MID_FEBRUARY, None):
        run_staging(warehouse, read_feeds(spark, source_dir, [source]), until)
    return warehouse[STAGING_BY_SOURCE[source].table].read()


def _stage_lower_ids(warehouse: Warehouse, source_dir: str, source: Source) -> Feeds:
    """Stage the lower half of a table's id range, and return the whole table for the next load."""
    rows = source.read(warehouse.spark, source_dir)
    min_id, max_id = rows.agg(F.min("id"), F.max("id")).first()
    if min_id is not None:
        run_staging(
            warehouse, {source: rows.filter(col("id") <= (min_id + max_id) // 2)}
        )
    return {source: rows}


def stg_bonus_ranks_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stage the loyalty ranks, preserving five decimal places."""
    warehouse = Warehouse.at(spark, output)
    run_staging(warehouse, read_feeds(spark, source, [feeds.RANKS]))
    return warehouse[schema.STG_RANKS].read().drop("load_no")


def stg_bonus_users_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stage the bonus system's members incrementally, reading ids above the saved cursor."""
    warehouse = Warehouse.at(spark, output)
    run_staging(warehouse, _stage_lower_ids(warehouse, source, feeds.MEMBERS))
    return warehouse[schema.STG_MEMBERS].read().drop("load_no")


def stg_bonus_events_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stage the outbox incrementally by id, retrying a second load whose cursor was not saved."""
    warehouse = Warehouse.at(spark, output)
    outbox = _stage_lower_ids(warehouse, source, feeds.OUTBOX)
    write_staging(warehouse, outbox)
    run_staging(warehouse, outbox)
    return warehouse[schema.STG_EVENTS].read().drop("load_no")


def stg_orders_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stage the latest state of each order as one JSON document."""
    return _stage_feed(spark, source, output, feeds.ORDERS).select(*_DOCUMENT_COLUMNS)


def stg_restaurants_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stage the latest document of each restaurant, menu included, as JSON."""
    return _stage_feed(spark, source, output, feeds.RESTAURANTS).select(
        *_DOCUMENT_COLUMNS
    )


def stg_users_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stage the latest document of each user as JSON."""
    return _stage_feed(spark, source, output, feeds.USERS).select(*_DOCUMENT_COLUMNS)


def stg_couriers_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stage the latest raw record of each courier, retaining couriers removed from the source."""
    staged = _stage_feed(spark, source, output, feeds.COURIERS)
    return staged.select("object_id", "object_value", "source_seq")


def stg_deliveries_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stage the latest valid raw record of each delivery, extracting its timestamp to a column."""
    staged = _stage_feed(spark, source, output, feeds.DELIVERIES)
    return staged.select("object_id", "object_value", "delivery_ts", "source_seq")


def stg_delivery_restaurants_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stage the delivery system's own list of restaurants as typed rows."""
    staged = _stage_feed(spark, source, output, feeds.DELIVERY_RESTAURANTS)
    return staged.select("restaurant_id", "restaurant_name")


def _build_load_report(
    warehouse: Warehouse, source: Source, batch: StagedBatch
) -> DataFrame:
    stored = warehouse[STAGING_BY_SOURCE[source].table].read()
    rejected = warehouse[rejected_rows(source)].read([batch.cursor.load_no])
    ts_expr = next(
        (name for name in ("update_ts", "delivery_ts") if name in stored.columns),
        "NULL",
    )
    last_id = batch.cursor.last_position if source.position == "id" else None
    combined = stored.selectExpr(
        "true AS stored", f"CAST({ts_expr} AS timestamp_ntz) AS time"
    ).union(rejected.selectExpr("false", "NULL"))
    return combined.select(
        lit(source.name).alias("source_table"),
        lit(batch.rows_read).cast("bigint").alias("rows_read"),
        count_if(~col("stored")).alias("rows_rejected"),
        count_if("stored").alias("rows_stored"),
        lit(last_id).cast("bigint").alias("last_id"),
        F.max("time").alias("last_ts"),
    )


def staging_layer_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    systems: Collection[str] = feeds.SYSTEMS,
) -> DataFrame:
    """Stage the selected source systems and report rows read, rejected and stored per source.

    Staging runs twice to show idempotency: the second run finds no new rows, and the stored counts
    are taken after it.
    """
    warehouse = Warehouse.at(spark, output)
    sources = read_feeds(
        spark, source, (feed for feed in STAGED_SOURCES if feed.system in systems)
    )
    batches = run_staging(warehouse, sources)
    run_staging(warehouse, sources)
    empty_batch = StagedBatch(0, Cursor())
    return union_all(
        _build_load_report(warehouse, feed, batches.get(feed, empty_batch))
        for feed in sources
    )


def staged_order_shred(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Stage the orders, then flatten them to one typed row per item using only the stored JSON."""
    warehouse = Warehouse.at(spark, output)
    run_staging(warehouse, read_feeds(spark, source, [feeds.ORDERS]))
    payloads = warehouse[schema.STG_ORDERS].read().select("object_value")
    fields = ["order_id", "order_date", "restaurant", "order_user", "order_items"]
    orders = parse_documents(feeds.ORDERS, payloads, "object_value", fields)
    return orders.select(
        "*", posexplode("order_items").alias("item_no", "item")
    ).select(
        col("order_id").alias("order_key"),
        "item_no",
        col("restaurant.id").alias("restaurant_id"),
        col("order_user.id").alias("user_id"),
        truncate_to_second("order_date").alias("order_ts"),
        col("item.id").alias("product_id"),
        col("item.name").alias("product_name"),
        "item.price",
        "item.quantity",
    )
