"""Jobs that load dimensions and facts and return the stored rows with their business keys.

Each job takes the source directory and an optional target warehouse path. It stages the required
sources and loads the table's dependencies first.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, count, count_distinct, lit

from tiffin.operators.diff import diff_by_key
from tiffin.operators.joins import union_all
from tiffin.plans import schema, views
from tiffin.plans.detail import run_detail, sources_of
from tiffin.plans.staging import run_staging
from tiffin.plans.warehouse import Warehouse
from tiffin.quality.audit import ORPHAN_RULE_PREFIX, report_violations
from tiffin.sources.feeds import read_feeds
from tiffin.sources.increments import MID_FEBRUARY, MID_MARCH
from tiffin.storage.folders import materialize
from tiffin.storage.tables import TableSpec


def load_tables(
    warehouse: Warehouse,
    source: str,
    tables: Sequence[TableSpec],
    until: datetime | None = None,
) -> Warehouse:
    """Stage new source rows up to ``until`` and load them into the given detail tables."""
    run_staging(
        warehouse, read_feeds(warehouse.spark, source, sources_of(tables)), until
    )
    run_detail(warehouse, tables)
    return warehouse


def _load_in_one_batch(
    spark: SparkSession, source: str, output: str | None, table: TableSpec
) -> Warehouse:
    return load_tables(Warehouse.at(spark, output), source, [table])


def _load_in_two_batches(
    spark: SparkSession, source: str, output: str | None, table: TableSpec
) -> Warehouse:
    warehouse = load_tables(Warehouse.at(spark, output), source, [table], MID_FEBRUARY)
    return load_tables(warehouse, source, [table])


def dm_users_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the user dimension in two batches, overwriting name and login (SCD Type 1)."""
    return views.users(_load_in_two_batches(spark, source, output, schema.DM_USERS))


def dm_couriers_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the courier dimension in two batches, keeping the original name (SCD Type 0)."""
    return views.couriers(
        _load_in_two_batches(spark, source, output, schema.DM_COURIERS)
    )


def dm_restaurants_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the full restaurant history (SCD Type 2) in two batches."""
    return views.restaurant_history(
        _load_in_two_batches(spark, source, output, schema.DM_RESTAURANTS)
    )


def dm_products_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the full product history (SCD Type 2) from the exploded menus in two batches."""
    return views.product_history(
        _load_in_two_batches(spark, source, output, schema.DM_PRODUCTS)
    )


def dm_timestamps_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the calendar fields of every finished order."""
    return views.order_times(
        _load_in_one_batch(spark, source, output, schema.DM_TIMESTAMPS)
    )


def dm_orders_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the finished orders with their user, timestamp and restaurant version."""
    return views.orders(_load_in_one_batch(spark, source, output, schema.DM_ORDERS))


def dm_deliveries_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load one delivery per finished order, linked to the order and to a known courier."""
    return views.deliveries(
        _load_in_one_batch(spark, source, output, schema.DM_DELIVERIES)
    )


def fct_product_sales_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the sales fact: one row per closed order and product that has bonus lines."""
    return views.product_sales(
        _load_in_one_batch(spark, source, output, schema.FCT_PRODUCT_SALES)
    )


def fct_order_delivery_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the delivery fact: the total, rating and tip of every closed, delivered order."""
    return views.order_deliveries(
        _load_in_one_batch(spark, source, output, schema.FCT_ORDER_DELIVERY)
    )


def detail_layer_run(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load and audit all nine detail tables, returning row, distinct id and orphan counts."""
    warehouse = load_tables(Warehouse.at(spark, output), source, schema.DETAIL_TABLES)
    violations = report_violations(spark, warehouse.root, schema.DETAIL_TABLES)
    orphan_counts = (
        violations.filter(col("rule").startswith(ORPHAN_RULE_PREFIX))
        .groupBy("table_name")
        .agg(count_distinct("row_key").alias("orphan_rows"))
    )
    row_counts = union_all(
        warehouse[spec]
        .read()
        .select(
            lit(spec.name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct("id").alias("distinct_ids"),
        )
        for spec in schema.DETAIL_TABLES
    )
    return row_counts.join(orphan_counts, "table_name", "left").fillna(0, "orphan_rows")


def held_row_counts(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the detail layer and count pending orders, deliveries and items by missing parent."""
    warehouse = load_tables(Warehouse.at(spark, output), source, schema.DETAIL_TABLES)
    pending = union_all(
        warehouse[spec]
        .read()
        .select(
            lit(spec.name).alias("held_table"),
            array_join("waiting_for", " and ").alias("waiting_for"),
        )
        for spec in (
            schema.PENDING_ORDERS,
            schema.PENDING_DM_DELIVERIES,
            schema.PENDING_ITEMS,
        )
    )
    return pending.groupBy("held_table", "waiting_for").agg(
        count("*").alias("row_count")
    )


def sales_fact_corrections(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cut: datetime = MID_MARCH,
) -> DataFrame:
    """Load the sales fact as of ``cut``, apply the later rows, and return the changed sales."""
    tables = [schema.FCT_PRODUCT_SALES]
    warehouse = load_tables(Warehouse.at(spark, output), source, tables, cut)
    before = materialize(views.recorded_sales(warehouse), compact=True)
    after = views.recorded_sales(load_tables(warehouse, source, tables))
    changes = diff_by_key(before, after, ["order_key", "product_id"])
    return changes.filter("change <> 'unchanged'").selectExpr(
        "order_key",
        "product_id",
        "change",
        "old.count AS old_count",
        "old.total_sum AS old_total_sum",
        "new.count AS new_count",
        "new.total_sum AS new_total_sum",
    )
