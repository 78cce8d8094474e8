"""Jobs on tables keyed by order: upsert metrics, surrogate keys and monthly partition rewrites."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, to_date, when

from tiffin.functions.money import money_or_zero, to_money
from tiffin.functions.times import year_and_month
from tiffin.model.orders import (
    DOCUMENT_VERSION_COLUMNS,
    ITEMS_SCHEMA,
    get_order_states,
    filter_payable_orders,
)
from tiffin.operators.diff import diff_by_key
from tiffin.operators.ordered import with_preceding_aggregate
from tiffin.operators.paging import assign_next_ids
from tiffin.operators.rules import find_duplicate_keys, passes_rules
from tiffin.plans.loads import Load
from tiffin.plans.warehouse import Warehouse
from tiffin.sources.feeds import ORDERS, read_feeds
from tiffin.sources.increments import MID_FEBRUARY, MID_MARCH, split_into_batches
from tiffin.storage.folders import materialize, scratch_space
from tiffin.storage.tables import Partitioning, TableSpec, by_month

# The latest valid state of each order as typed columns, for jobs that run without a staging layer.
CURRENT_ORDERS = TableSpec(
    "state/orders",
    f"""order_key string, seq bigint, update_ts timestamp_ntz, order_date timestamp_ntz,
    final_status string, restaurant_id string, user_id string, items {ITEMS_SCHEMA},
    order_sum decimal(28,2), load_no bigint""",
    key=("order_key",),
    partitioning=by_month("order_date"),
    version=DOCUMENT_VERSION_COLUMNS,
    nullable=("items", "order_sum"),
)

ORDER_KEYS = TableSpec(
    "keys/orders",
    "order_key string, first_load int, id bigint",
    key=("order_key",),
    partitioning=Partitioning("first_load"),
)

ORDER_TOTALS = TableSpec(
    "reports/order_totals",
    "order_key string, order_year int, order_month int, order_sum decimal(14,2)",
    key=("order_key",),
    partitioning=Partitioning("period", "order_year * 100 + order_month"),
)


def upsert_orders(load: Load, order_feed: DataFrame) -> None:
    """Upsert a batch into the current orders table, ignoring states older than the stored one."""
    states = get_order_states(order_feed).withColumn("load_no", lit(load.number))
    load.warehouse[CURRENT_ORDERS].upsert(states)


def order_upsert_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Count upsert outcomes per day when the order feed is applied in ingestion order.

    A row is inserted, updated (newer than the stored state), rewritten (same timestamp), stale
    (older) or rejected (invalid).
    """
    orders = ORDERS.read(spark, source).select(
        "order_id",
        "seq",
        to_date("fetched_at").alias("load_date"),
        when(passes_rules(ORDERS.rules), col("update_ts")).alias("incoming"),
    )
    incoming_ts = col("incoming")
    stored_ts = col("stored")
    deduped = materialize(orders.distinct())
    upserts = with_preceding_aggregate(
        deduped, ["order_id"], ["seq"], "max", incoming_ts, "stored"
    )
    return upserts.groupBy("load_date").agg(
        count_if(incoming_ts.isNotNull() & stored_ts.isNull()).alias("inserted"),
        count_if(incoming_ts > stored_ts).alias("updated"),
        count_if(incoming_ts == stored_ts).alias("rewritten"),
        count_if(incoming_ts < stored_ts).alias("stale"),
        count_if(incoming_ts.isNull()).alias("rejected"),
    )


def assign_order_ids(warehouse: Warehouse, order_feed: DataFrame, load_no: int) -> None:
    """Assign sequential surrogate keys to new orders; raise if any id is duplicated."""
    key_table = warehouse[ORDER_KEYS]
    with scratch_space(warehouse.spark):
        new_keys = assign_next_ids(
            key_table.read(),
            order_feed.selectExpr("order_id AS order_key"),
            "order_key",
        )
        key_table.append(new_keys.withColumn("first_load", lit(load_no)))
    if duplicate := find_duplicate_keys(key_table.read(), ["id"]).first():
        raise ValueError(f"{duplicate.occurrences} orders share the id {duplicate.id}")


def order_surrogate_keys(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cut: datetime = MID_FEBRUARY,
) -> DataFrame:
    """Assign surrogate keys to all orders over two loads, showing that existing ids are stable.

    These sequential integers are for consumers that cannot use the warehouse's 16-byte ids.
    """
    warehouse = Warehouse.at(spark, output)
    first_batch, second_batch = split_into_batches(
        read_feeds(spark, source, [ORDERS]), [cut]
    )
    assign_order_ids(warehouse, first_batch[ORDERS], 1)
    initial_ids = (
        warehouse[ORDER_KEYS]
        .read([1])
        .selectExpr("order_key", "id AS id_after_first_load")
    )
    initial_ids = materialize(initial_ids)
    assign_order_ids(warehouse, second_batch[ORDERS], 2)
    return warehouse[ORDER_KEYS].read().join(initial_ids, "order_key", "left")


def rewrite_order_months(load: Load, order_feed: DataFrame) -> None:
    """Apply a batch to the closed order totals, rewriting only changed monthly partitions."""
    upsert_orders(load, order_feed)
    orders = load.new_rows(CURRENT_ORDERS)
    totals = filter_payable_orders(orders).select(
        "order_key",
        *year_and_month("order_date", "order"),
        to_money(col("order_sum")).alias("order_sum"),
    )
    load.warehouse[ORDER_TOTALS].amend(totals, scope=orders.select("order_key"))


def order_month_rewrite(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    cut: datetime = MID_MARCH,
) -> DataFrame:
    """Write order totals by month as of ``cut``, apply the later rows, and diff each month."""
    warehouse = Warehouse.at(spark, output)
    first_batch, second_batch = split_into_batches(
        read_feeds(spark, source, [ORDERS]), [cut]
    )
    rewrite_order_months(Load(warehouse, after=0, number=1), first_batch[ORDERS])
    totals_before = materialize(warehouse[ORDER_TOTALS].read())
    rewrite_order_months(Load(warehouse, after=1, number=2), second_batch[ORDERS])
    month_columns = ["order_year", "order_month"]
    diff = diff_by_key(
        totals_before, warehouse[ORDER_TOTALS].read(), [*month_columns, "order_key"]
    )
    return diff.groupBy(*month_columns).agg(
        count("old").alias("rows_before"),
        count("new").alias("rows_after"),
        money_or_zero(F.sum("new.order_sum")).alias("total_after"),
        bool_or(col("change") != "unchanged").alias("changed"),
    )
