"""Reports on product sales, order status durations and customer retention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_sort,
    col,
    count,
    date_format,
    desc,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    transform,
    xxhash64,
)

from tiffin.functions.money import money_or_zero, to_money
from tiffin.functions.times import month_start, seconds_between, year_and_month
from tiffin.marts.settlement import SETTLEMENT_SOURCES, build_sales_from_feeds
from tiffin.model.orders import closed_orders, current_orders
from tiffin.operators.dedupe import top_per_key
from tiffin.operators.ordered import exact_summary
from tiffin.plans.warehouse import Warehouse
from tiffin.sources.feeds import ORDERS, read_feeds
from tiffin.storage.tables import TableSpec, by_month

CUSTOMER_SKETCHES = TableSpec(
    "reports/customer_sketches",
    "restaurant_id string, order_month date, orders_count bigint, users binary",
    key=("restaurant_id", "order_month"),
    partitioning=by_month("order_month"),
)

# Each HyperLogLog (HLL) sketch has up to 2^14 registers, for a standard error of 0.8%.
_SKETCH_PRECISION = 14


def top_products_by_restaurant(
    spark: SparkSession, source: str, places: int = 5
) -> DataFrame:
    """Rank the top products by revenue for each restaurant and month."""
    sales = build_sales_from_feeds(read_feeds(spark, source, SETTLEMENT_SOURCES))
    grouped = sales.groupBy(
        "restaurant_id", *year_and_month("order_date", "order"), "product_id"
    )
    totals = grouped.agg(
        F.sum("count").alias("units"), to_money(F.sum("total_sum")).alias("revenue")
    )
    group_cols = ["restaurant_id", "order_year", "order_month"]
    ranked = top_per_key(
        totals, group_cols, [desc("revenue"), "product_id"], places, "place"
    )
    return ranked.select(*group_cols, "place", "product_id", "units", "revenue")


def _status_timeline(statuses: Column) -> Column:
    """Drop entries with a null status or timestamp and sort the rest by time, then status."""
    valid_entries = F.filter(
        statuses, lambda entry: entry.status_id.isNotNull() & entry.dttm.isNotNull()
    )
    return array_sort(
        transform(
            valid_entries,
            lambda entry: struct(
                entry.dttm.alias("time"), entry.status_id.alias("status")
            ),
        )
    )


def order_status_durations(spark: SparkSession, source: str) -> DataFrame:
    """Summarise the duration of order status transitions for each restaurant."""
    orders = current_orders(ORDERS.read(spark, source))
    entries, steps = col("entries"), col("steps")
    first_occurrences = F.filter(
        entries,
        lambda entry, index: array_position(entries.status, entry.status) == index + 1,
    )
    timelines = orders.withColumn(
        "entries", _status_timeline(col("statuses"))
    ).withColumn("steps", first_occurrences)
    transition_structs = transform(
        steps,
        lambda step, index: struct(
            get(steps, index - 1).status.alias("from_status"),
            step.status.alias("to_status"),
            seconds_between(get(steps, index - 1).time, step.time).alias("seconds"),
        ),
    )
    transitions = timelines.select("restaurant_id", inline(transition_structs)).dropna()
    group_cols = ["restaurant_id", "from_status", "to_status"]
    return exact_summary(transitions, group_cols, "seconds").selectExpr(
        *group_cols,
        "count AS transitions",
        "sum AS total_seconds",
        "median AS median_seconds",
        "max AS max_seconds",
    )


def user_cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly active users, orders and revenue for each first-order cohort."""
    orders = closed_orders(ORDERS.read(spark, source))
    monthly = orders.groupBy("user_id", month_start("order_date").alias("month")).agg(
        count("*").alias("orders"), F.sum("order_sum").alias("spent")
    )
    # In both windows, each partition holds at most one row per month.
    activity = monthly.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("user_id"))
    )
    age = expr(
        "12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month)"
    )
    cohorts = activity.groupBy("cohort_month", age.alias("months_since")).agg(
        count("*").alias("active_users"),
        F.sum("orders").alias("orders_count"),
        money_or_zero(F.sum("spent")).alias("revenue"),
    )
    cohort_size = (
        F.max("active_users")
        .over(Window.partitionBy("cohort_month"))
        .alias("cohort_users")
    )
    return cohorts.select(
        "cohort_month",
        "months_since",
        cohort_size,
        "active_users",
        "orders_count",
        "revenue",
    )


def rollup_customer_sketches(sketches: DataFrame, period: Column) -> DataFrame:
    """Roll up monthly HLL sketches to any period, such as quarters, without rescanning orders."""
    return sketches.groupBy("restaurant_id", period.alias("period")).agg(
        F.sum("orders_count").alias("orders_count"),
        hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
    )


def approx_restaurant_customers(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Store HLL sketches and estimate each restaurant's monthly and all-time distinct customers."""
    table = Warehouse.at(spark, output)[CUSTOMER_SKETCHES]
    orders = closed_orders(ORDERS.read(spark, source))
    # Hash the IDs first because HLL sketches ignore empty strings.
    updates = orders.groupBy(
        "restaurant_id", month_start("order_date").alias("order_month")
    ).agg(
        count("*").alias("orders_count"),
        hll_sketch_agg(xxhash64("user_id"), _SKETCH_PRECISION).alias("users"),
    )
    table.merge(updates, scope=None)
    sketches = table.read()
    monthly_estimates = sketches.select(
        "restaurant_id",
        date_format("order_month", "yyyy-MM").alias("period"),
        "orders_count",
        hll_sketch_estimate("users").alias("approx_users"),
    )
    return monthly_estimates.unionByName(rollup_customer_sketches(sketches, lit("all")))
