"""The settlement report: what each restaurant is owed for each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, to_date

from tiffin.functions.money import split_fee, to_money
from tiffin.functions.times import year_and_month
from tiffin.marts.publish import publish
from tiffin.marts.terms import STANDARD_TERMS, Terms
from tiffin.model.bonuses import extract_bonus_lines, extract_outbox_bonus_lines
from tiffin.model.catalog import (
    explode_menu_entries,
    get_product_versions,
    get_restaurant_documents,
    get_restaurant_versions,
)
from tiffin.model.orders import (
    closed_orders,
    valid_user_ids,
    order_items,
    get_order_states,
    filter_by_user_and_restaurant,
)
from tiffin.model.sales import product_sales
from tiffin.operators.joins import lookup
from tiffin.operators.rules import Rule, in_years, not_negative
from tiffin.sources.feeds import ORDERS, OUTBOX, RESTAURANTS, USERS, Feeds, read_feeds
from tiffin.storage.folders import materialize, new_checkpoint_path, scratch_space
from tiffin.storage.tables import TableSpec, by_month

SETTLEMENT_SOURCES = (ORDERS, USERS, RESTAURANTS, OUTBOX)

_AMOUNT_COLUMNS = (
    "orders_total_sum",
    "orders_bonus_payment_sum",
    "orders_bonus_granted_sum",
    "order_processing_fee",
)

SETTLEMENT_REPORT = TableSpec(
    "cdm/dm_settlement_report",
    """restaurant_id string, restaurant_name string, settlement_date date, orders_count bigint,
    orders_total_sum decimal(14,2), orders_bonus_payment_sum decimal(14,2),
    orders_bonus_granted_sum decimal(14,2), order_processing_fee decimal(14,2),
    restaurant_reward_sum decimal(14,2)""",
    key=("restaurant_id", "settlement_date"),
    partitioning=by_month("settlement_date"),
    checks=(
        Rule("id_length", "length(restaurant_id) > 25"),
        in_years("date_range", "settlement_date"),
        not_negative("negative_reward", "restaurant_reward_sum"),
        not_negative("negative_measure", "orders_count", *_AMOUNT_COLUMNS),
    ),
    defaults=dict.fromkeys(
        ("orders_count", *_AMOUNT_COLUMNS, "restaurant_reward_sum"), 0
    ),
)


def with_restaurant_day(sales: DataFrame) -> DataFrame:
    """Add the report's date: the day on which the order was placed."""
    return sales.withColumn("settlement_date", to_date("order_date"))


def build_settlement_rows(
    sales: DataFrame, restaurants: DataFrame, terms: Terms = STANDARD_TERMS
) -> DataFrame:
    """The daily report of some sales that have their restaurant day.

    A restaurant gets its sales less the fee and what customers paid in points, even if that is
    negative. Its name is the one in the version of ``restaurants`` that brought the day's newest
    product version.
    """
    key = SETTLEMENT_REPORT.key
    amounts = ("total_sum", "bonus_payment", "bonus_grant")
    sums = [F.sum(amount).alias(amount) for amount in amounts]
    orders = sales.groupBy(*key, "order_key").agg(
        *sums, F.max("product_active_from").alias("active_from")
    )
    days = orders.groupBy(*key).agg(
        *sums,
        F.max("active_from").alias("active_from"),
        count("*").alias("orders_count"),
    )
    total, paid, granted = (to_money(col(amount)) for amount in amounts)
    fee, reward = split_fee(total, terms.fee_share, paid)
    return days.join(restaurants, ["restaurant_id", "active_from"]).select(
        "restaurant_id",
        "restaurant_name",
        "settlement_date",
        "orders_count",
        total.alias("orders_total_sum"),
        paid.alias("orders_bonus_payment_sum"),
        granted.alias("orders_bonus_granted_sum"),
        to_money(fee).alias("order_processing_fee"),
        to_money(reward).alias("restaurant_reward_sum"),
    )


def rollup_by_month(report: DataFrame) -> DataFrame:
    """Add up the daily rows, as rounded, by restaurant and month, under the last day's name."""
    amounts = (*_AMOUNT_COLUMNS, "restaurant_reward_sum")
    months = report.groupBy(
        "restaurant_id", *year_and_month("settlement_date", "settlement")
    ).agg(
        max_by("restaurant_name", "settlement_date").alias("restaurant_name"),
        F.sum("orders_count").alias("orders_count"),
        *(to_money(F.sum(amount)).alias(amount) for amount in amounts),
    )
    return months.select(
        "restaurant_id",
        "restaurant_name",
        "settlement_year",
        "settlement_month",
        "orders_count",
        *amounts,
    )


def _materialize_restaurant_versions(feeds: Feeds) -> DataFrame:
    return materialize(
        get_restaurant_versions(get_restaurant_documents(feeds[RESTAURANTS]))
    )


def build_sales_from_feeds(
    feeds: Feeds, events: DataFrame | None = None, restaurants: DataFrame | None = None
) -> DataFrame:
    """All sales in the source tables.

    ``events`` stands in for the outbox without its replays, and ``restaurants`` for the versions.
    """
    if restaurants is None:
        restaurants = _materialize_restaurant_versions(feeds)
    orders = filter_by_user_and_restaurant(
        closed_orders(feeds[ORDERS]),
        valid_user_ids(feeds[USERS]),
        restaurants.select("restaurant_id").distinct(),
    )
    lines = (
        extract_outbox_bonus_lines(feeds[OUTBOX])
        if events is None
        else extract_bonus_lines(events)
    )
    return product_sales(orders, lines, get_product_versions(restaurants))


def settlement_from_feeds(
    feeds: Feeds, terms: Terms = STANDARD_TERMS, events: DataFrame | None = None
) -> DataFrame:
    """The whole daily report straight from the source tables, without staging."""
    restaurants = _materialize_restaurant_versions(feeds)
    sales = with_restaurant_day(build_sales_from_feeds(feeds, events, restaurants))
    return build_settlement_rows(sales, restaurants, terms)


def _get_referenced_restaurant_days(feeds: Feeds) -> DataFrame:
    """Each restaurant day on which some state of an order has a product that it ever offered."""
    ordered = with_restaurant_day(order_items(get_order_states(feeds[ORDERS])))
    offered = explode_menu_entries(get_restaurant_documents(feeds[RESTAURANTS]))
    return lookup(
        ordered.select("product_id", "settlement_date").distinct(),
        offered.select("product_id", "restaurant_id").distinct(),
        "product_id",
    )


def settlement_report(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    terms: Terms = STANDARD_TERMS,
) -> DataFrame:
    """Compute the daily settlement with each restaurant from the source tables and store it.

    The mart, its rule violations and the rejected source rows go under ``output``, by default a
    new folder. A negative reward is stored as it is and reported as a violation. Returns the
    stored mart; a rerun leaves it equal.
    """
    feeds = read_feeds(spark, source, SETTLEMENT_SOURCES)
    output = output or new_checkpoint_path(spark, "settlement")
    with scratch_space(spark):
        report = settlement_from_feeds(feeds, terms)
        return publish(
            output, SETTLEMENT_REPORT, report, _get_referenced_restaurant_days, feeds
        )


def settlement_report_monthly(spark: SparkSession, source: str) -> DataFrame:
    """Roll the daily settlement up to one row per restaurant and month."""
    return rollup_by_month(
        settlement_from_feeds(read_feeds(spark, source, SETTLEMENT_SOURCES))
    )
