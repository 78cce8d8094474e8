"""Courier ledger mart: monthly payouts per courier."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tiffin.functions.money import tiered_payout, to_money
from tiffin.functions.times import year_and_month
from tiffin.marts.publish import publish
from tiffin.marts.terms import STANDARD_TERMS, Terms
from tiffin.model.deliveries import (
    filter_by_known_courier,
    get_current_deliveries,
    get_delivered_orders,
    get_delivery_records,
    listed_couriers,
    mean_rating,
)
from tiffin.model.orders import (
    closed_orders,
    valid_restaurant_ids,
    valid_user_ids,
    get_order_states,
    filter_by_user_and_restaurant,
)
from tiffin.operators.joins import lookup
from tiffin.operators.rules import not_negative, within
from tiffin.sources.feeds import (
    COURIERS,
    DELIVERIES,
    ORDERS,
    RESTAURANTS,
    USERS,
    Feeds,
    read_feeds,
)
from tiffin.storage.folders import materialize, new_checkpoint_path, scratch_space
from tiffin.storage.tables import Partitioning, TableSpec

LEDGER_SOURCES = (ORDERS, USERS, RESTAURANTS, DELIVERIES, COURIERS)

_MEASURES = (
    "orders_count",
    "orders_total_sum",
    "order_processing_fee",
    "courier_order_sum",
    "courier_tips_sum",
    "courier_reward_sum",
)

COURIER_LEDGER = TableSpec(
    "cdm/dm_courier_ledger",
    """courier_id string, courier_name string, settlement_year int, settlement_month int,
    orders_count bigint, orders_total_sum decimal(14,2), rate_avg decimal(3,2),
    order_processing_fee decimal(14,2), courier_order_sum decimal(14,2),
    courier_tips_sum decimal(14,2), courier_reward_sum decimal(14,2)""",
    key=("courier_id", "settlement_year", "settlement_month"),
    partitioning=Partitioning("period", "settlement_year * 100 + settlement_month"),
    checks=(
        within("year_range", "settlement_year", 2022, 2098),
        within("month_range", "settlement_month", 1, 12),
        within("rate_range", "rate_avg", 1, 5),
        not_negative("negative_measure", *_MEASURES),
    ),
    defaults=dict.fromkeys(_MEASURES, 0),
)


def with_courier_month(delivered_orders: DataFrame) -> DataFrame:
    """Add the settlement year and month, based on the order date rather than the delivery date."""
    return delivered_orders.select("*", *year_and_month("order_date", "settlement"))


def compute_monthly_payouts(
    delivered_orders: DataFrame,
    terms: Terms = STANDARD_TERMS,
    key: Sequence[str] = COURIER_LEDGER.key,
) -> DataFrame:
    """Aggregate the ledger measures by ``key`` from delivered orders with a settlement month."""
    total = col("orders_total_sum")
    tips = col("courier_tips_sum")
    rating_columns = (col("rate_sum"), col("orders_count"))
    if terms.minimum_per_order:
        delivered_orders = materialize(
            delivered_orders.select(*key, "order_sum", "rate", "tip_sum")
        )
    monthly_totals = delivered_orders.groupBy(*key).agg(
        count("*").alias("orders_count"),
        F.sum("rate").alias("rate_sum"),
        to_money(F.sum("order_sum")).alias("orders_total_sum"),
        to_money(F.sum("tip_sum")).alias("courier_tips_sum"),
    )
    if terms.minimum_per_order:
        # Join the monthly rating back to avoid skew: a window would put a busy courier in one task.
        order_payout = tiered_payout(
            to_money(col("order_sum")), *rating_columns, terms.tiers
        )
        rated_orders = lookup(delivered_orders, monthly_totals, key)
        monthly_totals = rated_orders.groupBy(*monthly_totals.columns).agg(
            F.sum(order_payout).alias("earned")
        )
    else:
        monthly_totals = monthly_totals.withColumn(
            "earned", tiered_payout(total, *rating_columns, terms.tiers)
        )
    return monthly_totals.select(
        *key,
        "orders_count",
        total,
        mean_rating(*rating_columns).alias("rate_avg"),
        to_money(total * lit(terms.fee_share)).alias("order_processing_fee"),
        to_money(col("earned")).alias("courier_order_sum"),
        tips,
        to_money(col("earned") + tips * lit(terms.tip_share)).alias(
            "courier_reward_sum"
        ),
    )


def build_ledger_rows(
    delivered_orders: DataFrame, couriers: DataFrame, terms: Terms = STANDARD_TERMS
) -> DataFrame:
    """Build ledger rows from delivered orders, joining courier names after the aggregation."""
    ledger = compute_monthly_payouts(delivered_orders, terms).join(
        couriers, "courier_id"
    )
    return ledger.select(*COURIER_LEDGER.schema.names)


def get_payable_deliveries(
    feeds: Feeds, couriers: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the payable delivered orders with their settlement month and ``extra_columns``."""
    orders = filter_by_user_and_restaurant(
        closed_orders(feeds[ORDERS]),
        valid_user_ids(feeds[USERS]),
        valid_restaurant_ids(feeds[RESTAURANTS]),
    )
    deliveries = filter_by_known_courier(
        get_current_deliveries(feeds[DELIVERIES]), couriers
    )
    return with_courier_month(get_delivered_orders(orders, deliveries, *extra_columns))


def ledger_from_feeds(feeds: Feeds, terms: Terms = STANDARD_TERMS) -> DataFrame:
    """Build the full ledger as a single query plan over the source tables, without staging."""
    couriers = listed_couriers(feeds[COURIERS])
    return build_ledger_rows(get_payable_deliveries(feeds, couriers), couriers, terms)


def _get_referenced_courier_months(feeds: Feeds) -> DataFrame:
    """Return the (courier, month) keys referenced by any delivery record and any state of its order."""
    order_months = with_courier_month(
        get_order_states(feeds[ORDERS]).select("order_key", "order_date")
    )
    order_couriers = get_delivery_records(feeds[DELIVERIES]).select(
        "order_key", "courier_id"
    )
    return order_couriers.distinct().join(
        order_months.drop("order_date").distinct(), "order_key"
    )


def courier_ledger(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    terms: Terms = STANDARD_TERMS,
) -> DataFrame:
    """Compute the monthly courier payouts from the source tables and write the mart.

    A courier earns a share of the month's closed orders, tiered by mean rating and subject to a
    minimum, plus most of the tips. The mart, its rule violations and the rejected source rows are
    written under ``output``, which defaults to a new directory. Returns the stored mart. Reruns
    are idempotent.
    """
    feeds = read_feeds(spark, source, LEDGER_SOURCES)
    output = output or new_checkpoint_path(spark, "ledger")
    with scratch_space(spark):
        feeds = {**feeds, DELIVERIES: DELIVERIES.parsed_once(feeds[DELIVERIES])}
        ledger = ledger_from_feeds(feeds, terms)
        return publish(
            output, COURIER_LEDGER, ledger, _get_referenced_courier_months, feeds
        )


def courier_ledger_per_order(spark: SparkSession, source: str) -> DataFrame:
    """Compute the monthly courier payouts with the tier's minimum applied to every order."""
    feeds = read_feeds(spark, source, LEDGER_SOURCES)
    return ledger_from_feeds(feeds, Terms(minimum_per_order=True))
