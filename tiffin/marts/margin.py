"""Platform margin on each restaurant's delivered orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tiffin.functions.money import to_money
from tiffin.marts.ledger import (
    COURIER_LEDGER,
    LEDGER_SOURCES,
    compute_monthly_payouts,
    get_payable_deliveries,
)
from tiffin.marts.terms import STANDARD_TERMS, Terms
from tiffin.model.deliveries import listed_couriers
from tiffin.operators.joins import lookup
from tiffin.sources.feeds import COURIERS, read_feeds
from tiffin.storage.folders import materialize


def restaurant_delivery_margin(
    spark: SparkSession, source: str, terms: Terms = STANDARD_TERMS
) -> DataFrame:
    """Compute the monthly margin per restaurant: fees minus allocated courier costs.

    A courier's monthly payout, including any minimum, is allocated to orders in proportion to their
    totals, or equally if the totals sum to zero. Monthly costs therefore reconcile with the ledger.
    """
    feeds = read_feeds(spark, source, LEDGER_SOURCES)
    key = COURIER_LEDGER.key
    delivered_orders = get_payable_deliveries(
        feeds, listed_couriers(feeds[COURIERS]), "restaurant_id"
    )
    delivered_orders = materialize(
        delivered_orders.select(*key, "restaurant_id", "order_sum", "rate", "tip_sum")
    )
    courier_restaurant_totals = delivered_orders.groupBy(*key, "restaurant_id").agg(
        count("*").alias("orders"),
        to_money(F.sum("order_sum")).alias("total"),
        F.sum("tip_sum").alias("tips"),
    )
    cost_share = expr(
        "coalesce(try_divide(double(total), orders_total_sum), orders / orders_count)"
    )
    total = to_money(F.sum("total"))
    tips = to_money(F.sum("tips"))
    with_payouts = lookup(
        courier_restaurant_totals, compute_monthly_payouts(delivered_orders, terms), key
    )
    monthly_totals = with_payouts.groupBy(
        "restaurant_id", "settlement_year", "settlement_month"
    ).agg(
        F.sum("orders").alias("orders_count"),
        total.alias("orders_total_sum"),
        to_money(total * lit(terms.fee_share)).alias("order_processing_fee"),
        to_money(tips * lit(1 - terms.tip_share)).alias("tip_fee"),
        F.sum(cost_share * col("courier_order_sum")).alias("courier_cost"),
    )
    return monthly_totals.withColumn(
        "margin", expr("order_processing_fee + tip_fee - courier_cost")
    )
