"""Jobs that reconcile monetary amounts across the source systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    exists,
    size,
    when,
)

from tiffin.functions.money import money_or_zero, to_money
from tiffin.functions.times import year_and_month
from tiffin.model.bonuses import (
    BALANCE_EVENT,
    EVENT_VERSION_COLUMNS,
    RANK_EVENT,
    extract_bonus_lines,
    deduplicate_outbox_events,
    extract_outbox_bonus_lines,
    get_valid_events,
)
from tiffin.model.catalog import (
    explode_menu_entries,
    get_restaurant_documents,
    get_restaurant_versions,
)
from tiffin.model.deliveries import (
    get_current_deliveries,
    get_latest_delivery_per_order,
)
from tiffin.model.orders import (
    closed_orders,
    valid_restaurant_ids,
    valid_user_ids,
    order_items,
)
from tiffin.operators.as_of import join_as_of
from tiffin.operators.dedupe import latest_per_key
from tiffin.operators.joins import lookup, mark_missing_parents
from tiffin.sources.feeds import DELIVERIES, ORDERS, OUTBOX, RANKS, RESTAURANTS, USERS
from tiffin.storage.folders import materialize


def order_amount_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """List closed orders whose amount in any system is missing or differs from the item total."""
    orders = closed_orders(ORDERS.read(spark, source)).select(
        "order_key",
        money_or_zero("order_sum").alias("item_total"),
        col("cost").alias("stated_cost"),
    )
    deliveries = get_latest_delivery_per_order(
        get_current_deliveries(DELIVERIES.read(spark, source))
    )
    bonus_lines = extract_outbox_bonus_lines(OUTBOX.read(spark, source))
    costs = bonus_lines.groupBy("order_key").agg(
        to_money(F.sum("product_cost")).alias("bonus_cost")
    )
    amounts = orders.join(
        deliveries.selectExpr("order_key", "sum AS delivery_sum"), "order_key", "left"
    ).join(costs, "order_key", "left")
    reported_amounts = array("stated_cost", "delivery_sum", "bonus_cost")
    has_mismatch = exists(reported_amounts, lambda amount: amount != col("item_total"))
    has_missing = exists(reported_amounts, lambda amount: amount.isNull())
    finding = when(has_mismatch, "mismatch").when(has_missing, "missing")
    return amounts.withColumn("finding", finding).dropna(subset="finding")


def bonus_balance_audit(spark: SparkSession, source: str) -> DataFrame:
    """Compare each member's last reported balance with the points granted and spent until then."""
    events = deduplicate_outbox_events(OUTBOX.read(spark, source))
    balances = latest_per_key(
        get_valid_events(events, BALANCE_EVENT), ["user_id"], EVENT_VERSION_COLUMNS
    )
    balances = materialize(
        balances.selectExpr("user_id", "event_ts AS reported_at", "balance")
    )
    bonus_totals = (
        lookup(extract_bonus_lines(events), balances, "user_id")
        .filter("event_ts <= reported_at")
        .groupBy("user_id")
        .agg(
            F.sum("bonus_grant").alias("granted"), F.sum("bonus_payment").alias("spent")
        )
    )
    granted = money_or_zero("granted")
    spent = money_or_zero("spent")
    return balances.join(bonus_totals, "user_id", "left").select(
        "user_id",
        col("balance").alias("reported_balance"),
        granted.alias("granted"),
        spent.alias("spent"),
        to_money(col("balance") - (granted - spent)).alias("difference"),
    )


def bonus_grant_audit(spark: SparkSession, source: str) -> DataFrame:
    """List bonus lines whose grant differs from the rank's percentage of the non-bonus payment.

    Uses the member's latest rank strictly before the transaction. Lines with no such rank, or
    with no parsable cost, cannot be checked and are excluded.
    """
    events = deduplicate_outbox_events(OUTBOX.read(spark, source))
    rank_events = latest_per_key(
        get_valid_events(events, RANK_EVENT), ["user_id", "event_ts"], ["id"]
    )
    rank_history = rank_events.selectExpr(
        "user_id", "event_ts + INTERVAL 1 MICROSECOND AS active_from", "rank_id"
    )
    bonus_lines = extract_bonus_lines(events).withColumnRenamed("id", "event_id")
    lines_with_rank = join_as_of(
        bonus_lines, materialize(rank_history), "user_id", "event_ts"
    )
    ranks = RANKS.sound(RANKS.read(spark, source)).selectExpr(
        "id AS rank_id", "bonus_percent"
    )
    expected_grant = (col("product_cost") - col("bonus_payment")) * col("bonus_percent")
    audited = lookup(
        lines_with_rank.filter("active_from <= event_ts"), ranks, "rank_id"
    ).select(
        "event_id",
        "line_no",
        "user_id",
        "order_key",
        "rank_id",
        "bonus_grant",
        to_money(expected_grant).alias("due_grant"),
    )
    return audited.filter("abs(bonus_grant - due_grant) > 0.01")


def unsettled_sales(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate closed-order items excluded from the settlement by their first exclusion cause."""
    restaurant_feed = RESTAURANTS.read(spark, source)
    menus = explode_menu_entries(
        get_restaurant_versions(get_restaurant_documents(restaurant_feed))
    )
    bonus_lines = extract_outbox_bonus_lines(OUTBOX.read(spark, source))
    order_parents = {
        "no_user": valid_user_ids(USERS.read(spark, source)),
        "no_restaurant": valid_restaurant_ids(restaurant_feed),
    }
    item_parents = {
        "no_product": menus.select("product_id").distinct(),
        "no_bonus_line": bonus_lines.select("order_key", "product_id").distinct(),
    }
    orders = mark_missing_parents(
        closed_orders(ORDERS.read(spark, source)), order_parents
    )
    items = order_items(orders.withColumnRenamed("waiting_for", "order_causes"))
    causes = concat("order_causes", "waiting_for")
    unsettled = mark_missing_parents(items, item_parents).filter(size(causes) > 0)
    return unsettled.groupBy(
        "restaurant_id",
        *year_and_month("order_date", "order"),
        causes[0].alias("cause"),
    ).agg(
        count_distinct("order_key").alias("orders_count"),
        count("*").alias("item_count"),
        to_money(F.sum(col("price") * col("quantity"))).alias("amount"),
    )
