"""Reports on the bonus system's members: ranks and balances."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lead,
    lit,
    max_by,
    struct,
)

from tiffin.functions.money import money_or_zero, to_money
from tiffin.functions.times import OPEN_END, at, month_start, year_and_month
from tiffin.model.bonuses import (
    BALANCE_EVENT,
    EVENT_VERSION_COLUMNS,
    RANK_EVENT,
    deduplicate_outbox_events,
    get_valid_events,
)
from tiffin.model.orders import closed_orders, current_users
from tiffin.operators.as_of import join_by_threshold
from tiffin.operators.dedupe import first_per_key, latest_per_key
from tiffin.operators.history import merge_unchanged_versions
from tiffin.operators.ordered import with_preceding_aggregate
from tiffin.sources.feeds import MEMBERS, ORDERS, OUTBOX, RANKS, USERS
from tiffin.storage.folders import materialize


def _load_ranks(spark: SparkSession, source: str) -> DataFrame:
    ranks = RANKS.sound(RANKS.read(spark, source))
    return ranks.withColumnsRenamed({"id": "rank_id", "name": "rank_name"})


def user_rank_history(spark: SparkSession, source: str) -> DataFrame:
    """Build each member's SCD Type 2 rank history, merging consecutive events of the same rank."""
    events = get_valid_events(
        deduplicate_outbox_events(OUTBOX.read(spark, source)), RANK_EVENT
    )
    in_range_events = events.filter(col("event_ts") < at(OPEN_END))
    versions = latest_per_key(
        in_range_events, ["user_id", "event_ts"], ["id"]
    ).selectExpr("user_id", "event_ts AS active_from", "rank_id", "rank_name")
    intervals = merge_unchanged_versions(
        materialize(versions), ["user_id"], ["rank_id"], ["rank_name"]
    )
    return intervals.select(
        "user_id", "active_from", "active_to", "rank_id", "rank_name"
    )


def bonus_balance_month_end(
    spark: SparkSession,
    source: str,
    first_month: date = date(2023, 12, 1),
    last_month: date = date(2024, 3, 1),
) -> DataFrame:
    """Return each member's month-end balances, forward-filling months with no balance events."""
    start = month_start(lit(first_month))
    end = month_start(lit(last_month))
    events = get_valid_events(
        deduplicate_outbox_events(OUTBOX.read(spark, source)), BALANCE_EVENT
    )
    events_with_month = events.withColumn(
        "month", greatest(month_start("event_ts"), start)
    )
    balances = latest_per_key(
        events_with_month.filter(col("month") <= end),
        ["user_id", "month"],
        EVENT_VERSION_COLUMNS,
    )
    # Window partitions stay small: each has at most one row per month.
    next_event_month = lead("month").over(
        Window.partitionBy("user_id").orderBy("month")
    )
    intervals = balances.withColumn(
        "through", coalesce(add_months(next_event_month, -1), end)
    )
    filled_balances = intervals.withColumn(
        "month", explode(expr("sequence(month, through, INTERVAL 1 MONTH)"))
    )
    return filled_balances.select(
        "user_id",
        *year_and_month("month", "balance"),
        "balance",
        col("event_ts").alias("reported_at"),
    )


def user_rank_from_payments(spark: SparkSession, source: str) -> DataFrame:
    """Derive the user's rank at each closed order from the running total of prior payments."""
    orders = closed_orders(ORDERS.read(spark, source))
    orders = materialize(orders.select("order_key", "user_id", "order_date", "payment"))
    running_totals = with_preceding_aggregate(
        orders, ["user_id"], ["order_date", "order_key"], "sum", col("payment"), "paid"
    ).select("order_key", "user_id", money_or_zero("paid").alias("paid_before"))
    thresholds = first_per_key(
        _load_ranks(spark, source), ["min_payment_threshold"], ["rank_id"]
    )
    return join_by_threshold(
        running_totals, "paid_before", thresholds, "min_payment_threshold"
    )


def user_loyalty_profile(spark: SparkSession, source: str) -> DataFrame:
    """Return each user's bonus membership count, total balance and latest rank."""
    events = deduplicate_outbox_events(OUTBOX.read(spark, source))
    latest_balances, latest_ranks = (
        latest_per_key(
            get_valid_events(events, event_type), ["user_id"], EVENT_VERSION_COLUMNS
        )
        for event_type in (BALANCE_EVENT, RANK_EVENT)
    )
    members = (
        MEMBERS.sound(MEMBERS.read(spark, source))
        .withColumnRenamed("id", "user_id")
        .join(latest_balances.select("user_id", "balance"), "user_id", "left")
        .join(
            latest_ranks.select("user_id", "rank_id", *EVENT_VERSION_COLUMNS),
            "user_id",
            "left",
        )
    )
    loyalty_by_user = members.groupBy(col("order_user_id").alias("user_id")).agg(
        count("*").alias("memberships"),
        to_money(F.sum("balance")).alias("balance"),
        max_by("rank_id", struct(*EVENT_VERSION_COLUMNS)).alias("rank_id"),
    )
    profiles = current_users(USERS.read(spark, source)).join(
        loyalty_by_user.join(_load_ranks(spark, source), "rank_id", "left"),
        "user_id",
        "left",
    )
    return profiles.fillna(0, "memberships").select(
        "user_id", "user_login", "memberships", "balance", "rank_id", "rank_name"
    )
