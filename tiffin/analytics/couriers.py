"""Reports on couriers: roster changes, payout adjustments, anomalies and delivery times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    date_sub,
    exp,
    explode,
    hour,
    lit,
    log,
    percentile_approx,
    to_date,
    when,
)

from tiffin.functions.money import money_or_zero, to_money
from tiffin.functions.times import month_start, seconds_between, year_and_month
from tiffin.marts.ledger import (
    COURIER_LEDGER,
    LEDGER_SOURCES,
    build_ledger_rows,
    compute_monthly_payouts,
    get_payable_deliveries,
    with_courier_month,
)
from tiffin.marts.terms import STANDARD_TERMS, Terms
from tiffin.model.deliveries import (
    DELIVERY_PRECEDENCE,
    get_courier_records,
    get_current_deliveries,
    get_delivery_records,
    listed_couriers,
)
from tiffin.model.orders import (
    DOCUMENT_VERSION_COLUMNS,
    get_order_states,
    filter_payable_orders,
)
from tiffin.operators.dedupe import latest_per_key
from tiffin.operators.history import snapshot_changes, states_by_period, with_next_time
from tiffin.operators.joins import lookup
from tiffin.operators.outliers import score_group_means
from tiffin.sources.feeds import (
    COURIERS,
    DELIVERIES,
    ORDERS,
    RESTAURANTS,
    USERS,
    Feeds,
    read_feeds,
)
from tiffin.storage.folders import materialize


def courier_roster_changes(spark: SparkSession, source: str) -> DataFrame:
    """Diff consecutive roster snapshots to find couriers who joined, left or were renamed."""
    records = materialize(get_courier_records(COURIERS.read(spark, source)))
    records = records.withColumnRenamed("fetched_at", "taken_at")
    snapshots = with_next_time(
        records.select("taken_at").distinct(), [], "taken_at", "next_at"
    )
    entries = lookup(records, snapshots, "taken_at")
    return snapshot_changes(
        entries, ["courier_id"], ["courier_name"], "seq"
    ).selectExpr(
        "changed_at AS pulled_at",
        "courier_id",
        "IF(old IS NULL, 'joined', IF(new IS NULL, 'left', 'renamed')) AS change",
        "old.courier_name AS old_name",
        "new.courier_name AS new_name",
    )


def _build_payable_intervals(feeds: Feeds, settlement_period: Column) -> DataFrame:
    """Return every pair of order and delivery versions visible to at least one settlement.

    ``settlement_period`` is the first settlement month in which a feed row is visible. Each pair
    is valid for the months in ``[since, until)``; ``until`` is null if the pair is still current.
    """

    def get_first_seen_period(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key).agg(F.min(settlement_period).alias(f"{key}_since"))

    order_versions = states_by_period(
        get_order_states(feeds[ORDERS]),
        ["order_key"],
        DOCUMENT_VERSION_COLUMNS,
        settlement_period,
    )
    orders = filter_payable_orders(order_versions)
    orders = lookup(
        orders, get_first_seen_period(USERS.sound(feeds[USERS]), "user_id"), "user_id"
    )
    restaurants = get_first_seen_period(
        RESTAURANTS.sound(feeds[RESTAURANTS]), "restaurant_id"
    )
    orders = lookup(orders, restaurants, "restaurant_id").selectExpr(
        "order_key",
        "order_date",
        "order_sum",
        "greatest(known_from, user_id_since, restaurant_id_since) AS order_since",
        "known_to AS order_until",
    )
    delivery_versions = states_by_period(
        get_delivery_records(feeds[DELIVERIES]),
        ["delivery_id"],
        ["seq"],
        settlement_period,
    )
    couriers = get_first_seen_period(get_courier_records(feeds[COURIERS]), "courier_id")
    version_pairs = lookup(
        lookup(delivery_versions, couriers, "courier_id"), orders, "order_key"
    )
    return version_pairs.selectExpr(
        "*",
        "greatest(order_since, known_from, courier_id_since) AS since",
        "least(order_until, known_to) AS until",
    ).filter("until IS NULL OR since < until")


def courier_payout_adjustments(
    spark: SparkSession,
    source: str,
    settlement_day: int = 10,
    terms: Terms = STANDARD_TERMS,
) -> DataFrame:
    """Compute courier underpayments and overpayments caused by data changes after settlement.

    Each month is settled using the data fetched before ``settlement_day`` of the next month. All
    months are reconstructed in one pass instead of running the ledger once per month.
    """
    settlement_period = month_start(date_sub(to_date("fetched_at"), settlement_day - 1))
    intervals = _build_payable_intervals(
        read_feeds(spark, source, LEDGER_SOURCES), settlement_period
    )
    month = month_start("order_date")
    is_current = col("until").isNull()
    was_paid = (col("since") <= month) & (is_current | (month < col("until")))
    views = array_compact(array(when(was_paid, "paid"), when(is_current, "final")))
    deliveries_by_view = with_courier_month(intervals).withColumn(
        "view", explode(views)
    )
    dedupe_key = ["view", "order_key", "settlement_year", "settlement_month"]
    deduplicated = latest_per_key(deliveries_by_view, dedupe_key, DELIVERY_PRECEDENCE)

    def sum_for_view(view: str, measure: str) -> Column:
        return F.sum(when(col("view") == view, col(measure)).otherwise(0))

    ledger_key = COURIER_LEDGER.key
    payouts = compute_monthly_payouts(deduplicated, terms, ["view", *ledger_key])
    comparison = payouts.groupBy(*ledger_key).agg(
        sum_for_view("paid", "orders_count").alias("paid_orders"),
        sum_for_view("final", "orders_count").alias("final_orders"),
        money_or_zero(sum_for_view("paid", "courier_reward_sum")).alias("paid_reward"),
        money_or_zero(sum_for_view("final", "courier_reward_sum")).alias(
            "final_reward"
        ),
    )
    changed = comparison.filter(
        "paid_orders <> final_orders OR paid_reward <> final_reward"
    )
    return changed.withColumn(
        "adjustment", to_money(col("final_reward") - col("paid_reward"))
    )


def detect_courier_month_outliers(
    deliveries: DataFrame, threshold: float = 3.5
) -> DataFrame:
    """Return one row per courier, month and ``measure`` that is an outlier.

    An outlier is at least ``threshold`` deviations from the baseline. Ratings, tips and order
    counts are compared across couriers within each month. Order counts use a log scale because
    workloads are naturally skewed.
    """
    month_columns = ["settlement_year", "settlement_month"]
    key = ["courier_id", *month_columns]
    metrics = deliveries.selectExpr(
        *key, "double(rate) AS rating", "double(tip_sum) AS tip"
    )
    log_volumes = deliveries.groupBy(*key).agg(lit("volume"), log(count("*")))
    observations = metrics.unpivot(key, ["rating", "tip"], "measure", "value").union(
        log_volumes
    )
    scored = score_group_means(
        observations, "courier_id", [*month_columns, "measure"], "value"
    )
    is_volume = col("measure") == "volume"
    return scored.filter(F.abs("score") >= threshold).withColumns(
        {
            name: when(is_volume, exp(name)).otherwise(col(name))
            for name in ("value", "usual")
        }
    )


def courier_payout_anomalies(
    spark: SparkSession, source: str, threshold: float = 3.5
) -> DataFrame:
    """Return courier months with an outlier mean rating, mean tip or volume, and their payouts."""
    feeds = read_feeds(spark, source, LEDGER_SOURCES)
    key = list(COURIER_LEDGER.key)
    couriers = listed_couriers(feeds[COURIERS])
    deliveries = get_payable_deliveries(feeds, couriers).select(
        *key, "order_sum", "rate", "tip_sum"
    )
    deliveries = materialize(deliveries)
    payouts = build_ledger_rows(deliveries, couriers).select(
        *key, "courier_name", "orders_count", "courier_reward_sum"
    )
    return payouts.join(detect_courier_month_outliers(deliveries, threshold), key)


def approx_delivery_time_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate p50, p90 and p99 delivery times by order month and hour.

    The quantile sketches are mergeable across tasks, with a relative rank error of at most 0.001.
    """
    deliveries = get_current_deliveries(DELIVERIES.read(spark, source)).filter(
        "delivery_ts >= order_ts"
    )
    duration_seconds = seconds_between(col("order_ts"), col("delivery_ts"))
    percentiles = (50, 90, 99)
    estimates = percentile_approx(
        duration_seconds, [pct / 100 for pct in percentiles], 1000
    )
    return deliveries.groupBy(
        *year_and_month("order_ts", "order"), hour("order_ts").alias("order_hour")
    ).agg(
        count("*").alias("deliveries"),
        *(
            estimates[index].alias(f"p{pct}_seconds")
            for index, pct in enumerate(percentiles)
        ),
    )
