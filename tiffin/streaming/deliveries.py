"""Streaming jobs for hourly delivery metrics and order-to-delivery matching."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, expr, lit

from tiffin.functions.times import hour_start
from tiffin.model.deliveries import (
    IS_LOW_RATING,
    get_delivered_orders,
    get_delivery_records,
    mean_rating,
)
from tiffin.operators.joins import filter_to_scope
from tiffin.plans.loads import Load
from tiffin.plans.order_tables import CURRENT_ORDERS, upsert_orders
from tiffin.plans.refresh import refresh_groups
from tiffin.plans.schema import CHANGED_DELIVERIES, change_log
from tiffin.session import run_concurrently
from tiffin.sources.feeds import DELIVERIES, ORDERS, Feeds
from tiffin.storage.folders import materialize
from tiffin.storage.tables import TableSpec, by_month
from tiffin.streaming.runner import StreamJob, backfill_stream

_DELIVERY_DDL = """delivery_id string, courier_id string, delivery_ts timestamp_ntz, rate int,
    tip_sum decimal(14,2)"""

CURRENT_DELIVERIES = TableSpec(
    "state/deliveries",
    f"{_DELIVERY_DDL}, order_key string, seq bigint, load_no bigint",
    key=("delivery_id",),
    partitioning=by_month("delivery_ts"),
    version=("seq",),
)

MATCHES = TableSpec(
    "reports/delivered_orders",
    f"order_key string, order_sum decimal(14,2), {_DELIVERY_DDL}, order_date timestamp_ntz",
    key=("order_key",),
    partitioning=by_month("order_date"),
)

HOURLY_DELIVERIES = TableSpec(
    "reports/hourly_deliveries",
    """hour_start timestamp_ntz, deliveries bigint, couriers bigint, low_ratings bigint,
    rate_avg decimal(3,2), tips_sum decimal(14,2)""",
    key=("hour_start",),
    partitioning=by_month("hour_start"),
)

_STALE_HOURS = change_log("stale_hours", "hour_start timestamp_ntz")


def _state_rows(load: Load, delivery_feed: DataFrame) -> DataFrame:
    records = get_delivery_records(delivery_feed).withColumn(
        "load_no", lit(load.number)
    )
    return records.select(*CURRENT_DELIVERIES.schema.names)


def _orders_to_match(load: Load) -> Iterator[DataFrame]:
    """Yield rows for changed orders and orders a changed delivery references or previously matched."""
    changed_deliveries = load.new_rows(CURRENT_DELIVERIES)
    yield load.new_rows(CURRENT_ORDERS)
    yield changed_deliveries
    yield filter_to_scope(load.read(MATCHES), changed_deliveries.select("delivery_id"))


def _update_matches(load: Load, batch: Feeds) -> None:
    """Upsert and join orders and deliveries; unmatched rows stay in state for later batches."""
    upserts = [
        partial(upsert_orders, load, batch[ORDERS]),
        partial(
            load.warehouse[CURRENT_DELIVERIES].upsert,
            _state_rows(load, batch[DELIVERIES]),
        ),
    ]
    run_concurrently(load.warehouse.spark, upserts)
    scope = load.scope(CHANGED_DELIVERIES, _orders_to_match)
    join_inputs = (
        filter_to_scope(load.read(spec), scope)
        for spec in (CURRENT_ORDERS, CURRENT_DELIVERIES)
    )
    load.warehouse[MATCHES].merge(get_delivered_orders(*join_inputs), scope)


def _with_hour(deliveries: DataFrame) -> DataFrame:
    return deliveries.withColumn("hour_start", hour_start("delivery_ts"))


def _aggregate_hourly_metrics(deliveries: DataFrame) -> DataFrame:
    return deliveries.groupBy("hour_start").agg(
        count("*").alias("deliveries"),
        count_distinct("courier_id").alias("couriers"),
        count_if(expr(IS_LOW_RATING)).alias("low_ratings"),
        mean_rating(F.sum("rate"), count("*")).alias("rate_avg"),
        F.sum("tip_sum").alias("tips_sum"),
    )


def _update_hours(load: Load, batch: Feeds) -> None:
    deliveries = load.warehouse[CURRENT_DELIVERIES]
    incoming_rows = _state_rows(load, batch[DELIVERIES])
    if not load.is_first:
        incoming_rows = materialize(incoming_rows)
        existing_rows = filter_to_scope(
            deliveries.read(), incoming_rows.select("delivery_id").distinct()
        )
        load.note(_STALE_HOURS, map(_with_hour, [existing_rows, incoming_rows]))
    deliveries.upsert(incoming_rows)
    hourly_table = load.warehouse[HOURLY_DELIVERIES]
    refresh_groups(
        hourly_table,
        deliveries,
        load.noted(_STALE_HOURS),
        _with_hour,
        _aggregate_hourly_metrics,
    )


MATCH_JOB = StreamJob((ORDERS, DELIVERIES), _update_matches)
HOURLY_JOB = StreamJob((DELIVERIES,), _update_hours)


def stream_order_delivery_match(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Match closed orders with deliveries regardless of arrival order, removing stale matches."""
    return (
        backfill_stream(spark, MATCH_JOB, source, output)[MATCHES]
        .read()
        .drop("order_date")
    )


def stream_delivery_hourly(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Maintain hourly delivery counts, ratings and tips using each delivery's latest version."""
    return backfill_stream(spark, HOURLY_JOB, source, output)[HOURLY_DELIVERIES].read()
