"""Jobs that route, unnest and deduplicate the bonus system's outbox events."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from tiffin.model.bonuses import (
    PAYLOAD_SCHEMAS,
    REQUIRED_FIELD_BY_EVENT,
    decode_events,
    valid_event_condition,
    deduplicate_outbox_events,
    extract_outbox_bonus_lines,
)
from tiffin.operators.dedupe import dedupe_content
from tiffin.operators.joins import union_all
from tiffin.plans.warehouse import Warehouse
from tiffin.session import run_concurrently
from tiffin.sources.feeds import OUTBOX
from tiffin.storage.folders import materialize, scratch_space
from tiffin.storage.tables import TableSpec, by_month

_RAW_EVENT_DDL = "event_type string, event_value string"

# One table per known event type, one for malformed events of those types, one for unknown types.
ROUTES = {
    route: TableSpec(
        f"events/{route}",
        f"id bigint, event_ts timestamp_ntz, {columns}",
        key=("id",),
        partitioning=by_month("event_ts"),
    )
    for route, columns in {
        **PAYLOAD_SCHEMAS,
        "rejected": _RAW_EVENT_DDL,
        "other": _RAW_EVENT_DDL,
    }.items()
}


def route_events(events: DataFrame) -> DataFrame:
    """Add a ``route`` column and replace valid payloads of known types with their parsed fields."""
    unknown_events = events.filter(~col("event_type").isin(*PAYLOAD_SCHEMAS))
    routed_dfs = [unknown_events.withColumn("route", lit("other"))]
    for event_type in PAYLOAD_SCHEMAS:
        is_valid = expr(valid_event_condition(event_type))
        routing_columns = {
            "route": when(is_valid, event_type).otherwise("rejected"),
            "event_value": when(~is_valid, col("event_value")),
        }
        routed_dfs.append(
            decode_events(events, event_type).withColumns(routing_columns)
        )
    return union_all(routed_dfs, fill_missing=True)


def outbox_route_by_type(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the outbox to one table per route and return each event with its route."""
    warehouse = Warehouse.at(spark, output)
    with scratch_space(spark):
        routed = materialize(
            route_events(deduplicate_outbox_events(OUTBOX.read(spark, source)))
        )
        write_tasks = (
            partial(
                warehouse[spec].merge, routed.filter(col("route") == route), scope=None
            )
            for route, spec in ROUTES.items()
        )
        run_concurrently(spark, write_tasks)
    stored_dfs = (
        warehouse[spec].read().withColumn("route", lit(route))
        for route, spec in ROUTES.items()
    )
    return union_all(stored_dfs, fill_missing=True).select(
        "id", "event_ts", "route", "user_id", *REQUIRED_FIELD_BY_EVENT.values()
    )


def bonus_lines_unnest(spark: SparkSession, source: str) -> DataFrame:
    """Explode bonus transactions into one typed row per product payment."""
    return extract_outbox_bonus_lines(OUTBOX.read(spark, source)).selectExpr(
        "id AS event_id",
        "line_no",
        "order_key AS order_id",
        "product_id",
        "quantity",
        "product_cost",
        "bonus_payment",
        "bonus_grant",
    )


def outbox_dedupe_content(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate outbox rows that were replayed under new ids, and count the copies of each."""
    return dedupe_content(OUTBOX.read(spark, source), "id")
