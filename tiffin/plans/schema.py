"""Warehouse table definitions.

In the detail layer, ``id`` is the surrogate key. A column such as ``courier_id`` is the business
key in its own dimension and a foreign key to the surrogate elsewhere. Facts also denormalize
business keys (suffixed ``_key``) and the order timestamp, so that marts can be refreshed without
joining order-sized tables. ``predates_version`` flags an order older than every version of its
restaurant or product.

In addition to the three layers, ``work`` holds the state that loads persist between runs.
"""

from __future__ import annotations

from tiffin.marts.ledger import COURIER_LEDGER
from tiffin.marts.settlement import SETTLEMENT_REPORT
from tiffin.operators.rules import Rule, in_years, not_negative, within
from tiffin.storage.cursors import cursor_table
from tiffin.storage.tables import (
    BY_LOAD,
    SINGLE_PARTITION,
    Partitioning,
    TableSpec,
    by_hash,
    by_month,
)

STAGING, DETAIL, MARTS = LAYERS = ("stg", "dds", "cdm")

# Staging. In every table, load_no is the load that last wrote the row.

_ENVELOPE_DDL = "id binary, object_id string, object_value string, source_seq bigint, load_no bigint"


def _documents(name: str, partitioning: Partitioning) -> TableSpec:
    return TableSpec(
        f"stg/{name}",
        f"{_ENVELOPE_DDL}, update_ts timestamp_ntz",
        key=("object_id",),
        partitioning=partitioning,
        version=("update_ts", "source_seq"),
    )


STG_ORDERS = _documents("ordersystem_orders", by_month("update_ts"))
STG_RESTAURANTS = _documents("ordersystem_restaurants", SINGLE_PARTITION)
STG_USERS = _documents("ordersystem_users", by_hash("object_id"))

STG_RANKS = TableSpec(
    "stg/bonussystem_ranks",
    """id bigint, name string, bonus_percent decimal(19,5), min_payment_threshold decimal(19,5),
    load_no bigint""",
    key=("id",),
    partitioning=SINGLE_PARTITION,
    version=("load_no",),
)

STG_MEMBERS = TableSpec(
    "stg/bonussystem_users",
    "id bigint, order_user_id string, load_no bigint",
    key=("id",),
    partitioning=SINGLE_PARTITION,
    version=("load_no",),
)

STG_EVENTS = TableSpec(
    "stg/bonussystem_events",
    "id bigint, event_ts timestamp_ntz, event_type string, event_value string, load_no bigint",
    key=("id",),
    partitioning=by_month("event_ts"),
    version=("load_no",),
    # The outbox is append-only: an event may be re-read, but its timestamp never changes.
    keys_stay=True,
    few_repeats=True,
)

STG_COURIERS = TableSpec(
    "stg/delivery_couriers",
    _ENVELOPE_DDL,
    key=("object_id",),
    partitioning=SINGLE_PARTITION,
    version=("source_seq",),
)

STG_DELIVERIES = TableSpec(
    "stg/delivery_deliveries",
    f"{_ENVELOPE_DDL}, delivery_ts timestamp_ntz, order_key string",
    key=("object_id",),
    partitioning=by_month("delivery_ts"),
    version=("source_seq",),
    few_repeats=True,
)

# No downstream layer reads this table, so it is created only by its own load.
STG_DELIVERY_RESTAURANTS = TableSpec(
    "stg/delivery_restaurants",
    "restaurant_id string, restaurant_name string, source_seq bigint, load_no bigint",
    key=("restaurant_id",),
    partitioning=SINGLE_PARTITION,
    version=("source_seq",),
)

# Dimensions and facts.

_INTERVAL_RULE = Rule("empty_interval", "active_from >= active_to")
_RATING_RULE = within("rate_range", "rate", 1, 5)
_SALE_MEASURES = ("count", "price", "total_sum", "bonus_payment", "bonus_grant")

DM_USERS = TableSpec(
    "dds/dm_users",
    "id binary, user_id string, user_name string, user_login string",
    key=("user_id",),
    partitioning=by_hash("user_id"),
)

DM_COURIERS = TableSpec(
    "dds/dm_couriers",
    "id binary, courier_id string, courier_name string, source_seq bigint",
    key=("courier_id",),
    partitioning=SINGLE_PARTITION,
    # Bitwise NOT reverses the sort order, so the earliest ingested record is kept.
    version=("~source_seq",),
)

DM_RESTAURANTS = TableSpec(
    "dds/dm_restaurants",
    """id binary, restaurant_id string, restaurant_name string, active_from timestamp_ntz,
    active_to timestamp_ntz, source_seq bigint""",
    key=("restaurant_id", "active_from"),
    partitioning=by_month("active_from"),
    checks=(_INTERVAL_RULE,),
)

DM_PRODUCTS = TableSpec(
    "dds/dm_products",
    """id binary, product_id string, restaurant_id binary, product_name string,
    product_price decimal(14,2), active_from timestamp_ntz, active_to timestamp_ntz,
    restaurant_key string""",
    key=("product_id", "active_from"),
    partitioning=by_month("active_from"),
    checks=(_INTERVAL_RULE, not_negative("negative_price", "product_price")),
    parents={"restaurant_id": DM_RESTAURANTS},
    defaults={"product_price": 0},
)

DM_TIMESTAMPS = TableSpec(
    "dds/dm_timestamps",
    """id binary, ts timestamp_ntz, year int, month int, day int, time string, date date,
    order_key string""",
    key=("order_key",),
    partitioning=by_month("ts"),
    checks=(
        in_years("year_range", "ts"),
        within("month_range", "month", 1, 12),
        within("day_range", "day", 1, 31),
    ),
)

DM_ORDERS = TableSpec(
    "dds/dm_orders",
    """id binary, user_id binary, restaurant_id binary, timestamp_id binary, order_key string,
    order_status string, order_ts timestamp_ntz, update_ts timestamp_ntz, order_sum decimal(28,2),
    restaurant_key string, restaurant_active_from timestamp_ntz, predates_version boolean""",
    key=("order_key",),
    partitioning=by_month("order_ts"),
    nullable=("order_sum",),
    parents={
        "user_id": DM_USERS,
        "restaurant_id": DM_RESTAURANTS,
        "timestamp_id": DM_TIMESTAMPS,
    },
)

DM_DELIVERIES = TableSpec(
    "dds/dm_deliveries",
    """id binary, delivery_id string, courier_id binary, order_id binary, address string,
    delivery_ts timestamp_ntz, rate int, tip_sum decimal(14,2), order_key string,
    courier_key string""",
    key=("order_key",),
    partitioning=by_month("delivery_ts"),
    checks=(
        _RATING_RULE,
        not_negative("negative_tip", "tip_sum"),
        in_years("time_range", "delivery_ts"),
    ),
    parents={"courier_id": DM_COURIERS, "order_id": DM_ORDERS},
    defaults={"tip_sum": 0},
)

FCT_PRODUCT_SALES = TableSpec(
    "dds/fct_product_sales",
    """id binary, product_id binary, order_id binary, count bigint, price decimal(14,2),
    total_sum decimal(14,2), bonus_payment decimal(14,2), bonus_grant decimal(14,2),
    order_key string, product_key string, restaurant_key string,
    product_active_from timestamp_ntz, order_ts timestamp_ntz, update_ts timestamp_ntz,
    predates_version boolean""",
    key=("order_key", "product_key"),
    partitioning=by_month("order_ts"),
    checks=(not_negative("negative_measure", *_SALE_MEASURES),),
    parents={"product_id": DM_PRODUCTS, "order_id": DM_ORDERS},
    defaults=dict.fromkeys(_SALE_MEASURES, 0),
)

FCT_ORDER_DELIVERY = TableSpec(
    "dds/fct_order_delivery",
    """id binary, delivery_id binary, restaurant_id binary, courier_id binary, order_id binary,
    order_timestamp_id binary, rate int, order_sum decimal(14,2), tip_sum decimal(14,2),
    order_key string, courier_key string, order_ts timestamp_ntz""",
    key=("order_key",),
    partitioning=by_month("order_ts"),
    checks=(_RATING_RULE, not_negative("negative_measure", "order_sum", "tip_sum")),
    parents={
        "restaurant_id": DM_RESTAURANTS,
        "courier_id": DM_COURIERS,
        "delivery_id": DM_DELIVERIES,
        "order_id": DM_ORDERS,
        "order_timestamp_id": DM_TIMESTAMPS,
    },
)

# Journals keep every staged record, for dimensions that need the full history.

RESTAURANT_JOURNAL = TableSpec(
    "work/restaurant_journal", STG_RESTAURANTS.columns, key=(), partitioning=BY_LOAD
)
COURIER_JOURNAL = TableSpec(
    "work/courier_journal", STG_COURIERS.columns, key=(), partitioning=BY_LOAD
)

# Bonus lines are unnested once, when their event is staged.

BONUS_LINES = TableSpec(
    "work/bonus_lines",
    """event_digest binary, line_no int, event_ts timestamp_ntz, order_key string,
    product_id string, bonus_payment decimal(14,2), bonus_grant decimal(14,2), load_no bigint""",
    key=("event_digest", "line_no"),
    partitioning=by_month("event_ts"),
)

# Business keys of rows waiting for a late-arriving parent.

PENDING_ORDERS = TableSpec(
    "work/held_orders",
    "order_key string, user_id string, restaurant_id string, waiting_for array<string>",
    key=("order_key",),
    partitioning=SINGLE_PARTITION,
)
PENDING_DM_DELIVERIES = TableSpec(
    "work/held_deliveries",
    "delivery_id string, order_key string, courier_id string, waiting_for array<string>",
    key=("delivery_id",),
    partitioning=SINGLE_PARTITION,
)
PENDING_ITEMS = TableSpec(
    "work/held_items",
    "order_key string, product_id string, waiting_for array<string>",
    key=("order_key", "product_id"),
    partitioning=SINGLE_PARTITION,
)


def change_log(name: str, columns: str) -> TableSpec:
    """Return the spec of a change log, where a load records keys before modifying their rows."""
    return TableSpec(
        f"work/{name}", f"{columns}, load_no bigint", key=(), partitioning=BY_LOAD
    )


VACATED_DAYS = change_log("vacated_days", "date date")
CHANGED_ORDERS = change_log("changed_orders", "order_key string")
CHANGED_DELIVERIES = change_log("changed_deliveries", "order_key string")
CHANGED_SALES = change_log("changed_sales", "order_key string")
STALE_COURIER_MONTHS = change_log(
    "stale_courier_months",
    "courier_id string, settlement_year int, settlement_month int",
)
STALE_RESTAURANT_DAYS = change_log(
    "stale_restaurant_days", "restaurant_id string, settlement_date date"
)

STAGING_TABLES = (
    STG_RANKS,
    STG_MEMBERS,
    STG_EVENTS,
    STG_ORDERS,
    STG_RESTAURANTS,
    STG_USERS,
    STG_COURIERS,
    STG_DELIVERIES,
)
DETAIL_TABLES = (
    DM_USERS,
    DM_RESTAURANTS,
    DM_TIMESTAMPS,
    DM_COURIERS,
    DM_PRODUCTS,
    DM_ORDERS,
    DM_DELIVERIES,
    FCT_PRODUCT_SALES,
    FCT_ORDER_DELIVERY,
)
MART_TABLES = (COURIER_LEDGER, SETTLEMENT_REPORT)
LAYER_TABLES = (
    *STAGING_TABLES,
    *DETAIL_TABLES,
    *MART_TABLES,
    *map(cursor_table, LAYERS),
)
