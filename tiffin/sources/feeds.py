"""Landed source table definitions: schemas and row validation rules.

A ``*_feed`` table holds records polled from the order or delivery system. The poller adds an
ingestion sequence number (``seq``) and ``fetched_at`` to every row, with at-least-once delivery.
The ``bonus_*`` tables are copies of the bonus system's relational tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, when
from pyspark.sql.types import StructType

from tiffin.functions.times import OPEN_END
from tiffin.operators.rules import (
    Rule,
    violated_rules,
    in_years,
    not_negative,
    not_null,
    passes_rules,
    within,
)
from tiffin.operators.shred import shred, repartition_small_scan
from tiffin.storage.folders import materialize

SYSTEMS = ("orders", "bonuses", "deliveries")

# Holds the names of the violated rules on rows that have already been parsed.
_REASONS_COLUMN = "_reasons"


@dataclass(frozen=True)
class Source:
    """A source table definition.

    Attributes:
        name: Table name; the data is read from ``<source_dir>/<name>.parquet``.
        system: Source system: orders, bonuses or deliveries.
        columns: Column names and types, as DDL.
        rules: Row validation rules. A rule's name is used as the rejection reason.
        position: Monotonically increasing column used for incremental reads.
        clock: Timestamp column recording when a row became available, if any.
        payload: DDL schema of the JSON in the ``payload`` column, if any.
    """

    name: str
    system: str
    columns: str
    rules: tuple[Rule, ...]
    position: str = "seq"
    clock: str | None = "fetched_at"
    payload: str | None = None

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    def read(self, spark: SparkSession, source_dir: str) -> DataFrame:
        """Read the full table with the declared schema."""
        df = spark.read.schema(self.schema).parquet(f"{source_dir}/{self.name}.parquet")
        return df.selectExpr(*self.schema.names)

    def typed(self, df: DataFrame) -> DataFrame:
        """Parse the JSON payload, if any, into typed columns."""
        return shred(df, "payload", self.payload) if self.payload else df

    def parsed_once(
        self, df: DataFrame, fields: Sequence[str] | None = None
    ) -> DataFrame:
        """Parse, validate and materialize rows so ``sound`` and ``unsound`` skip JSON parsing.

        The whole payload is validated, but if ``fields`` is given, only those fields are kept.
        """
        if not self.payload:
            return df
        reasons = when(passes_rules(self.rules), array()).otherwise(
            violated_rules(self.rules)
        )
        validated_df = self.typed(repartition_small_scan(df)).withColumn(
            _REASONS_COLUMN, reasons
        )
        if fields is not None:
            validated_df = validated_df.select(*df.columns, *fields, _REASONS_COLUMN)
        return materialize(validated_df.drop("texts"), compact=True)

    def sound(self, df: DataFrame) -> DataFrame:
        """Return the typed rows that pass validation."""
        if _REASONS_COLUMN in df.columns:
            return df.filter(f"size({_REASONS_COLUMN}) = 0").drop(_REASONS_COLUMN)
        return self.typed(df).filter(passes_rules(self.rules)).drop("texts")

    def unsound(self, df: DataFrame) -> DataFrame:
        """Return the raw rows that fail validation, with their rejection ``reasons``."""
        if _REASONS_COLUMN in df.columns:
            rejected_df = df.filter(f"size({_REASONS_COLUMN}) > 0")
            return rejected_df.selectExpr(
                *self.schema.names, f"{_REASONS_COLUMN} AS reasons"
            )
        rejected_df = self.typed(df).filter(~passes_rules(self.rules))
        return rejected_df.select(
            *df.columns, violated_rules(self.rules).alias("reasons")
        )


Feeds = Mapping[Source, DataFrame]


def read_feeds(
    spark: SparkSession, source_dir: str, sources: Iterable[Source]
) -> Feeds:
    """Read several source tables from one directory."""
    return {source: source.read(spark, source_dir) for source in sources}


def _required_entry_fields_rule(name: str, column: str, *fields: str) -> Rule:
    """Require non-null ``fields`` in every array element. Naming them allows schema pruning."""
    return Rule(
        name,
        " OR ".join(f"exists({column}.{field}, v -> v IS NULL)" for field in fields),
    )


def _json_feed(name: str, fields: Mapping[str, str], *range_rules: Rule) -> Source:
    """Define a delivery system JSON feed, with ``<field>:<problem>`` rejection reasons."""
    rules = [Rule("payload:malformed", "texts IS NULL")]
    for field in fields:
        rules.append(
            Rule(f"{field}:missing", f"texts IS NOT NULL AND texts.{field} IS NULL")
        )
        rules.append(
            Rule(
                f"{field}:unreadable", f"texts.{field} IS NOT NULL AND {field} IS NULL"
            )
        )
    return Source(
        name,
        "deliveries",
        "seq bigint, fetched_at timestamp_ntz, payload string",
        (*rules, *range_rules),
        payload=", ".join(
            f"{field} {data_type}" for field, data_type in fields.items()
        ),
    )


ORDERS = Source(
    "order_feed",
    "orders",
    """seq bigint, fetched_at timestamp_ntz, order_id string, order_date timestamp_ntz,
    update_ts timestamp_ntz, final_status string,
    restaurant struct<id: string>, order_user struct<id: string>,
    order_items array<struct<id: string, name: string, price: decimal(14,2), quantity: int>>,
    statuses array<struct<status_id: int, dttm: timestamp_ntz>>,
    cost decimal(14,2), payment decimal(14,2),
    bonus_payment decimal(14,2), bonus_grant decimal(14,2)""",
    (
        not_null("no_update_ts", "update_ts"),
        not_null("no_status", "final_status"),
        not_null("no_date", "order_date"),
        in_years("date_range", "order_date"),
        not_null("no_restaurant", "restaurant.id"),
        not_null("no_user", "order_user.id"),
        _required_entry_fields_rule(
            "item_incomplete", "order_items", "id", "price", "quantity"
        ),
        not_negative(
            "item_negative",
            "array_min(order_items.price)",
            "array_min(order_items.quantity)",
        ),
    ),
)

RESTAURANTS = Source(
    "restaurant_feed",
    "orders",
    """seq bigint, fetched_at timestamp_ntz, restaurant_id string, name string,
    menu array<struct<_id: string, id: int, name: string, price: decimal(14,2)>>,
    update_ts timestamp_ntz""",
    (
        not_null("no_name", "name"),
        not_null("no_update_ts", "update_ts"),
        Rule("time_range", f"update_ts >= TIMESTAMP_NTZ '{OPEN_END}'"),
        _required_entry_fields_rule("entry_incomplete", "menu", "_id", "name", "price"),
        not_negative("negative_price", "array_min(menu.price)"),
    ),
)

USERS = Source(
    "user_feed",
    "orders",
    """seq bigint, fetched_at timestamp_ntz, user_id string, name string, login string,
    update_ts timestamp_ntz""",
    (
        not_null("no_name", "name"),
        not_null("no_login", "login"),
        not_null("no_update_ts", "update_ts"),
    ),
)

RANKS = Source(
    "bonus_ranks",
    "bonuses",
    "id bigint, name string, bonus_percent decimal(19,5), min_payment_threshold decimal(19,5)",
    (
        not_null("no_name", "name"),
        Rule("name_length", "length(name) > 2048"),
        not_null("no_bonus_percent", "bonus_percent"),
        not_null("no_threshold", "min_payment_threshold"),
    ),
    position="id",
    clock=None,
)

MEMBERS = Source(
    "bonus_users",
    "bonuses",
    "id bigint, order_user_id string",
    (not_null("no_order_user", "order_user_id"),),
    position="id",
    clock=None,
)

OUTBOX = Source(
    "bonus_outbox",
    "bonuses",
    "id bigint, event_ts timestamp_ntz, event_type string, event_value string",
    (
        not_null("no_event_ts", "event_ts"),
        not_null("no_event_type", "event_type"),
        not_null("no_event_value", "event_value"),
    ),
    position="id",
    clock="event_ts",
)

COURIERS = _json_feed("courier_feed", {"_id": "string", "name": "string"})

DELIVERY_RESTAURANTS = _json_feed(
    "delivery_restaurant_feed", {"_id": "string", "name": "string"}
)

DELIVERIES = _json_feed(
    "delivery_feed",
    {
        "order_id": "string",
        "order_ts": "timestamp_ntz",
        "delivery_id": "string",
        "courier_id": "string",
        "address": "string",
        "delivery_ts": "timestamp_ntz",
        "rate": "int",
        "sum": "decimal(14,2)",
        "tip_sum": "decimal(14,2)",
    },
    within("rate:out_of_range", "rate", 1, 5),
    not_negative("tip_sum:out_of_range", "tip_sum"),
    in_years("delivery_ts:out_of_range", "delivery_ts"),
)

ALL_SOURCES = (
    ORDERS,
    RESTAURANTS,
    USERS,
    RANKS,
    MEMBERS,
    OUTBOX,
    COURIERS,
    DELIVERY_RESTAURANTS,
    DELIVERIES,
)

# Manually entered customer accounts from the delivery system. Not loaded into the warehouse.
DELIVERY_CUSTOMERS = Source(
    "delivery_customers",
    "deliveries",
    "id bigint, name string, login string, addresses array<string>",
    (),
    position="id",
    clock=None,
)
