"""Events from the bonus system's outbox."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

from tiffin.functions.keys import content_digest
from tiffin.operators.dedupe import dedupe_content, first_of_few_repeats, first_per_key
from tiffin.operators.shred import shred, repartition_small_scan
from tiffin.sources.feeds import OUTBOX

TRANSACTION_EVENT = "bonus_transaction"
BALANCE_EVENT = "user_balance"
RANK_EVENT = "user_rank"

# Payload schema for each known event type.
PAYLOAD_SCHEMAS = {
    TRANSACTION_EVENT: """user_id bigint, order_id string, order_date timestamp_ntz,
        product_payments array<struct<product_id: string, product_name: string,
            price: decimal(14,2), quantity: int, product_cost: decimal(14,2),
            bonus_payment: decimal(14,2), bonus_grant: decimal(14,2)>>""",
    BALANCE_EVENT: "user_id bigint, balance decimal(14,2)",
    RANK_EVENT: "user_id bigint, rank_id bigint, rank_name string, rank_award decimal(19,5)",
}

# Required payload field per event type. An event is invalid if this field or ``user_id`` is null.
REQUIRED_FIELD_BY_EVENT = {
    TRANSACTION_EVENT: "order_id",
    BALANCE_EVENT: "balance",
    RANK_EVENT: "rank_id",
}

# A member's latest event is chosen by event time, with ties broken by write order.
EVENT_VERSION_COLUMNS = ("event_ts", "id")

_LINE_SCHEMA = """user_id bigint, order_id string,
    product_payments array<struct<product_id: string, quantity: int, product_cost: decimal(14,2),
        bonus_payment: decimal(14,2), bonus_grant: decimal(14,2)>>"""


def deduplicate_outbox_events(outbox: DataFrame) -> DataFrame:
    """Deduplicate valid outbox rows on all columns except ``id``, keeping the lowest ``id``."""
    return dedupe_content(OUTBOX.sound(outbox).select(*OUTBOX.schema.names), "id").drop(
        "copies"
    )


def with_digest(events: DataFrame) -> DataFrame:
    """Add ``event_digest``, a content hash that identifies replays of an event across loads."""
    return events.withColumn(
        "event_digest", content_digest("event_ts", "event_type", "event_value")
    )


def valid_event_condition(event_type: str) -> str:
    """Return the SQL predicate that a decoded event of this type must satisfy to be valid."""
    return f"user_id IS NOT NULL AND {REQUIRED_FIELD_BY_EVENT[event_type]} IS NOT NULL"


def decode_events(events: DataFrame, event_type: str) -> DataFrame:
    """Parse the payloads of one event type into typed columns, keeping malformed events."""
    filtered_events = events.filter(col("event_type") == event_type)
    return shred(filtered_events, "event_value", PAYLOAD_SCHEMAS[event_type]).drop(
        "texts"
    )


def get_valid_events(events: DataFrame, event_type: str) -> DataFrame:
    """Return decoded events of one type that have a ``user_id`` and the type's required field."""
    return (
        decode_events(events, event_type)
        .filter(valid_event_condition(event_type))
        .drop("event_value")
    )


def _parse_transactions(events: DataFrame) -> DataFrame:
    """Parse transaction events, dropping the raw payload and any events without an order id."""
    parsed = shred(
        events.filter(col("event_type") == TRANSACTION_EVENT),
        "event_value",
        _LINE_SCHEMA,
    )
    transactions = parsed.filter("order_id IS NOT NULL").withColumnRenamed(
        "order_id", "order_key"
    )
    return transactions.drop("event_type", "event_value", "texts")


def _explode_payment_lines(transactions: DataFrame) -> DataFrame:
    exploded = transactions.select(
        "*", posexplode("product_payments").alias("line_no", "line")
    )
    lines = exploded.select("*", "line.*").drop("product_payments", "line")
    return lines.filter(
        "product_id IS NOT NULL AND bonus_payment >= 0 AND bonus_grant >= 0"
    )


def extract_bonus_lines(events: DataFrame) -> DataFrame:
    """Return one row per product payment with an order id, product id and valid bonus amounts.

    ``line_no`` is the position in the payload; invalid entries are dropped without renumbering.
    """
    return _explode_payment_lines(_parse_transactions(events))


def extract_bonus_lines_with_digest(
    batch_df: DataFrame, *, few_replays: bool = False
) -> DataFrame:
    """Extract bonus lines from valid outbox rows, keyed by ``event_digest`` and ``line_no``.

    Replays within the batch are dropped; replays in later batches produce the same keys.
    Deduplication runs after parsing, so the raw payload is never shuffled. With ``few_replays``,
    duplicates are detected in a separate pass so that unique transactions skip the shuffle.
    """
    events = with_digest(repartition_small_scan(batch_df)).filter(
        col("event_type") == TRANSACTION_EVENT
    )
    if few_replays:
        return _explode_payment_lines(
            first_of_few_repeats(events, ["event_digest"], ["id"], _parse_transactions)
        )
    return _explode_payment_lines(
        first_per_key(_parse_transactions(events), ["event_digest"], ["id"])
    )


def extract_outbox_bonus_lines(outbox: DataFrame) -> DataFrame:
    """Extract deduplicated bonus lines from all valid events in the outbox."""
    return extract_bonus_lines_with_digest(OUTBOX.sound(outbox)).drop("event_digest")
