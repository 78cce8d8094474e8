"""Streaming jobs that consume the bonus system's outbox."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, struct, when

from tiffin.model.bonuses import (
    BALANCE_EVENT,
    RANK_EVENT,
    REQUIRED_FIELD_BY_EVENT,
    get_valid_events,
    with_digest,
)
from tiffin.operators.dedupe import dedupe_content
from tiffin.operators.joins import filter_to_scope, lookup, union_all
from tiffin.plans.facts import add_bonus_lines
from tiffin.plans.loads import Load
from tiffin.plans.schema import BONUS_LINES
from tiffin.sources.feeds import OUTBOX, Feeds
from tiffin.storage.folders import materialize
from tiffin.storage.tables import TableSpec, by_hash, by_month
from tiffin.streaming.runner import StreamJob, backfill_stream

BONUS_TOTALS = TableSpec(
    "reports/bonus_totals",
    """order_id string, event_count bigint, line_count bigint, bonus_payment decimal(14,2),
    bonus_grant decimal(14,2), last_event_ts timestamp_ntz""",
    key=("order_id",),
    partitioning=by_month("last_event_ts"),
)

MEMBER_STATE = TableSpec(
    "reports/member_state",
    """user_id bigint, balance decimal(14,2), balance_ts timestamp_ntz, rank_id bigint,
    rank_ts timestamp_ntz""",
    key=("user_id",),
    partitioning=by_hash("user_id"),
    nullable=("balance", "balance_ts", "rank_id", "rank_ts"),
)

# All events tied for the latest timestamp per member and event type. Storing only the top event
# is not enough: if it turns out to duplicate one with a lower id, another tied event may outrank it.
_LATEST_EVENTS = TableSpec(
    "state/latest_member_events",
    """user_id bigint, event_type string, event_ts timestamp_ntz, event_digest binary, id bigint,
    balance decimal(14,2), rank_id bigint""",
    key=("event_digest",),
    partitioning=by_hash("user_id"),
    nullable=("balance", "rank_id"),
)


def _update_totals(load: Load, batch: Feeds) -> None:
    add_bonus_lines(
        load, OUTBOX.sound(batch[OUTBOX]).withColumn("load_no", lit(load.number))
    )
    affected_keys = (
        None
        if load.is_first
        else load.new_rows(BONUS_LINES).select("order_key").distinct()
    )
    lines = filter_to_scope(load.read(BONUS_LINES), affected_keys)
    totals = lines.groupBy(col("order_key").alias("order_id")).agg(
        count_distinct("event_digest").alias("event_count"),
        count("*").alias("line_count"),
        F.sum("bonus_payment").alias("bonus_payment"),
        F.sum("bonus_grant").alias("bonus_grant"),
        F.max("event_ts").alias("last_event_ts"),
    )
    load.warehouse[BONUS_TOTALS].upsert(totals)


def _latest_event_of_type(event_type: str) -> Column:
    event = struct("event_ts", "id", REQUIRED_FIELD_BY_EVENT[event_type])
    return F.max(when(col("event_type") == event_type, event))


def _update_members(load: Load, batch: Feeds) -> None:
    events = with_digest(OUTBOX.sound(batch[OUTBOX]))
    decoded = (
        get_valid_events(events, event_type)
        for event_type in (BALANCE_EVENT, RANK_EVENT)
    )
    incoming_events = materialize(
        union_all(decoded, fill_missing=True).select(*_LATEST_EVENTS.schema.names)
    )
    member_ids = incoming_events.select("user_id").distinct()
    candidates = filter_to_scope(load.read(_LATEST_EVENTS), member_ids).unionByName(
        incoming_events
    )
    max_timestamps = candidates.groupBy("user_id", "event_type").agg(
        F.max("event_ts").alias("event_ts")
    )
    latest_events = materialize(
        dedupe_content(
            lookup(candidates, max_timestamps, max_timestamps.columns, "semi"), "id"
        )
    )
    load.warehouse[_LATEST_EVENTS].merge(latest_events, member_ids, materialized=True)
    balance = _latest_event_of_type(BALANCE_EVENT)
    rank = _latest_event_of_type(RANK_EVENT)
    state = latest_events.groupBy("user_id").agg(
        balance["balance"].alias("balance"),
        balance["event_ts"].alias("balance_ts"),
        rank["rank_id"].alias("rank_id"),
        rank["event_ts"].alias("rank_ts"),
    )
    load.warehouse[MEMBER_STATE].upsert(state)


BONUS_TOTALS_JOB = StreamJob((OUTBOX,), _update_totals)
MEMBERS_JOB = StreamJob((OUTBOX,), _update_members)


def stream_bonus_totals(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Aggregate bonuses per order from the outbox stream, deduplicating replayed events."""
    return backfill_stream(spark, BONUS_TOTALS_JOB, source, output)[BONUS_TOTALS].read()


def stream_member_state(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Maintain each member's latest balance and rank from the outbox stream."""
    return backfill_stream(spark, MEMBERS_JOB, source, output)[MEMBER_STATE].read()
