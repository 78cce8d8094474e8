"""Row-level validation jobs that quarantine invalid source records with their rejection reasons."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    col,
    count,
    explode,
    inline,
    json_object_keys,
    lit,
    substring_index,
    to_date,
    when,
)

from tiffin.functions.json_text import infer_json_key_types
from tiffin.functions.money import to_money
from tiffin.operators.joins import filter_to_scope, union_all
from tiffin.operators.rules import violated_rules, passes_rules
from tiffin.operators.shred import shred
from tiffin.session import run_concurrently
from tiffin.sources.feeds import (
    ALL_SOURCES,
    DELIVERIES,
    ORDERS,
    OUTBOX,
    RESTAURANTS,
    USERS,
    Source,
    read_feeds,
)
from tiffin.sources.rejects import rejected_rows, set_aside
from tiffin.storage.folders import materialize, new_checkpoint_path
from tiffin.storage.tables import Table, TableSpec, by_month

COMMITTED_DELIVERIES = TableSpec(
    "strict/deliveries",
    f"seq bigint, fetched_at timestamp_ntz, {DELIVERIES.payload}",
    key=("delivery_id",),
    partitioning=by_month("delivery_ts"),
    version=("seq",),
)


def valid_table_spec(source: Source) -> TableSpec:
    """Return the table spec for a feed's valid rows, with any JSON payload as typed columns."""
    typed_columns = f"seq bigint, fetched_at timestamp_ntz, {source.payload}"
    columns = typed_columns if source.payload else source.columns
    return TableSpec(
        f"valid/{source.name}", columns, key=(), partitioning=by_month("fetched_at")
    )


def split_feeds(
    spark: SparkSession, input_dir: str, sources: Sequence[Source], output: str | None
) -> list[DataFrame]:
    """Write every row of each feed to either its valid table or its rejected table.

    Returns each feed's stored rejected rows, exploded to one row per ``reason``.
    """
    output = output or new_checkpoint_path(spark, "validation")
    writes = []
    for source, df in read_feeds(spark, input_dir, sources).items():
        valid_table = Table(spark, output, valid_table_spec(source))
        writes.append(partial(valid_table.merge, source.sound(df), scope=None))
        writes.append(partial(set_aside, output, source, df))
    run_concurrently(spark, writes)
    rejected = (
        Table(spark, output, rejected_rows(source)).read() for source in sources
    )
    return [df.withColumn("reason", explode("reasons")) for df in rejected]


def validate_order_documents(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Separate valid from invalid order documents, and list every reason for each rejection."""
    (rejected,) = split_feeds(spark, source, [ORDERS], output)
    return rejected.select("seq", "reason", "order_id").distinct()


def validate_reference_documents(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Separate valid from invalid user and restaurant documents, and list all rejection reasons."""
    id_columns = {USERS: "user_id", RESTAURANTS: "restaurant_id"}
    return union_all(
        rejected.select(
            lit(feed.name).alias("source_table"),
            "seq",
            "reason",
            col(id_columns[feed]).alias("object_id"),
        )
        for feed, rejected in zip(
            id_columns, split_feeds(spark, source, list(id_columns), output)
        )
    ).distinct()


def validate_delivery_records(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Store valid delivery records as typed columns, and list validation errors by field."""
    (rejected,) = split_feeds(spark, source, [DELIVERIES], output)
    return rejected.select(
        "seq",
        substring_index("reason", ":", 1).alias("field"),
        substring_index("reason", ":", -1).alias("problem"),
    ).distinct()


def rejection_rates(spark: SparkSession, source: str) -> DataFrame:
    """Count each feed's rejections by day and reason to surface drops in source data quality.

    ``rows_read`` is the day's total row count. Duplicates are counted, as they are in a load.
    """
    validated = union_all(
        feed.typed(feed.read(spark, source)).select(
            lit(feed.name).alias("source_table"),
            to_date("fetched_at").alias("load_date"),
            violated_rules(feed.rules).alias("reasons"),
        )
        for feed in ALL_SOURCES
        if feed.clock == "fetched_at"
    )
    group_keys = ["source_table", "load_date"]
    # Every row is also counted under a null reason, which gives the day's total in the same pass.
    exploded = validated.withColumn(
        "reason", explode(array_append("reasons", lit(None)))
    )
    counts = exploded.groupBy(*group_keys, "reason").agg(
        count("*").alias("rows_rejected")
    )
    rows_read = F.max("rows_rejected").over(Window.partitionBy(*group_keys))
    return counts.withColumn("rows_read", rows_read).dropna(subset="reason")


def delivery_strict_load(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load deliveries, rejecting any poll with an invalid row, and return a summary per poll.

    The row with the highest ``seq`` is kept regardless of poll order, so all polls are validated
    in one pass and all committed polls are upserted together.
    """
    table = Table(
        spark, output or new_checkpoint_path(spark, "strict"), COMMITTED_DELIVERIES
    )
    bad_seq = when(~passes_rules(DELIVERIES.rules), col("seq")).alias("bad_seq")
    typed = DELIVERIES.typed(DELIVERIES.read(spark, source))
    records = materialize(typed.select(*COMMITTED_DELIVERIES.schema.names, bad_seq))
    validation_results = records.select("fetched_at", "seq", "bad_seq").distinct()
    polls = materialize(
        validation_results.groupBy("fetched_at").agg(
            count("*").alias("row_count"),
            count("bad_seq").alias("bad_rows"),
            F.min("bad_seq").alias("first_bad_seq"),
            (count("bad_seq") == 0).alias("committed"),
        )
    )
    table.upsert(
        filter_to_scope(records, polls.filter("committed").select("fetched_at"))
    )
    stored_counts = (
        table.read().groupBy("fetched_at").agg(count("*").alias("rows_in_table"))
    )
    return polls.join(stored_counts, "fetched_at", "left").fillna(0, "rows_in_table")


def delivery_apply_defaults(
    spark: SparkSession, source: str, default_tip: Decimal = Decimal(0)
) -> DataFrame:
    """Default the tip when it is omitted. An explicit null or invalid amount is a violation."""
    feed = DELIVERIES.read(spark, source)
    records = shred(feed, "payload", "delivery_id string, tip_sum decimal(14,2)")
    is_valid = col("tip_sum") >= 0
    is_omitted = ~array_contains(json_object_keys("payload"), "tip_sum")
    tip = when(is_valid, col("tip_sum")).when(is_omitted, lit(default_tip))
    outcome = (
        when(is_valid, "given").when(is_omitted, "defaulted").otherwise("violation")
    )
    return (
        records.dropna(subset="delivery_id")
        .select(
            "seq",
            "delivery_id",
            to_money(tip).alias("tip_sum"),
            outcome.alias("outcome"),
        )
        .distinct()
    )


def payload_key_profile(spark: SparkSession, source: str) -> DataFrame:
    """Count the top-level keys of raw payloads by value type, with first and last seen times.

    A new key, or a number that starts arriving as a string, indicates schema drift.
    """
    events = (
        OUTBOX.read(spark, source)
        .dropna(subset="event_type")
        .selectExpr(
            "'outbox:' || event_type AS source",
            "event_ts AS seen",
            "event_value AS text",
        )
    )
    deliveries = (
        DELIVERIES.read(spark, source)
        .distinct()
        .selectExpr("'delivery' AS source", "fetched_at AS seen", "payload AS text")
    )
    keys = events.union(deliveries).select(
        "source", "seen", inline(infer_json_key_types(col("text")))
    )
    return keys.groupBy("source", "json_key", "kind").agg(
        count("*").alias("payloads"),
        F.min("seen").alias("first_seen"),
        F.max("seen").alias("last_seen"),
    )
