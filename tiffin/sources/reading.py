"""Jobs for incremental reads, keyset and offset pagination, and cursor auditing."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, to_date

from tiffin.functions.times import at
from tiffin.operators.joins import lookup, union_all
from tiffin.operators.paging import keyset_batches, offset_pages
from tiffin.sources.feeds import ORDERS, OUTBOX, RESTAURANTS, USERS
from tiffin.sources.increments import read_increment
from tiffin.storage.cursors import Cursor


def outbox_increment_read(
    spark: SparkSession, source: str, loaded_until: datetime = datetime(2024, 1, 15)
) -> DataFrame:
    """Read the outbox rows after the id that a load at ``loaded_until`` would have saved.

    ``next_cursor`` is the upper bound, which is fixed before any row is read.
    """
    outbox_df = OUTBOX.read(spark, source)
    saved_position = read_increment(
        OUTBOX, outbox_df, Cursor(), loaded_until
    ).last_position
    increment = read_increment(OUTBOX, outbox_df, Cursor(last_position=saved_position))
    return increment.rows.withColumn(
        "next_cursor", lit(increment.last_position).cast("bigint")
    )


def outbox_keyset_batches(
    spark: SparkSession, source: str, size: int = 1000
) -> DataFrame:
    """Split the outbox by id into keyset batches of ``size`` rows, regardless of id gaps."""
    events_df = OUTBOX.read(spark, source).select("id", "event_ts")
    return keyset_batches(
        events_df, "id", size, F.max("event_ts").alias("last_event_ts")
    ).select(
        "batch_no", "after_id", "first_id", "last_id", "row_count", "last_event_ts"
    )


def order_offset_pages(
    spark: SparkSession,
    source: str,
    after: datetime = datetime(2022, 1, 1),
    size: int = 513,
) -> DataFrame:
    """Paginate order changes later than ``after`` by offset, breaking ties on ``order_id``."""
    changes_df = ORDERS.read(spark, source).filter(col("update_ts") > at(after))
    versions_df = changes_df.select("order_id", "update_ts").distinct()
    return offset_pages(versions_df, ["update_ts", "order_id"], size)


def cursor_progress_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report each document feed's daily high-water mark and count the rows it would skip.

    A loader that requests only documents newer than the maximum ``update_ts`` it has seen misses
    late-arriving ones. This is why the staging cursors track ``seq`` instead.
    """
    key = ["source_table", "load_date"]
    feeds_df = union_all(
        feed.read(spark, source).select(
            lit(feed.name).alias("source_table"),
            to_date("fetched_at").alias("load_date"),
            "seq",
            "update_ts",
        )
        for feed in (ORDERS, RESTAURANTS, USERS)
    ).distinct()
    # Each window partition holds one row per calendar day.
    daily_window = Window.partitionBy("source_table").orderBy("load_date")
    prior_days_window = daily_window.rowsBetween(Window.unboundedPreceding, -1)
    high_water_marks_df = feeds_df.groupBy(*key).agg(
        F.max(F.max("update_ts")).over(prior_days_window).alias("cursor_before"),
        F.max(F.max("update_ts")).over(daily_window).alias("cursor_after"),
    )
    is_skipped = expr("update_ts IS NULL OR update_ts <= cursor_before")
    counts_df = (
        lookup(feeds_df, high_water_marks_df, key)
        .groupBy(*high_water_marks_df.columns)
        .agg(count("*").alias("row_count"), count_if(is_skipped).alias("skipped_rows"))
    )
    return counts_df.select(
        *key, "row_count", "cursor_before", "cursor_after", "skipped_rows"
    )
