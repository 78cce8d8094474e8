"""Offset pagination, keyset batching and sequential id assignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tiffin.operators.ordered import with_row_index


def offset_pages(df: DataFrame, order: Sequence[str], page_size: int) -> DataFrame:
    """Add ``page_skip`` (the page's offset) and ``page_position`` (the row's index in the page).

    ``order`` must be unique, otherwise tied rows could move between pages across reads.
    """
    row_index = col("_position")
    return with_row_index(df, order, "_position").select(
        *df.columns,
        (row_index - row_index % page_size).alias("page_skip"),
        (row_index % page_size).cast("int").alias("page_position"),
    )


def keyset_batches(
    df: DataFrame, id_col: str, batch_size: int, *measures: Column
) -> DataFrame:
    """Return one row per batch of ``batch_size`` consecutive ids, numbered from 1 in ``batch_no``.

    To read a batch, query ids greater than ``after_id`` up to and including ``last_id``. The other
    columns are ``first_id``, ``row_count`` and the aggregates in ``measures``.
    """
    indexed = with_row_index(df, [id_col], "_position")
    batches = indexed.groupBy(
        expr(f"_position DIV {batch_size} + 1").alias("batch_no")
    ).agg(
        F.min(id_col).alias("first_id"),
        F.max(id_col).alias("last_id"),
        count("*").alias("row_count"),
        *measures,
    )
    cursors = batches.selectExpr("batch_no + 1 AS batch_no", "last_id AS after_id")
    return batches.join(cursors, "batch_no", "left")


def assign_next_ids(existing: DataFrame, incoming: DataFrame, key: str) -> DataFrame:
    """Return new keys with a surrogate ``id`` that continues from the maximum in ``existing``.

    Ids are assigned in key order, so they are unaffected by input order or duplicates.
    """
    max_id = existing.agg(F.max("id")).first()[0] or 0
    new_keys = incoming.select(key).distinct().join(existing, key, "left_anti")
    return with_row_index(new_keys, [key], "id").withColumn(
        "id", col("id") + (max_id + 1)
    )
