"""Running aggregates, row numbers and medians that stay parallel on skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from tiffin.operators.joins import lookup
from tiffin.storage.folders import materialize

Aggregate = Literal["sum", "min", "max"]

# Aggregate name -> (aggregate function, function that merges two partial results).
_AGGREGATES = {
    "sum": (F.sum, lambda left, right: coalesce(left + right, left, right)),
    "min": (F.min, least),
    "max": (F.max, greatest),
}

# Keys with at most this many rows are too small to be worth splitting across partitions.
SMALL_GROUP_ROWS = 1000


def group_sizes(df: DataFrame, key: Sequence[str]) -> tuple[int, int]:
    """Return the row count of the largest group and the total row count."""
    max_rows, total_rows = (
        df.groupBy(*key).count().agg(F.max("count"), F.sum("count")).first()
    )
    return max_rows or 0, total_rows or 0


def _has_hot_key(df: DataFrame, key: Sequence[str]) -> bool:
    max_rows, total_rows = group_sizes(df, key)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max_rows > max(SMALL_GROUP_ROWS, total_rows / num_partitions)


def _preceding_rows_window(
    key: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_preceding_aggregate(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    aggregate: Aggregate,
    value: Column,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the aggregate of ``value`` over preceding rows of the same key.

    The result is null for the first row of a key. A window processes each key in a single task, so
    it is used only after checking for skew. If ``key`` is empty or skewed, this falls back to
    ``with_sliced_preceding_aggregate``.
    """
    if not key or _has_hot_key(df, key):
        return with_sliced_preceding_aggregate(df, key, order, aggregate, value, name)
    agg_fn, _ = _AGGREGATES[aggregate]
    return df.withColumn(name, agg_fn(value).over(_preceding_rows_window(key, order)))


def with_sliced_preceding_aggregate(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    aggregate: Aggregate,
    value: Column,
    name: str,
) -> DataFrame:
    """Like ``with_preceding_aggregate``, for groups of any size.

    Rows are range-partitioned into slices that are aggregated independently. When a key spans
    multiple slices, the partial results of its earlier slices are merged in. An empty ``key``
    treats all rows as one group.
    """
    agg_fn, merge_fn = _AGGREGATES[aggregate]
    # Range boundaries are sampled, so materialize the slices to keep both reads consistent.
    partitioned = df.repartitionByRange(*key, *order)
    sliced = materialize(partitioned.withColumn("_slice", spark_partition_id()))
    slice_totals = sliced.groupBy("_slice", *key).agg(agg_fn(value).alias("_total"))
    prefix_aggs = slice_totals.select(
        struct("_slice", *key).alias("_part"),
        agg_fn("_total")
        .over(_preceding_rows_window(key, ["_slice"]))
        .alias("_carried"),
    ).filter("_carried IS NOT NULL")
    local_aggs = sliced.withColumns(
        {
            "_part": struct("_slice", *key),
            "_local": agg_fn(value).over(
                _preceding_rows_window(["_slice", *key], order)
            ),
        }
    )
    # At most one key spans each slice boundary, so the broadcast has fewer rows than slices.
    joined = local_aggs.join(broadcast(prefix_aggs), "_part", "left")
    return joined.select(
        *df.columns, merge_fn(col("_carried"), col("_local")).alias(name)
    )


def with_row_index(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a consecutive zero-based row index by ``order``, avoiding a single-partition sort."""
    indexed = with_sliced_preceding_aggregate(df, [], order, "sum", lit(1), name)
    return indexed.withColumn(name, coalesce(name, lit(0)))


def exact_summary(df: DataFrame, key: Sequence[str], value_col: str) -> DataFrame:
    """Compute ``count``, ``sum``, ``max`` and exact lower ``median`` of a non-null column per key.

    The median comes from a cumulative histogram, so no task has to hold an entire group.
    """
    histogram = materialize(df.groupBy(*key, value_col).agg(count("*").alias("_rows")))
    totals = histogram.groupBy(*key).agg(
        F.sum("_rows").alias("count"),
        F.sum(col(value_col) * col("_rows")).alias("sum"),
        F.max(value_col).alias("max"),
    )
    cumulative = with_preceding_aggregate(
        histogram, key, [value_col], "sum", col("_rows"), "_below"
    )
    rows_below = coalesce("_below", lit(0))
    is_median = (2 * rows_below < col("count")) & (
        2 * (rows_below + col("_rows")) >= col("count")
    )
    medians = lookup(cumulative, totals, key).filter(is_median)
    return medians.select(*key, "count", "sum", "max", col(value_col).alias("median"))
