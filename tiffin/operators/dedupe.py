"""Deduplication and top-N selection per key."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, row_number

from tiffin.storage.folders import materialize

# Maximum number of duplicate keys to broadcast.
FEW_REPEATS = 500_000


def hash_prefixed_key(*key: str) -> list[Column | str]:
    """Prefix a key with its hash so the ``*_per_key`` functions sort the same groups faster.

    Spark sorts on an eight-byte key prefix and fetches both rows when prefixes tie, as they do for
    ids with a common prefix. A downstream join on the original key cannot reuse the shuffle.
    """
    return [F.hash(*key), *key]


def top_per_key(
    rows: DataFrame,
    key: Sequence[Column | str],
    order: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the limit in each map task before the shuffle, so even a heavily skewed key
    shuffles at most ``limit`` rows per task.
    """
    ranked = rows.withColumn(
        rank_col, row_number().over(Window.partitionBy(*key).orderBy(*order))
    )
    return ranked.filter(col(rank_col) <= limit)


def first_per_key(
    rows: DataFrame, key: Sequence[Column | str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. Rows that tie on ``order`` should be exact duplicates."""
    return top_per_key(rows, key, order, 1, "_place").drop("_place")


def first_of_few_repeats(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    shape: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame:
    """Like ``first_per_key``, for wide rows that are cheap to rescan and have few duplicate keys.

    Keys are counted first so that only rows with duplicate keys are shuffled. If there are more
    than ``FEW_REPEATS`` such keys, all rows are shuffled. ``shape`` is an expensive row-level
    transform, such as parsing, that runs once per row before the shuffle. It must preserve the
    ``key`` and ``order`` columns.
    """
    key_counts = rows.groupBy(*key).agg(count("*").alias("_rows"))
    aliased_keys = (col(column).alias(f"_repeated_{column}") for column in key)
    duplicate_keys = materialize(key_counts.filter("_rows > 1").select(*aliased_keys))
    duplicate_key_count = duplicate_keys.count()
    if not duplicate_key_count:
        return shape(rows)
    if duplicate_key_count > FEW_REPEATS:
        return first_per_key(shape(rows), key, order)
    conditions = [col(column).eqNullSafe(col(f"_repeated_{column}")) for column in key]
    unique, duplicates = (
        rows.join(broadcast(duplicate_keys), conditions, how)
        for how in ("anti", "semi")
    )
    return shape(unique).unionByName(first_per_key(shape(duplicates), key, order))


def latest_per_key(
    rows: DataFrame, key: Sequence[Column | str], version: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``version``, a list of columns or SQL expressions."""
    return first_per_key(rows, key, [expr(expression).desc() for expression in version])


def dedupe_content(rows: DataFrame, id_col: str) -> DataFrame:
    """Deduplicate on all non-id columns, keeping the lowest id and the row count in ``copies``."""
    content_cols = [column for column in rows.columns if column != id_col]
    deduplicated = rows.groupBy(*content_cols).agg(
        F.min(id_col).alias(id_col), count("*").alias("copies")
    )
    return deduplicated.select(*rows.columns, "copies")
