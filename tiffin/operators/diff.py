"""Row-level and key-level table diffs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    count_if,
    explode,
    lit,
    struct,
    when,
)


def compare_row_counts(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences as ``actual_rows`` and ``expected_rows``."""
    combined = actual.withColumn("_actual", lit(True)).unionByName(
        expected.withColumn("_actual", lit(False))
    )
    return combined.groupBy(*actual.columns).agg(
        count_if("_actual").alias("actual_rows"),
        count_if(~col("_actual")).alias("expected_rows"),
    )


def table_diff(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the symmetric difference of two tables, with each row's source in ``side``.

    The comparison is null-safe and accounts for duplicate rows.
    """
    count_diff = col("actual_rows") - col("expected_rows")
    side = when(count_diff > 0, "actual").otherwise("expected")
    exploded_side = explode(array_repeat(side, F.abs(count_diff).cast("int")))
    return compare_row_counts(actual, expected).select(
        exploded_side.alias("side"), *actual.columns
    )


def diff_by_key(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """Compare two tables by key, returning the non-key columns as ``old`` and ``new`` structs.

    The ``change`` column is 'inserted', 'deleted', 'updated' or 'unchanged'.
    """
    values = struct(*(column for column in after.columns if column not in key))
    old, new = col("old"), col("new")
    joined = before.select(*key, values.alias("old")).join(
        after.select(*key, values.alias("new")), list(key), "full"
    )
    return joined.withColumn(
        "change",
        when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(old != new, "updated")
        .otherwise("unchanged"),
    )
