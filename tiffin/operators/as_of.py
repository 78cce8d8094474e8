"""As-of joins that match each row to the applicable version or threshold tier."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    first,
    lead,
    lit,
    struct,
    when,
    xxhash64,
)

from tiffin.operators.dedupe import latest_per_key
from tiffin.operators.joins import lookup
from tiffin.operators.ordered import with_sliced_preceding_aggregate

# Maximum number of versions per key, or of tiers, to compare directly against each row.
SHORT_HISTORY = 128


def join_as_of(rows: DataFrame, versions: DataFrame, key: str, time: str) -> DataFrame:
    """Join each row to the version of its key that was active at ``time``.

    ``versions`` must be unique on ``key`` and ``active_from``. A row that predates all versions of
    its key gets the latest one, and a row with no versions gets nulls. Rows are never duplicated.

    Short histories use a range join by key. That is quadratic for keys with many rows and many
    versions, so only keys with long histories use a sort and forward fill instead.
    """
    version_counts = versions.groupBy(key).count()
    long_history_keys = version_counts.filter(col("count") > SHORT_HISTORY).select(key)
    if long_history_keys.isEmpty():
        return _join_by_range(rows, versions, key, time)
    range_inputs, merge_inputs = (
        [lookup(df, long_history_keys, key, how) for df in (rows, versions)]
        for how in ("anti", "semi")
    )
    return _join_by_range(*range_inputs, key, time).unionByName(
        _join_by_merge(*merge_inputs, key, time)
    )


def _join_by_merge(
    rows: DataFrame, versions: DataFrame, key: str, time: str
) -> DataFrame:
    fallback = latest_per_key(versions, [key], ["active_from"]).withColumn(
        "_from", lit(None)
    )
    all_versions = versions.withColumn("_from", col("active_from")).unionByName(
        fallback
    )
    return _join_by_forward_fill(rows, time, all_versions, "_from", [key])


def _join_by_range(
    rows: DataFrame, versions: DataFrame, key: str, time: str
) -> DataFrame:
    version_window = Window.partitionBy(key).orderBy("active_from")
    intervals = versions.withColumns(
        {
            "_first": first("active_from").over(version_window),
            "_next": lead("active_from").over(version_window),
        }
    )
    range_condition = f"""CASE WHEN _next IS NULL THEN {time} >= active_from OR {time} < _first
                       ELSE {time} >= active_from AND {time} < _next END"""
    return lookup(rows, intervals, key, "left", range_condition).drop("_first", "_next")


def join_by_threshold(
    rows: DataFrame, value_col: str, tiers: DataFrame, threshold_col: str
) -> DataFrame:
    """Left join each row to the tier with the highest threshold not exceeding ``value_col``.

    Thresholds must be unique. ``tiers`` is broadcast only after checking that it is small.
    """
    thresholds = [
        tier[0] for tier in tiers.select(threshold_col).take(SHORT_HISTORY + 1)
    ]
    if len(thresholds) > SHORT_HISTORY:
        return _join_by_forward_fill(rows, value_col, tiers, threshold_col, [])
    cases = [
        when(col(value_col) >= bound, bound)
        for bound in sorted(thresholds, reverse=True)
    ]
    binned = rows.withColumn(threshold_col, coalesce(*cases, lit(None)))
    return binned.join(broadcast(tiers), threshold_col, "left").drop(threshold_col)


def _join_by_forward_fill(
    rows: DataFrame,
    value_col: str,
    lookup_df: DataFrame,
    start: str,
    key: Sequence[str],
) -> DataFrame:
    """Union and sort the inputs, forward-filling the last lookup record at or before each row."""
    fill_cols = [column for column in lookup_df.columns if column not in (*key, start)]
    tagged_lookup = lookup_df.select(
        *key, col(start).alias("_at"), struct(start, *fill_cols).alias("_step")
    )
    # Lookup records have a null tie-breaker and sort first. The hash lets rows with the same
    # sort value be split across partitions.
    tagged_rows = rows.withColumns(
        {"_at": col(value_col), "_tie": xxhash64(*rows.columns)}
    )
    combined = tagged_rows.unionByName(tagged_lookup, allowMissingColumns=True)
    filled = with_sliced_preceding_aggregate(
        combined, key, ["_at", "_tie"], "max", col("_step"), "_found"
    )
    matched_record = when(col(value_col).isNotNull(), col("_found"))
    return filled.filter("_tie IS NOT NULL").select(
        *rows.columns, *(matched_record[column].alias(column) for column in fill_cols)
    )
