"""SCD Type 2 history: validity intervals, version compaction and snapshot change detection.

A version is valid in the half-open interval from ``active_from`` to ``active_to``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    lead,
    min_by,
    posexplode,
    struct,
    when,
)

from tiffin.functions.times import OPEN_END, at
from tiffin.operators.dedupe import latest_per_key
from tiffin.operators.joins import filter_to_scope, lookup
from tiffin.operators.ordered import with_preceding_aggregate


def with_next_time(
    df: DataFrame, key: Sequence[str], time_col: str, output_col: str
) -> DataFrame:
    """Add the key's next ``time_col`` value, or null if none. Times must be unique per key."""
    return with_preceding_aggregate(
        df, key, [desc(time_col)], "min", col(time_col), output_col
    )


def close_intervals(versions: DataFrame, key: Sequence[str]) -> DataFrame:
    """Set ``active_to`` to the start of the key's next version, or ``OPEN_END`` for the latest."""
    intervals = with_next_time(
        versions.drop("active_to"), key, "active_from", "active_to"
    )
    return intervals.withColumn("active_to", coalesce("active_to", at(OPEN_END)))


def merge_versions(
    history: DataFrame, changes: DataFrame, key: Sequence[str], revision_col: str
) -> DataFrame:
    """Return the updated history of the keys in ``changes``, rebuilding intervals in one pass.

    A late-arriving version splits the interval it falls in. If two versions have the same
    ``active_from``, the one with the higher ``revision_col`` is kept.
    """
    affected_history = filter_to_scope(history, changes.select(*key).distinct())
    versions = changes.unionByName(affected_history.select(*changes.columns))
    return close_intervals(
        latest_per_key(versions, [*key, "active_from"], [revision_col]), key
    )


def find_affected_rows(
    df: DataFrame, changes: DataFrame, key: str, time_col: str, version_start_col: str
) -> DataFrame:
    """Return the rows whose as-of join result may be affected by ``changes``.

    ``changes`` holds the ``key`` and ``active_from`` of added, replaced or removed versions. A row
    with a changed key is affected if its time is at or after the earliest change, or if it
    predates its matched version, which starts at ``version_start_col``.
    """
    earliest_changes = changes.groupBy(key).agg(F.min("active_from").alias("_since"))
    candidates = lookup(df, earliest_changes, key)
    return candidates.filter(
        f"{time_col} >= _since OR {time_col} < {version_start_col}"
    ).drop("_since")


def merge_unchanged_versions(
    versions: DataFrame,
    key: Sequence[str],
    tracked_cols: Sequence[str],
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge consecutive versions with identical ``tracked_cols`` into one interval.

    ``versions_merged`` holds the run length. ``extra_cols`` come from the run's first version.
    """
    values = struct(*tracked_cols)
    version_struct = struct("active_from", values.alias("values"))
    lagged = with_preceding_aggregate(
        versions, key, ["active_from"], "max", version_struct, "_previous"
    )
    run_start = when(~values.eqNullSafe(col("_previous.values")), col("active_from"))
    runs = with_preceding_aggregate(
        lagged, key, [desc("active_from")], "min", run_start, "_end"
    )
    return runs.groupBy(
        *key, *tracked_cols, coalesce("_end", at(OPEN_END)).alias("active_to")
    ).agg(
        F.min("active_from").alias("active_from"),
        count("*").alias("versions_merged"),
        *(min_by(column, "active_from").alias(column) for column in extra_cols),
    )


def snapshot_changes(
    snapshots: DataFrame,
    key: Sequence[str],
    tracked_cols: Sequence[str],
    precedence_col: str,
) -> DataFrame:
    """Detect changes between consecutive full snapshots.

    Each row has its snapshot time ``taken_at`` and the next snapshot's time ``next_at``, if any.
    For duplicate keys in a snapshot, the row with the highest ``precedence_col`` is used. The
    result has ``key``, ``changed_at`` and the structs ``old`` (null for inserts) and ``new``
    (null for deletes).

    Each row is exploded to both times, so one aggregation pairs the snapshots without a join.
    """
    exploded = snapshots.select(
        *key,
        struct(precedence_col, struct(*tracked_cols).alias("values")).alias("_entry"),
        posexplode(array("taken_at", "next_at")).alias("_age", "changed_at"),
    ).filter("changed_at IS NOT NULL")
    paired = exploded.groupBy(*key, "changed_at").agg(
        F.max(when(col("_age") == 1, col("_entry")))["values"].alias("old"),
        F.max(when(col("_age") == 0, col("_entry")))["values"].alias("new"),
    )
    return paired.filter("old IS DISTINCT FROM new")


def states_by_period(
    df: DataFrame, key: Sequence[str], version_cols: Sequence[str], period: Column
) -> DataFrame:
    """Return the rows that were the latest version of their key at the end of any period.

    ``period`` is the period in which a row arrived. Each result row is current from ``known_from``
    (inclusive) to ``known_to`` (exclusive, null if still current). Rows are deduplicated first, so
    the subsequent windows process only one row per key and period.
    """
    period_latest = latest_per_key(
        df.withColumn("known_from", period), [*key, "known_from"], version_cols
    )
    period_window = Window.partitionBy(*key).orderBy("known_from")
    is_latest = struct(*version_cols) == F.max(struct(*version_cols)).over(
        period_window
    )
    states = (
        period_latest.withColumn("_leads", is_latest).filter("_leads").drop("_leads")
    )
    return states.withColumn("known_to", lead("known_from").over(period_window))
