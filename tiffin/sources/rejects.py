"""Quarantine tables that store invalid rows in full, with their rejection reasons."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tiffin.sources.feeds import Source
from tiffin.storage.tables import BY_LOAD, Table, TableSpec


@cache
def rejected_rows(source: Source) -> TableSpec:
    """Return the spec of a source's quarantine table. Duplicate rows are preserved."""
    return TableSpec(
        f"rejected/{source.name}",
        f"{source.columns}, reasons array<string>, load_no bigint",
        key=(),
        partitioning=BY_LOAD,
    )


def set_aside(
    root: str, source: Source, rows: DataFrame, loads: range = range(1)
) -> DataFrame:
    """Quarantine a batch's invalid rows under ``root`` and return them as stored.

    The batch uses the last load number in ``loads`` and replaces the output of failed attempts
    under any of those numbers. Load 0 denotes a full scan of the source.
    """
    table = Table(rows.sparkSession, root, rejected_rows(source))
    table.clear(loads)
    # Each task rejects only a few rows, so rebalance to avoid small files.
    rejected_df = source.unsound(rows).hint("rebalance")
    table.overwrite_partitions(rejected_df.withColumn("load_no", lit(loads[-1])))
    return table.read([loads[-1]])
