"""Write a mart that was computed in a single pass over the source tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from tiffin.quality.audit import report_violations
from tiffin.session import run_concurrently
from tiffin.sources.feeds import Feeds
from tiffin.sources.rejects import set_aside
from tiffin.storage.recovery import recover_interrupted_overwrites
from tiffin.storage.tables import Table, TableSpec


def publish(
    output: str,
    spec: TableSpec,
    updates: DataFrame,
    get_referenced_keys: Callable[[Feeds], DataFrame],
    feeds: Feeds,
) -> DataFrame:
    """Upsert a mart by its key under ``output`` and return the stored table.

    An existing row is deleted if its key is referenced by the feeds but missing from ``updates``,
    so that cancelled orders are not paid. All other rows are retained. Invalid source rows and the
    mart's rule violations are written alongside the mart.
    """
    spark = updates.sparkSession
    recover_interrupted_overwrites(spark, output)
    mart = Table(spark, output, spec)

    def write_mart() -> None:
        referenced_keys = (
            get_referenced_keys(feeds).select(*spec.key).distinct()
            if any(mart.partitions())
            else None
        )
        mart.amend(updates, referenced_keys)
        report_violations(spark, output, [spec])

    quarantine_tasks = (
        partial(set_aside, output, source, feed) for source, feed in feeds.items()
    )
    run_concurrently(spark, [write_mart, *quarantine_tasks])
    return mart.read()
