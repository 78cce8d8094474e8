"""Incremental source reads that resume from a saved cursor."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tiffin.functions.times import at
from tiffin.sources.feeds import Feeds, Source
from tiffin.storage.cursors import Cursor

# Default cutoffs that the built-in queries use to split history into successive loads.
MID_FEBRUARY = datetime(2024, 2, 15)
MID_MARCH = datetime(2024, 3, 15)


@dataclass(frozen=True)
class Increment:
    """New source rows, their count, and the cursor position to save once they are written."""

    rows: DataFrame
    row_count: int
    last_position: int | None


def is_available(source: Source, until: datetime | None) -> Column:
    """Return a predicate for rows available before ``until``.

    Rows with a null timestamp match only when there is no cutoff.
    """
    if until is None or source.clock is None:
        return lit(True)
    available_at = col(source.clock)
    return available_at.isNotNull() & (available_at < at(until))


def split_into_batches(feeds: Feeds, cutoffs: Sequence[datetime]) -> list[Feeds]:
    """Split the feeds into one batch per cutoff, plus a final batch of all remaining rows."""

    def filter_batch(
        source: Source, since: datetime | None, until: datetime | None
    ) -> DataFrame:
        df = feeds[source].filter(is_available(source, until))
        return df if since is None else df.filter(~is_available(source, since))

    intervals = pairwise([None, *cutoffs, None])
    return [
        {source: filter_batch(source, *bounds) for source in feeds}
        for bounds in intervals
    ]


def read_increment(
    source: Source, df: DataFrame, cursor: Cursor, until: datetime | None = None
) -> Increment:
    """Read the rows after the cursor that were available before ``until``.

    The cursor tracks ingestion order rather than event time, so late-arriving records are never
    skipped. Rows deferred by the previous cutoff are included even if their position is lower.
    The upper bound is fixed first; rows that arrive during the load are left for the next one.
    """
    position = col(source.position)
    new_df = df.filter(is_available(source, until))
    if cursor.last_position is not None:
        new_df = new_df.filter(
            (position > cursor.last_position) | ~is_available(source, cursor.cut_off)
        )
    row_count, upper_bound = new_df.agg(count("*"), F.max(position)).first()
    if not row_count:
        return Increment(new_df.limit(0), 0, cursor.last_position)
    if cursor.last_position is not None:
        upper_bound = max(upper_bound, cursor.last_position)
    return Increment(new_df.filter(position <= upper_bound), row_count, upper_bound)
