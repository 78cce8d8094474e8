"""Helpers for timezone-naive timestamps.

The warehouse stores all timestamps as ``timestamp_ntz``. Spark's ``date_trunc`` and ``date_format``
convert these through the session time zone, shifting values that fall in a daylight-saving gap, so
this module avoids both functions.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    day,
    hour,
    lit,
    make_timestamp_ntz,
    minute,
    month,
    second,
    substring_index,
    to_date,
    trunc,
    year,
)

# Sentinel end timestamp for the current version of a record.
OPEN_END = datetime(2099, 12, 31)


def at(value: datetime | date) -> Column:
    """Create a ``timestamp_ntz`` literal, treating a date as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def truncate_to_second(ts: Column | str) -> Column:
    """Truncate a timestamp to whole seconds."""
    return make_timestamp_ntz(
        year(ts), month(ts), day(ts), hour(ts), minute(ts), second(ts)
    )


def hour_start(ts: Column | str) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return make_timestamp_ntz(year(ts), month(ts), day(ts), hour(ts), lit(0), lit(0))


def month_start(ts: Column | str) -> Column:
    """Return the first day of the timestamp's month as a date."""
    return trunc(to_date(ts), "month")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")


def year_and_month(ts: Column | str, prefix: str) -> list[Column]:
    """Return the ``<prefix>_year`` and ``<prefix>_month`` grouping columns for monthly reports."""
    return [year(ts).alias(f"{prefix}_year"), month(ts).alias(f"{prefix}_month")]


def calendar_parts(ts: Column) -> list[Column]:
    """Return the ``year``, ``month``, ``day``, ``time`` (HH:MM:SS string) and ``date`` columns."""
    return [
        year(ts).alias("year"),
        month(ts).alias("month"),
        day(ts).alias("day"),
        substring_index(truncate_to_second(ts).cast("string"), " ", -1).alias("time"),
        to_date(ts).alias("date"),
    ]
