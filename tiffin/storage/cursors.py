"""Cursors that track load progress, stored in a regular table with one row per workflow."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from tiffin.functions.times import at
from tiffin.storage.tables import Partitioning, Table, TableSpec


@dataclass(frozen=True)
class Cursor:
    """The progress of one load workflow. The defaults represent one that has never run.

    Attributes:
        load_no: Number of the last completed batch.
        last_position: Highest ``seq`` or ``id`` read from the source.
        cut_off: Time from which that batch deferred rows to a later load, if any. For a poller,
            the latest timestamp seen in the source.
    """

    load_no: int = 0
    last_position: int | None = None
    cut_off: datetime | None = None


def last_load(cursors: Iterable[Cursor]) -> int:
    """Return the highest load number among the cursors, or 0 if there are none."""
    return max((cursor.load_no for cursor in cursors), default=0)


def cursor_table(layer: str) -> TableSpec:
    """Return the spec of a layer's cursor table, partitioned by workflow to isolate writes."""
    return TableSpec(
        f"{layer}/srv_wf_settings",
        "workflow_key string, load_no bigint, last_position bigint, cut_off timestamp_ntz",
        key=("workflow_key",),
        partitioning=Partitioning("workflow_key"),
        nullable=("last_position", "cut_off"),
    )


class CursorStore:
    """Cursor storage for one layer. Save a cursor only after its data has been written."""

    def __init__(self, spark: SparkSession, root: str, layer: str):
        self._table = Table(spark, root, cursor_table(layer))

    def read(self) -> defaultdict[str, Cursor]:
        """Return the cursors by workflow name; unknown names default to the initial cursor."""
        rows = self._table.read().collect()
        return defaultdict(
            Cursor, {name: Cursor(*progress) for name, *progress in rows}
        )

    def save(self, cursors: Mapping[str, Cursor]) -> None:
        """Upsert the given cursors, leaving the others unchanged."""
        if not cursors:
            return
        cursor_structs = (
            struct(
                lit(name).alias("workflow_key"),
                lit(cursor.load_no).alias("load_no"),
                lit(cursor.last_position).alias("last_position"),
                (at(cursor.cut_off) if cursor.cut_off else lit(None)).alias("cut_off"),
            )
            for name, cursor in cursors.items()
        )
        single_row_df = self._table.spark.range(1, numPartitions=1)
        self._table.overwrite_partitions(
            single_row_df.select(inline(array(*cursor_structs)))
        )
