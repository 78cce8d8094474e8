"""Run context for an incremental load: incremental reads and change logging."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future
from dataclasses import dataclass, field
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from tiffin.functions.times import at
from tiffin.operators.joins import filter_to_scope, union_all
from tiffin.plans.schema import VACATED_DAYS
from tiffin.plans.warehouse import Warehouse
from tiffin.session import run_concurrently
from tiffin.storage.folders import materialize
from tiffin.storage.tables import Table, TableSpec, Write


@dataclass(frozen=True)
class Load:
    """An incremental load of one table, from watermark ``after`` to staging load ``number``.

    Overwriting a table loses the old values that identify what changed, such as the previous month
    of an order whose date changed. A load therefore first records those keys in a change log,
    which downstream loads and retries read. The initial load is a full load that logs nothing;
    its scope is None.

    The remaining attributes coordinate concurrent loads. ``new_orders`` returns the newly staged
    orders, parsed once and shared. ``awaited`` holds futures for the tables that upstream loads
    are still writing, and ``promised`` holds futures for the outputs that downstream loads await.
    """

    warehouse: Warehouse
    after: int
    number: int
    new_orders: Callable[[], DataFrame] | None = None
    awaited: Mapping[TableSpec, Future] = field(default_factory=dict)
    promised: Mapping[TableSpec, Future] = field(default_factory=dict)

    @property
    def is_first(self) -> bool:
        return self.after == 0

    def read(self, spec: TableSpec) -> DataFrame:
        """Read all rows of a table."""
        return self._loaded(spec).read()

    def new_rows(self, spec: TableSpec) -> DataFrame:
        """Read the rows of a table that were written after this load's watermark."""
        return self._loaded(spec).read_after(self.after)

    def await_parents(self) -> None:
        """Block until all upstream tables are written, propagating any upstream failure."""
        for future in self.awaited.values():
            future.result()

    def _loaded(self, spec: TableSpec) -> Table:
        if spec in self.awaited:
            self.awaited[spec].result()
        return self.warehouse[spec]

    def restatable(self, spec: TableSpec, versions: DataFrame) -> DataFrame:
        """Return a superset of the rows in an order table that new parent ``versions`` may affect.

        The filter is pushed down to skip files whose orders were last updated before the versions.
        """
        min_active_from = versions.agg(F.min("active_from")).first()[0]
        if min_active_from is None:
            return self.warehouse[spec].read(())
        return self.read(spec).filter(
            (col("update_ts") >= at(min_active_from)) | col("predates_version")
        )

    def order_days(self, timestamps: DataFrame) -> list[date] | None:
        """Return the dates under which orders placed at ``timestamps`` may be stored.

        Includes their current dates and the previous dates of re-dated or reopened orders.
        """
        if self.is_first:
            return None
        days = timestamps.select(to_date(timestamps[0])).union(self.noted(VACATED_DAYS))
        return [day for (day,) in days.distinct().collect()]

    def note(self, change_log: TableSpec, key_dfs: Iterable[DataFrame]) -> None:
        """Append keys to a change log. Each input needs the log's columns; extras are ignored."""
        columns = [name for name in change_log.schema.names if name != "load_no"]
        keys = union_all(df.select(*columns) for df in key_dfs).distinct()
        self.warehouse[change_log].append(keys.withColumn("load_no", lit(self.number)))

    def noted(self, change_log: TableSpec) -> DataFrame | None:
        """Return the unprocessed keys in a change log, with one row for each time it was logged."""
        return None if self.is_first else self.new_rows(change_log).drop("load_no")

    def scope(
        self, change_log: TableSpec, find_keys: Callable[[Load], Iterable[DataFrame]]
    ) -> DataFrame | None:
        """Log the keys from ``find_keys`` and return them with those logged by earlier attempts."""
        if not self.is_first:
            self.note(change_log, find_keys(self))
        if change_log in self.promised:
            self.promised[change_log].set_result(None)
        return self.noted(change_log)

    def prepare_facts(
        self,
        spec: TableSpec,
        facts: DataFrame,
        scope: DataFrame | None,
        stale_groups: TableSpec,
        with_group_keys: Callable[[DataFrame], DataFrame],
        days: list[date] | None,
        *,
        materialized: bool = False,
    ) -> Write:
        """Log the mart groups of the old and new facts in ``scope`` and return a deferred merge.

        Only the partitions for ``days`` are read.
        """
        table = self.warehouse[spec]
        if scope is None:
            return partial(table.merge, facts, scope)
        facts, partitions = (
            facts if materialized else materialize(facts)
        ), table.partitions_on(days)

        def log_stale_groups() -> None:
            self.note(
                stale_groups,
                map(
                    with_group_keys,
                    [filter_to_scope(table.read(partitions), scope), facts],
                ),
            )

        prepare = partial(table.prepare_merge, facts, scope, partitions)
        write, _ = run_concurrently(table.spark, [prepare, log_stale_groups])
        return write
