"""Parquet table definitions and key-based merge operations.

A merge is a join followed by Spark's dynamic partition overwrite, so it rewrites only the affected
partitions. It finds them with one scan of the key columns; passing candidate partitions in
``among`` avoids the full scan. Every merge is idempotent, so an interrupted load is repaired by
rerunning it. Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import date
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.types import IntegerType, StructField, StructType

from tiffin.operators.dedupe import first_of_few_repeats, first_per_key
from tiffin.operators.diff import diff_by_key
from tiffin.operators.joins import filter_to_scope, lookup
from tiffin.operators.rules import Rule, apply_defaults, enforce_rules, not_null
from tiffin.storage.folders import (
    COMPACT_CODEC,
    exists,
    list_folder,
    materialize,
    scratch_space,
)

# The directory name that Spark reads as a null partition value. It holds a zero-row file so that
# other tools can infer the schema of an empty table.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Write = Callable[[], None]


@dataclass(frozen=True)
class Partitioning:
    """A partitioning scheme based on a table column or an integer SQL expression.

    ``daily`` is a finer-grained alternative that can be selected when the table is created.
    """

    column: str
    expression: str | None = None
    daily: Partitioning | None = None

    @property
    def value(self) -> Column:
        return F.expr(self.expression or self.column).alias(self.column)


def by_month(column: str) -> Partitioning:
    """Partition by the calendar month of a timestamp or date, such as ``period=202401``."""
    month = f"(year({column}) * 100 + month({column}))"
    return Partitioning(
        "period", month, Partitioning("period_day", f"{month} * 100 + day({column})")
    )


def by_hash(key: str, num_buckets: int = 16) -> Partitioning:
    """Partition by a hash of the key, so that small updates rewrite only part of the table."""
    return Partitioning("bucket", f"pmod(hash({key}), {num_buckets})")


BY_LOAD = Partitioning("load_no")

# For tables with scattered updates, where every merge would touch every partition anyway.
# The number of files and write tasks still scales with the size of the data.
SINGLE_PARTITION = Partitioning("part", "0")


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table definition.

    Attributes:
        path: Table directory, relative to the warehouse or output location.
        columns: Column names and types, as DDL.
        key: Primary key columns.
        partitioning: Partitioning scheme.
        version: SQL expressions that order rows with the same key; an upsert keeps the highest.
        nullable: The only columns that may be null.
        checks: Row-level validation rules.
        parents: Maps each surrogate foreign key to the table whose ``id`` it references.
        defaults: Default values for columns missing from the input schema.
        keys_stay: Whether keys never change partition, letting an upsert prune the others.
        few_repeats: Whether duplicate keys are rare in a batch, so an upsert finds them first.
    """

    path: str
    columns: str
    key: tuple[str, ...]
    partitioning: Partitioning
    version: tuple[str, ...] = ()
    nullable: tuple[str, ...] = ()
    checks: tuple[Rule, ...] = ()
    parents: Mapping[str, TableSpec] = field(default_factory=dict)
    defaults: Mapping[str, object] = field(default_factory=dict)
    keys_stay: bool = False
    few_repeats: bool = False

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @cached_property
    def dtypes(self) -> list[tuple[str, str]]:
        """Column names and types, in the same format as ``DataFrame.dtypes``."""
        return [(column.name, column.dataType.simpleString()) for column in self.schema]

    @property
    def rules(self) -> tuple[Rule, ...]:
        """The not-null constraint and the declared checks."""
        required = [name for name in self.schema.names if name not in self.nullable]
        return (not_null("null_value", *required), *self.checks)


class Table:
    """A Parquet table defined by a ``TableSpec`` and stored under a root directory.

    With ``strict``, any row that violates a table rule fails the write and leaves the existing
    data unchanged.
    """

    def __init__(
        self, spark: SparkSession, root: str, spec: TableSpec, *, strict: bool = False
    ):
        self.spark = spark
        self.spec = spec
        self.strict = strict
        self.location = f"{root.rstrip('/')}/{spec.path}"

    @cached_property
    def partitioning(self) -> Partitioning:
        """The declared partitioning, unless the table was created with daily partitions."""
        declared = self.spec.partitioning
        if declared.daily and exists(
            self.spark, self._folder(_HIVE_DEFAULT_PARTITION, declared.daily)
        ):
            return declared.daily
        return declared

    def create(self, *, daily: bool = False) -> None:
        """Create an empty table with the declared schema if it does not already exist.

        With ``daily``, a monthly table is partitioned by day instead, so merges rewrite less data.
        """
        if not any(list_folder(self.spark, self.location)):
            declared = self.spec.partitioning
            self.partitioning = declared.daily if daily and declared.daily else declared
            self._no_rows().write.mode("ignore").parquet(
                self._folder(_HIVE_DEFAULT_PARTITION)
            )

    def partitions(self) -> Iterator[str]:
        """Return the values of the partitions that have been written to."""
        values = (
            name.partition("=")[2] for name in list_folder(self.spark, self.location)
        )
        return (value for value in values if value not in ("", _HIVE_DEFAULT_PARTITION))

    def read(self, partitions: Iterable[object] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. An unwritten table reads as empty."""
        if partitions is None:
            paths = [self.location] if any(self.partitions()) else []
        else:
            existing = set(self.partitions())
            paths = [
                self._folder(value) for value in partitions if str(value) in existing
            ]
        if not paths:
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in self.spec.dtypes
            )
            return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
        schema = self.spec.schema
        partition_col = self.partitioning.column
        reader = self.spark.read.option("basePath", self.location)
        if self.partitioning.expression:
            read_schema = StructType(
                [*schema, StructField(partition_col, IntegerType())]
            )
            return reader.schema(read_schema).parquet(*paths).drop(partition_col)
        df = reader.schema(schema).parquet(*paths)
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def fetch(
        self, scope: DataFrame | None, condition: Column | str = "true"
    ) -> DataFrame:
        """Read the rows of a wide table that satisfy ``condition`` and match ``scope``, if given.

        Key columns are scanned first, so the other columns are read only from matching partitions.
        """
        df = self.read().filter(condition)
        if scope is None:
            return df
        matched_df = self._stored_part(df, scope)
        partition_counts = dict(matched_df.groupBy("_held_in").count().collect())
        if sum(partition_counts.values()) < scope.count():
            scope = matched_df.select(*scope.columns)
        return filter_to_scope(self.read(partition_counts).filter(condition), scope)

    def partitions_of(self, df: DataFrame) -> list[object]:
        """Return the distinct partition values of the rows in ``df``."""
        return [
            row[0] for row in df.select(self.partitioning.value).distinct().collect()
        ]

    def partitions_on(self, days: Iterable[date] | None) -> set[int] | None:
        """Map dates to the partition values of a ``by_month`` table; None means all partitions."""
        date_format = "%Y%m" if self.partitioning.daily else "%Y%m%d"
        return (
            None if days is None else {int(day.strftime(date_format)) for day in days}
        )

    def read_after(self, load_no: int) -> DataFrame:
        """Read the rows written by loads later than ``load_no``."""
        if self.spec.partitioning == BY_LOAD:
            return self.read(
                value for value in self.partitions() if int(value) > load_no
            )
        return self.read().filter(col("load_no") > load_no)

    def append(self, df: DataFrame) -> None:
        """Append rows without checking for existing keys."""
        # A unique attempt id stops the commit from picking up files left by a killed run.
        attempt_id = random.SystemRandom().randrange(1, 2**31)
        writer = self._writer(df).option(
            "mapreduce.job.application.attempt.id", attempt_id
        )
        writer.mode("append").parquet(self.location)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions for which ``df`` has rows."""
        writer = self._writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.location)

    def clear(self, partitions: Iterable[object]) -> None:
        """Truncate the given partitions; a dynamic overwrite skips those with no incoming rows."""
        for value in set(map(str, partitions)).intersection(self.partitions()):
            self._no_rows().write.mode("overwrite").parquet(self._folder(value))

    def insert_new(self, df: DataFrame, among: Iterable[object] | None = None) -> None:
        """Insert the rows whose key does not exist yet; keys in ``df`` must be unique."""
        self.append(df.join(self.read(among), list(self.spec.key), "anti"))

    def upsert(self, df: DataFrame, *, unique: bool = False) -> None:
        """Insert new keys and update existing ones; nothing is deleted.

        If the table declares a version, ``df`` may contain duplicate keys, and an existing row is
        replaced only by a higher version. Otherwise keys must be unique and incoming rows always
        take precedence. No file is rewritten unless an existing row is replaced. Set ``unique``
        to skip deduplication when the keys are known to be unique.
        """
        key, version = self.spec.key, self.spec.version
        with scratch_space(self.spark):
            if version and not unique:
                deduplicate = (
                    first_of_few_repeats if self.spec.few_repeats else first_per_key
                )
                df = deduplicate(df, key, [F.expr(expr).desc() for expr in version])
            if not any(self.partitions()):
                self.overwrite_partitions(df)
                return
            df = materialize(self._conform(df), compact=True)
            among = self.partitions_of(df) if self.spec.keys_stay else None
            matched_df = materialize(self._contest(df, among))
            outcomes = matched_df.select("_held_in", "_wins").distinct().collect()
            if not all(is_update for _, is_update in outcomes):
                df = lookup(
                    df, matched_df.filter("NOT _wins").select(*key), key, "anti"
                )
            target_df = self.read(
                partition for partition, is_update in outcomes if is_update
            )
            self._prepare_swap(target_df, df, matched_df.filter("_wins").select(*key))()

    def amend(self, df: DataFrame, scope: DataFrame | None) -> None:
        """Like ``merge``, but diff first so that unchanged rows do not trigger a rewrite."""
        if not any(self.partitions()):
            self.overwrite_partitions(df)
            return
        key = self.spec.key
        partition_expr = self.partitioning.value
        sides = (filter_to_scope(self.read(), scope), self._conform(df))
        diff_df = diff_by_key(
            *(side.withColumn("_place", partition_expr) for side in sides), key
        )
        with scratch_space(self.spark):
            delta_df = diff_df.filter("change <> 'unchanged'").select(
                *key, "old._place", "new"
            )
            delta_df = materialize(delta_df)
            moves = (
                delta_df.select("_place", col("new._place").alias("_to"))
                .distinct()
                .collect()
            )
            upserts_df = (
                delta_df.dropna(subset="new").select(*key, "new.*").drop("_place")
            )
            self._move(upserts_df, delta_df.dropna(subset="_place").select(*key), moves)

    def merge(
        self,
        df: DataFrame,
        scope: DataFrame | None,
        *,
        materialized: bool = False,
        among: Iterable[object] | None = None,
    ) -> None:
        """Upsert ``df`` by key and delete existing rows in ``scope`` that are missing from it.

        Args:
            df: The complete replacement data for the scope.
            scope: Column values that select the rows to replace; None means the whole table.
            materialized: Whether ``df`` is cheap to read twice and independent of this table.
            among: Partitions that contain all existing rows in the scope. Others are not scanned.
        """
        if not any(self.partitions()):
            self.overwrite_partitions(df)
            return
        with scratch_space(self.spark):
            if not materialized:
                df = materialize(self._conform(df))
            self.prepare_merge(df, scope, among)()

    def prepare_merge(
        self,
        df: DataFrame,
        scope: DataFrame | None,
        among: Iterable[object] | None = None,
    ) -> Write:
        """Plan a ``merge`` of materialized rows and return a callable that performs the write.

        The table is unchanged until that call, so planning can run concurrently with steps that
        must precede the write.
        """
        df = self._conform(df)
        if not any(self.partitions()):
            return partial(self.overwrite_partitions, df)
        target_df = self.read(among)
        if scope is not None:
            scope = self._stored_part(target_df, scope).select(*scope.columns)
        return self._prepare_swap(target_df, df, scope)

    def _stored_part(self, df: DataFrame, scope: DataFrame) -> DataFrame:
        """Return the ``scope`` values present in ``df``, with their partitions as ``_held_in``.

        Most keys in a batch are new. Dropping them often makes the scope small enough to
        broadcast, which avoids shuffling full table rows in the join.
        """
        partition = self.partitioning.value.alias("_held_in")
        return materialize(
            filter_to_scope(df, scope).select(*scope.columns, partition).distinct()
        )

    def _prepare_swap(
        self, target_df: DataFrame, df: DataFrame, scope: DataFrame | None
    ) -> Write:
        delete_from, retained, insert_into = self._effect(target_df, df, scope)
        return partial(
            self._swap, df, scope, delete_from, insert_into, delete_from - retained
        )

    def _contest(self, df: DataFrame, among: Iterable[object] | None) -> DataFrame:
        """Return matched keys with their partition (``_held_in``) and update flag (``_wins``)."""
        key, version = self.spec.key, self.spec.version
        rank = struct(*map(F.expr, version or key))
        target_df = self.read(among).select(
            *key, rank.alias("_rank"), self.partitioning.value.alias("_held_in")
        )
        is_update = coalesce(rank > col("_rank"), lit(True)) if version else lit(True)
        return df.join(target_df, list(key)).select(
            *key, "_held_in", is_update.alias("_wins")
        )

    def _effect(
        self, target_df: DataFrame, df: DataFrame, scope: DataFrame | None
    ) -> list[set]:
        """Return the partitions in which a merge deletes, retains and inserts rows.

        Only key columns are read.
        """
        if scope is None:
            tagged_df = target_df.withColumn("_fate", lit("lose"))
        else:
            deletes_df = scope.withColumn("_fate", lit("lose"))
            tagged_df = lookup(target_df, deletes_df, scope.columns, "left")
        partition = self.partitioning.value
        ops_df = tagged_df.select(partition, "_fate").union(
            df.select(partition, lit("gain"))
        )
        ops = ops_df.distinct().collect()
        return [
            {value for value, op in ops if op == op_type}
            for op_type in ("lose", None, "gain")
        ]

    def _others(self, partitions: set, scope: DataFrame) -> DataFrame:
        return lookup(self.read(partitions), scope, scope.columns, "anti")

    def _move(self, df: DataFrame, scope: DataFrame, moves: list[tuple]) -> None:
        """Replace rows given their (old, new) partition pairs; None marks an insert or delete."""
        delete_from, insert_into = (
            {move[i] for move in moves} - {None} for i in (0, 1)
        )
        emptied = delete_from - insert_into
        if emptied:
            emptied -= set(self.partitions_of(self._others(emptied, scope)))
        self._swap(df, scope, delete_from, insert_into, emptied)

    def _swap(
        self,
        df: DataFrame,
        scope: DataFrame | None,
        delete_from: set,
        insert_into: set,
        emptied: set,
    ) -> None:
        """Apply deletes and inserts by partition. Those in ``emptied`` retain no existing rows."""
        if not delete_from:
            if insert_into:
                self.append(df)
            return
        if to_truncate := emptied - insert_into:
            # Truncate first, so that a failure before the write leaves no duplicate keys.
            df = materialize(df, compact=True)
            self.clear(to_truncate)
        if partially_deleted := delete_from - emptied:
            df = df.unionByName(self._others(partially_deleted, scope))
        if scope is not None and (insert_only := insert_into - delete_from):
            df = df.unionByName(self.read(insert_only))
        if partially_deleted or insert_into:
            self.overwrite_partitions(df)

    def _conform(self, df: DataFrame) -> DataFrame:
        if df.dtypes != self.spec.dtypes:
            casts = (
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.spec.dtypes
            )
            df = apply_defaults(df, self.spec.defaults).selectExpr(*casts)
        return enforce_rules(df, self.spec.rules, self.spec.name) if self.strict else df

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        partitioning = self.partitioning
        df = self._conform(df).withColumn(partitioning.column, partitioning.value)
        is_monthly = partitioning.daily is not None
        if (
            partitioning.expression
            and partitioning != SINGLE_PARTITION
            and not is_monthly
        ):
            # Rebalance to avoid a small file per task for each day or bucket. Monthly partitions
            # are too few to justify a shuffle.
            df = df.hint("rebalance", partitioning.column)
        return df.write.option("compression", COMPACT_CODEC).partitionBy(
            partitioning.column
        )

    def _no_rows(self) -> DataFrame:
        return self.read(()).drop(self.partitioning.column)

    def _folder(self, value: object, partitioning: Partitioning | None = None) -> str:
        return f"{self.location}/{(partitioning or self.partitioning).column}={value}"
