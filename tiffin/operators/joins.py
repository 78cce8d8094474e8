"""Dimension lookups and referential integrity checks."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    expr,
    lit,
    when,
)

from tiffin.storage.folders import materialize


def union_all(dfs: Iterable[DataFrame], *, fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_missing``, missing columns become nulls."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def lookup(
    df: DataFrame,
    dimension: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    condition: str = "true",
) -> DataFrame:
    """Join ``df`` to a dimension on a possibly skewed key, adding the dimension's other columns.

    Unless the dimension is small enough to broadcast, Spark has to split skewed partitions. It
    skips that optimization if the join shares a shuffle with an upstream or downstream grouping
    on the same key. Adding the key's hash to the join keys forces a separate shuffle.
    """
    left_keys = [key] if isinstance(key, str) else list(key)
    right_keys = [f"_dimension_{column}" for column in left_keys]
    key_conditions = [f"hash({', '.join(left_keys)}) = hash({', '.join(right_keys)})"]
    key_conditions += [
        f"{left} = {right}" for left, right in zip(left_keys, right_keys)
    ]
    # Join key types must match, because equal values of different types hash differently.
    if set(left_keys) - {name for name, _ in set(df.dtypes) & set(dimension.dtypes)}:
        raise TypeError(
            f"Both sides of a lookup need the columns {left_keys}, with the same types"
        )
    renamed = dimension.withColumnsRenamed(dict(zip(left_keys, right_keys)))
    return df.join(
        renamed, expr(" AND ".join([*key_conditions, f"({condition})"])), how
    ).drop(*right_keys)


def filter_to_scope(df: DataFrame, scope: DataFrame | None) -> DataFrame:
    """Semi join ``df`` to ``scope`` on all scope columns. If ``scope`` is None, keep all rows."""
    if scope is None:
        return df
    return lookup(df, scope, scope.columns, "semi")


def mark_missing_parents(df: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Add ``waiting_for``, the names of each row's missing parents in the order given.

    Each parent is a DataFrame of distinct keys whose column names match those in ``df``.
    """
    marked = df
    for name, keys in parents.items():
        marked = lookup(
            marked, keys.withColumn(f"_has_{name}", lit(True)), keys.columns, "left"
        )
    missing_parents = array(
        *(when(col(f"_has_{name}").isNull(), name) for name in parents)
    )
    return marked.select(
        *df.columns, array_compact(missing_parents).alias("waiting_for")
    )


def split_ready_and_pending(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into ready rows (empty ``waiting_for``) and rows to retry in a later load.

    The input is materialized once so that neither output recomputes it.
    """
    materialized = materialize(df, compact=True)
    return materialized.filter("size(waiting_for) = 0"), materialized.filter(
        "size(waiting_for) > 0"
    )


def find_unblocked_rows(
    pending: DataFrame, parent_name: str, parent_keys: DataFrame
) -> DataFrame:
    """Return pending rows blocked on ``parent_name`` that now have a match in ``parent_keys``."""
    return filter_to_scope(
        pending.filter(array_contains("waiting_for", parent_name)), parent_keys
    )
