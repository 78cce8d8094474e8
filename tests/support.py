"""Helpers for comparing Spark results with DuckDB and inspecting query plans and data files."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tiffin.equivalent_sql import load_equivalent_sql

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(
    source_dir: str, cutoff: datetime | None = None
) -> duckdb.DuckDBPyConnection:
    """Connect to DuckDB with a view per source table, optionally limited to rows before ``cutoff``."""
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        relation = connection.read_parquet(str(file_pattern))
        ts_col = next(
            (name for name in ("fetched_at", "event_ts") if name in relation.columns),
            None,
        )
        if cutoff and ts_col:
            relation = relation.filter(f"{ts_col} < TIMESTAMP '{cutoff}'")
        relation.create_view(path.stem)
    return connection


def run_reference_sql(
    sql_name: str, source_dir: str, cutoff: datetime | None = None
) -> list[tuple]:
    """Run one of the library's reference SQL files in DuckDB and return its rows."""
    return (
        connect_duckdb(source_dir, cutoff).sql(load_equivalent_sql(sql_name)).fetchall()
    )


def _normalize_value(value: object) -> object:
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return bytes(value) if isinstance(value, bytearray) else value


def to_multiset(rows: DataFrame | list) -> Counter:
    """Convert rows to a multiset of normalized tuples."""
    return Counter(
        map(_normalize_value, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra = list(actual_rows - expected_rows)
    missing = list(expected_rows - actual_rows)
    assert (
        not extra and not missing
    ), f"{len(extra)} unexpected, such as {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def assert_equals_relation(
    actual: DataFrame, expected: duckdb.DuckDBPyRelation
) -> None:
    """Assert that a DataFrame and a DuckDB relation have the same column names, types and rows."""
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert actual.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(actual, expected.fetchall())


def assert_matches_sql(
    actual: DataFrame, sql_name: str, source_dir: str, cutoff: datetime | None = None
) -> None:
    connection = connect_duckdb(source_dir, cutoff)
    assert_equals_relation(actual, connection.sql(load_equivalent_sql(sql_name)))


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def list_data_files(directory: str | Path) -> set[Path]:
    """Return the Parquet files under a directory. Every write produces new file names."""
    return set(Path(directory).rglob("*.parquet"))


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def run_ahead(request, check: Callable[[str], None]) -> Iterator[dict[str, Future]]:
    """Submit ``check`` for the ``name`` of each selected test that uses the requesting fixture.

    Checks run in a thread pool, since a single small job leaves most cores idle.
    """
    tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    names = [test.callspec.params["name"] for test in tests]
    pool = ThreadPoolExecutor(max_workers=6)
    try:
        yield {name: pool.submit(check, name) for name in names}
    finally:
        pool.shutdown(cancel_futures=True)
