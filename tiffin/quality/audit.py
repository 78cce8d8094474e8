"""Audits of stored tables against their declared null, range, uniqueness and foreign key rules."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    map_from_arrays,
    struct,
    to_json,
    when,
)

from tiffin.functions.json_text import LOSSLESS_JSON_OPTIONS
from tiffin.operators.joins import filter_to_scope, union_all
from tiffin.operators.rules import find_duplicate_keys, violations
from tiffin.storage.folders import materialize, scratch_space
from tiffin.storage.tables import Partitioning, Table, TableSpec

VIOLATIONS = TableSpec(
    "quality/violations",
    "table_name string, rule string, row_key string",
    key=(),
    partitioning=Partitioning("table_name"),
)

# A foreign key rule's name is this prefix followed by the foreign key column.
ORPHAN_RULE_PREFIX = "orphan:"


def _to_violation_rows(
    spec: TableSpec, rule: Column, df: DataFrame, key: Sequence[str]
) -> DataFrame:
    row_key = to_json(struct(*key), LOSSLESS_JSON_OPTIONS)
    return df.select(lit(spec.name), rule, row_key).toDF(*VIOLATIONS.schema.names)


def _id_occurrences(spec: TableSpec, df: DataFrame, is_audited: bool) -> DataFrame:
    """Return a row for each ``id`` (``owners`` 1) and each audited foreign key (``owners`` 0)."""
    id_columns = [(spec, "id", 1)] if "id" in df.columns else []
    id_columns += [
        (parent, column, 0) for column, parent in spec.parents.items() if is_audited
    ]
    structs_sql = ", ".join(
        f"named_struct('owner', '{owner.name}', 'id', {column}, 'owners', {count})"
        for owner, column, count in id_columns
    )
    return df.selectExpr(f"inline(array({structs_sql}))").dropna(subset="id")


def _count_owners(occurrences: DataFrame, table_names: set[str]) -> DataFrame:
    """Sum ``owners`` per ``id`` and ``owner`` table; the sum is null if the pair never occurs.

    An order shares its id with its time, delivery and delivery fact, so their counts are shuffled
    as a single row.
    """
    sorted_names = sorted(table_names)
    sums = (F.sum(when(col("owner") == name, col("owners"))) for name in sorted_names)
    by_table = map_from_arrays(lit(sorted_names), array(*sums)).alias("by_table")
    id_counts = occurrences.groupBy("id").agg(by_table)
    return id_counts.select("id", explode("by_table").alias("owner", "owners"))


def _id_violations(
    tables: Mapping[TableSpec, DataFrame], specs: Sequence[TableSpec]
) -> Iterator[DataFrame]:
    """Yield violations for duplicate ids and orphaned foreign keys.

    A single aggregation over all ids and foreign keys finds those that do not match exactly one
    row in the owning table. No other columns are shuffled, and the tables are joined to the
    result only if it is non-empty.
    """
    specs_with_ids = [
        spec for spec, df in tables.items() if "id" in df.columns or spec.parents
    ]
    if not specs_with_ids:
        return
    ids = union_all(
        _id_occurrences(spec, tables[spec], spec in specs) for spec in specs_with_ids
    )
    id_counts = _count_owners(ids, {spec.name for spec in tables})
    invalid_ids = materialize(id_counts.filter("owners <> 1"))
    if invalid_ids.isEmpty():
        return
    for spec in specs:
        duplicates = invalid_ids.filter(
            (col("owner") == spec.name) & (col("owners") > 1)
        )
        yield _to_violation_rows(spec, lit("duplicate_id"), duplicates, ["id"])
        for column, parent in spec.parents.items():
            missing = invalid_ids.filter(
                (col("owner") == parent.name) & (col("owners") == 0)
            )
            orphans = filter_to_scope(
                tables[spec], missing.select(col("id").alias(column))
            )
            yield _to_violation_rows(
                spec, lit(ORPHAN_RULE_PREFIX + column), orphans, spec.key
            )


def find_violations(
    spark: SparkSession, root: str, specs: Sequence[TableSpec]
) -> DataFrame:
    """Return one row per violation, with its ``table_name``, ``rule`` and JSON ``row_key``."""
    all_specs = dict.fromkeys(
        table for spec in specs for table in (spec, *spec.parents.values())
    )
    tables = {spec: Table(spark, root, spec).read() for spec in all_specs}
    findings = list(_id_violations(tables, specs))
    for spec in specs:
        df, key = tables[spec], spec.key
        findings.append(
            _to_violation_rows(spec, col("rule"), violations(df, spec.rules), key)
        )
        findings.append(
            _to_violation_rows(
                spec, lit("duplicate_key"), find_duplicate_keys(df, key), key
            )
        )
    return union_all(findings)


def report_violations(
    spark: SparkSession, root: str, specs: Sequence[TableSpec]
) -> DataFrame:
    """Audit the given tables, overwrite their stored violations, and return the new ones."""
    report = Table(spark, root, VIOLATIONS)
    table_names = [spec.name for spec in specs]
    with scratch_space(spark):
        findings = find_violations(spark, root, specs)
        report.clear(table_names)
        report.overwrite_partitions(findings)
    return report.read(table_names)
