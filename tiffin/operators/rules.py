"""Declarative constraints: row-level rules, unique keys, foreign keys and column defaults."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    assert_true,
    concat,
    count,
    explode,
    expr,
    lit,
    when,
)


@dataclass(frozen=True)
class Rule:
    """A named row-level constraint, violated only if the SQL predicate ``broken_when`` is true."""

    name: str
    broken_when: str


def not_null(name: str, *columns: str) -> Rule:
    """Build a rule that rejects nulls in any of the columns."""
    return Rule(name, " OR ".join(f"{column} IS NULL" for column in columns))


def not_negative(name: str, *columns: str) -> Rule:
    """Build a rule that rejects negative values in any of the columns."""
    return Rule(name, " OR ".join(f"{column} < 0" for column in columns))


def within(name: str, expression: str, min_value: int, max_value: int) -> Rule:
    """Build a rule that requires a SQL expression to be within an inclusive range."""
    return Rule(name, f"{expression} < {min_value} OR {expression} > {max_value}")


def in_years(
    name: str, column: str, min_year: int = 2022, max_year: int = 2499
) -> Rule:
    """Build a rule that requires a date or timestamp to be in the warehouse's accepted years."""
    return within(name, f"year({column})", min_year, max_year)


def passes_rules(rules: Sequence[Rule]) -> Column:
    """Return a non-null boolean column that is true when a row violates no rules."""
    return expr(
        " AND ".join(f"({rule.broken_when}) IS NOT TRUE" for rule in rules) or "true"
    )


def violated_rules(rules: Sequence[Rule]) -> Column:
    """Return an array column with the names of the violated rules, in the order given."""
    rule_names = array(*(when(expr(rule.broken_when), rule.name) for rule in rules))
    return array_compact(rule_names.cast("array<string>"))


def violations(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return one row per input row and violated rule, with the rule's name in ``rule``."""
    return df.filter(~passes_rules(rules)).withColumn(
        "rule", explode(violated_rules(rules))
    )


def enforce_rules(df: DataFrame, rules: Sequence[Rule], dataset_name: str) -> DataFrame:
    """Return ``df`` with a lazy assertion that fails the job on the first rule violation."""
    message = concat(
        lit(f"A row of {dataset_name} breaks: "),
        array_join(violated_rules(rules), ", "),
    )
    return df.filter(assert_true(passes_rules(rules), message).isNull())


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their ``occurrences``, ignoring keys that contain nulls."""
    key_counts = (
        df.dropna(subset=list(key)).groupBy(*key).agg(count("*").alias("occurrences"))
    )
    return key_counts.filter("occurrences > 1")


def missing_parents(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Return foreign key values missing from ``parents``, with their row counts in ``child_rows``.

    Child rows are aggregated first so that a hot key cannot skew the join.
    """
    child_counts = (
        children.dropna(subset=key).groupBy(key).agg(count("*").alias("child_rows"))
    )
    return child_counts.join(parents.select(key).distinct(), key, "left_anti")


def apply_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Add missing columns with their default values. Nulls in existing columns are preserved."""
    missing_cols = {
        name: lit(value) for name, value in defaults.items() if name not in df.columns
    }
    return df.withColumns(missing_cols) if missing_cols else df
