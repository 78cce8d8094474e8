"""Reference SQL for validating Spark job results against DuckDB.

The statements are stored in the ``sql`` folders next to the jobs and reference source tables by
name. A statement declares its dependencies with a ``-- uses: first, second`` directive.
"""

from __future__ import annotations

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def _read_statement(name: str) -> str:
    paths = list(Path(__file__).parent.glob(f"*/sql/{name}.sql"))
    if len(paths) != 1:
        raise KeyError(f"Expected one SQL file named {name}, found {len(paths)}")
    return paths[0].read_text(encoding="utf-8").strip()


def _collect_dependencies(statement: str, resolved: dict[str, str]) -> dict[str, str]:
    for line in statement.splitlines():
        if line.startswith(_USES_DIRECTIVE):
            for name in line.removeprefix(_USES_DIRECTIVE).replace(",", " ").split():
                if name not in resolved:
                    dependency_sql = _read_statement(name)
                    _collect_dependencies(dependency_sql, resolved)
                    resolved[name] = dependency_sql
    return resolved


def inline_dependencies(statement: str) -> str:
    """Prepend a statement's transitive dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql}\n)"
        for name, sql in _collect_dependencies(statement, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)" if ctes else statement


def load_equivalent_sql(name: str) -> str:
    """Return the complete DuckDB statement that computes ``name`` from the source tables."""
    return inline_dependencies(_read_statement(name))
