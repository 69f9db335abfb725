"""Reference implementations in DuckDB SQL, used to validate query results independently of Spark.

A file may start with ``-- uses: a, b`` to declare dependencies on other files, which it queries as tables.
An entry of the form ``a = c`` substitutes ``c`` for ``a`` in all subsequent dependencies.
"""

import re
from collections.abc import Iterable
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"-- uses: (.*)")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def _collect_dependencies(
    sql: str, files: dict[str, Path], resolved: dict[str, str]
) -> None:
    uses_match = _USES_PATTERN.match(sql)
    for dependency in uses_match.group(1).split(", ") if uses_match else ():
        name, _, override = dependency.partition(" = ")
        if name not in resolved:
            dependency_sql = files[override or name].read_text(encoding="utf-8")
            _collect_dependencies(dependency_sql, files, resolved)
            resolved[name] = dependency_sql


def with_dependencies(sql: str, extra_files: Iterable[Path] = ()) -> str:
    """Return ``sql`` with its dependencies inlined as CTEs, resolved from this package or ``extra_files``."""
    resolved = {}
    _collect_dependencies(
        sql, _find_sql_files() | {path.stem: path for path in extra_files}, resolved
    )
    ctes = ", ".join(
        f"{name} AS (\n{dependency_sql})" for name, dependency_sql in resolved.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if resolved else sql


def has_definition(name: str) -> bool:
    return name in _find_sql_files()


def load_definition(name: str) -> str:
    """Load a query's reference SQL, which expects views named after the input tables."""
    return with_dependencies(_find_sql_files()[name].read_text(encoding="utf-8"))
