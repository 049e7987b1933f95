"""Reference SQL definitions of each job's expected output.

A ``<job>.sql`` file next to the job's code defines its exact result in DuckDB SQL, without optimising for
scale. Tests compare each job's output against it. A ``-- uses: a, b`` line declares dependencies on other
definitions, which the statement reads as tables.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_definition(name: str) -> str:
    """Return a job's reference SQL as a self-contained query over the source tables."""
    return expand_dependencies(_read_sql(name))


def has_definition(name: str) -> bool:
    """Return whether the job has reference SQL. Approximations and ML models are tested for accuracy instead."""
    return any(_PACKAGE_DIR.rglob(f"{name}.sql"))


def expand_dependencies(statement: str) -> str:
    """Prepend a statement's dependencies as CTEs."""
    ctes = [
        f"{name} AS (\n{_read_sql(name)})" for name in _resolve_dependencies(statement)
    ]
    return (
        "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement})"
        if ctes
        else statement
    )


def _resolve_dependencies(statement: str) -> list[str]:
    direct_deps = [
        name.strip()
        for line in _USES_PATTERN.findall(statement)
        for name in line.split(",")
    ]
    return list(
        dict.fromkeys(
            name
            for dep in direct_deps
            for name in (*_resolve_dependencies(_read_sql(dep)), dep)
        )
    )


def _read_sql(name: str) -> str:
    (path,) = _PACKAGE_DIR.rglob(f"{name}.sql")
    return path.read_text(encoding="utf-8")
