"""Reference SQL statements for the jobs.

Each job has a ``.sql`` file next to its code that defines its expected result over the input tables
in DuckDB's dialect, without optimizing for scale. The tests compare each job with its statement. A
``-- uses: a, b`` line makes the statements in ``a.sql`` and ``b.sql`` available as CTEs.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            resolved
            for dep in direct_deps
            for resolved in [*_resolve_dependencies(dep), dep]
        )
    )


def load_statement(name: str) -> str:
    """Return the statement in ``name.sql`` with its dependencies inlined as CTEs."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_load_sql_files()[dep]})" for dep in _resolve_dependencies(name)
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_load_sql_files()[name]})"
        if ctes
        else _load_sql_files()[name]
    )
