"""Reference SQL queries for validating job output with DuckDB.

Each package stores its queries in ``sql/<name>.sql``. They are written for readability rather than scale, and
use the default settings. A ``-- needs: a, b`` line declares dependencies on other queries, included as CTEs.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_DEPENDENCY_PATTERN = re.compile(r"^-- needs: (.+)$", re.MULTILINE)


def statement_names() -> set[str]:
    """Return the names of all reference queries, covering both jobs and shared intermediate tables."""
    return set(_load_sql_files())


def sql_statement(name: str) -> str:
    """Build a self-contained query over the nine source tables, with its dependencies as CTEs."""
    ctes = ",\n".join(f"{cte} AS (\n{_load_sql_files()[cte]})" for cte in _steps(name))
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _steps(name: str) -> list[str]:
    dependencies = [
        dep
        for line in _DEPENDENCY_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys([*(cte for dep in dependencies for cte in _steps(dep)), name])
    )


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
