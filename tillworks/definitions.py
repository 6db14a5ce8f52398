"""Reference SQL definitions of the job results, in the DuckDB dialect.

Each package stores its definitions in its `sql` directory. They favor clarity over scalability,
and the tests validate the Spark jobs against them. `${name}` includes another definition.
"""

from __future__ import annotations

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def load_sql_definition(name: str, *extra_roots: Path) -> str:
    """Return the SQL statement that computes `name` from the input tables, with all includes expanded.

    This library's packages are searched first, followed by those under `extra_roots`.
    """
    path = _find_sql_file(name, extra_roots)
    if path is None:
        raise KeyError(f"no SQL definition of {name}")
    sql = path.read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_sql_definition(match[1], *extra_roots)})", sql
    )


def has_sql_definition(name: str, *extra_roots: Path) -> bool:
    """Return whether `name` has a SQL definition. Estimates and models have none."""
    return _find_sql_file(name, extra_roots) is not None


def _find_sql_file(name: str, extra_roots: tuple[Path, ...]) -> Path | None:
    roots = (Path(__file__).parent, *extra_roots)
    return next(
        (path for root in roots for path in root.glob(f"*/sql/{name}.sql")), None
    )
