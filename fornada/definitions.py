"""DuckDB SQL reference implementations for independently verifying job results.

Each package has one file per result in its `sql` directory. A query references source tables by
name and declares its dependencies on other SQL files in a `-- uses: a, b` comment.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def sql_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def sql_definition(name: str) -> str:
    """Build a self-contained query for the named result, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_read_sql(cte)})" for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    uses_match = re.search(r"^-- uses: (.+)$", _read_sql(name), re.MULTILINE)
    direct_deps = uses_match[1].split(", ") if uses_match else []
    return [
        *dict.fromkeys(
            cte for dep in direct_deps for cte in _resolve_dependencies(dep)
        ),
        name,
    ]


def _read_sql(name: str) -> str:
    return sql_files()[name].read_text(encoding="utf-8")
