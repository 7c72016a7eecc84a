"""DuckDB reference SQL for independently validating the exact (non-approximate) queries.

``sql/<name>.sql`` implements the query of that name over the input tables. A ``-- uses: a, b``
directive exposes the results of those files as CTEs, and ``a as t`` substitutes ``a`` for the
table ``t`` in everything listed after it.
"""

from __future__ import annotations

import re
from functools import cache
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


@cache
def names() -> frozenset[str]:
    return frozenset(file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir())


def _load_sql_with_dependencies(name: str) -> dict[str, str]:
    """Load the SQL for a query and its dependencies, keyed by CTE name in dependency order."""
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    for directive in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for entry in directive.split(", "):
            dependency, _, alias = entry.partition(" as ")
            ctes |= _load_sql_with_dependencies(dependency)
            if alias:
                ctes[alias] = f"SELECT * FROM {dependency}\n"
    return {**ctes, name: sql}


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for the query ``name``."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_sql_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
