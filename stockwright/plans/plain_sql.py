"""Reference implementations of the queries in plain DuckDB SQL.

The files in ``sql`` are named after their queries. They favour clarity over scalability, so they serve as
a readable specification, and the tests compare each query's result with its reference SQL. ``${name}``
includes another file, or common table expressions from ``sql/shared``.
"""

from __future__ import annotations

import re
from importlib import resources

SQL_FILES = resources.files(__package__) / "sql"


def list_sql_queries() -> list[str]:
    """Return the sorted names of the queries that have a reference SQL file."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in SQL_FILES.iterdir()
        if file.name.endswith(".sql")
    )


def load_sql(name: str) -> str:
    """Load a query's SQL with includes expanded. The SQL expects views named after the tables."""
    file = SQL_FILES / f"{name}.sql"
    return expand_includes(
        (file if file.is_file() else SQL_FILES / "shared" / file.name).read_text(
            encoding="utf-8"
        )
    )


def expand_includes(sql: str) -> str:
    """Recursively replace each ``${name}`` placeholder with the contents of the named SQL file."""
    return re.sub(r"\$\{(\w+)\}", lambda match: load_sql(match[1]), sql)
