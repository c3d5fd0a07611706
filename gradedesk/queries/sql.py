"""Independent reference implementations in DuckDB SQL, used to test the query results.

Each statement reads the input tables as views and may include another statement as a subquery with `(${its_name})`.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_duckdb_sql(name: str) -> bool:
    """Return whether a SQL statement called `name` exists."""
    return name in _SQL_FILES


def duckdb_sql(name: str) -> str:
    """Return the SQL statement called `name`, recursively expanding references to other statements."""
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: duckdb_sql(match[1]),
        _SQL_FILES[name].read_text(encoding="utf-8"),
    )
