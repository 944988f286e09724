"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each is stored in a ``sql`` folder next to its query and specifies the expected result without
optimizing for scale. They read snapshot tables by name and share the CTEs in ``terms.sql``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_CTES_PATH = Path(__file__).with_name("terms.sql")


def with_shared_ctes(select_sql: str) -> str:
    """Prepend the shared CTEs to a query to form a complete SQL statement."""
    return f"{_SHARED_CTES_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{select_sql}\n)"


def get_sql_definition(query: Callable) -> str | None:
    """Return the SQL definition of a query function, or ``None`` if its result is not exact."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return with_shared_ctes(path.read_text(encoding="utf-8")) if path.exists() else None
