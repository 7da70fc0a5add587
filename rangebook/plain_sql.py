"""Reference implementations of the queries in plain DuckDB SQL.

A query's SQL is in the ``.sql`` file of the same name next to its module. It defines the result
as directly as possible, with pairwise joins and global windows, and the tests compare the Spark
query against it. The files read an export's inputs as views and share ``definitions.sql``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_DEFINITIONS_PATH = Path(__file__).with_name("definitions.sql")


def get_plain_sql(query: Callable) -> str | None:
    """Return a query's complete reference SQL, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return with_definitions(path.read_text()) if path.exists() else None


def with_definitions(select_sql: str) -> str:
    """Wrap ``select_sql`` in a statement that includes the shared definitions."""
    return f"{_DEFINITIONS_PATH.read_text()}\nSELECT * FROM (\n{select_sql}\n)"
