"""Reference DuckDB SQL for the built-in queries. Table names match the Parquet file names.

The statements document each query's semantics and let tests validate it against a second engine. A
statement can include another by name using double braces, as in `SELECT * FROM {{clean_postings}}`.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def list_sql_names() -> set[str]:
    return set(_SQL_FILES)


def load_sql(name: str) -> str:
    """Read NAME.sql and recursively inline referenced statements as subqueries."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template)
