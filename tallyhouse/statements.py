"""Reference SQL statements that define each job's output with its default options.

They are written for DuckDB over views named after the tables, and favor clarity over scalability.
They document the jobs, and the tests compare each job with its statement.
A ``{{name}}`` placeholder expands to the statement of that name as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def has_statement(name: str) -> bool:
    return name in _find_sql_files()


def load_statement(name: str) -> str:
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )
