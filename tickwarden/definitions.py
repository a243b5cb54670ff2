"""Single-node reference SQL (DuckDB dialect) that defines the expected result of each job.

Each ``<name>.sql`` is stored next to the equivalent Spark implementation and reads the raw tables
as views. The queries favour clear correctness over performance; the tests compare job output
against them. An ``{{other}}`` placeholder includes ``other.sql`` as a subquery.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def _load_sql_definitions() -> dict[str, str]:
    paths = sorted(Path(__file__).parent.rglob("*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def list_definitions() -> set[str]:
    """Return the names of all SQL definitions."""
    return set(_load_sql_definitions())


def expand_sql(sql: str) -> str:
    """Recursively replace each ``{{name}}`` placeholder with its definition as a subquery."""
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{get_result_sql(match[1])})", sql)


def get_result_sql(name: str) -> str:
    """Return the named reference query with all placeholders expanded."""
    return expand_sql(_load_sql_definitions()[name])
