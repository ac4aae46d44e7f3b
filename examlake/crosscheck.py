"""DuckDB reference queries for validating job output on small datasets.

A job's query lives in ``sql/<job name>.sql`` next to its module and reads each input table through
a view of the same name. A ``{{name}}`` placeholder references another query by name.
"""

import re
from collections.abc import Callable
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {
        path.stem: path
        for path in (Path(__file__).parent / "plans").glob("*/sql/*.sql")
    }


def expand_sql_references(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder in ``sql`` with the named query, in parentheses."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{statement(match[1])})", sql)


def statement(name: str) -> str:
    return expand_sql_references(_find_sql_files()[name].read_text(encoding="utf-8"))


def get_job_sql(job: Callable) -> str | None:
    """Return the reference query for ``job``, or None if it has no SQL equivalent."""
    return statement(job.__name__) if job.__name__ in _find_sql_files() else None
