"""Reference SQL definitions of the queries, in DuckDB's dialect.

Each query that can be expressed in SQL has a `.sql` file of the same name next to its code. The
file defines the expected result without regard to performance, and the tests compare the Spark
job against it. `{{name}}` in a file includes the definition `name` as a subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


@cache
def definition_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def expand_includes(sql: str) -> str:
    """Replace every `{{name}}` in `sql` with that definition."""
    return _INCLUDE.sub(lambda match: f"(\n{definition(match[1])})", sql)


def definition(name: str) -> str:
    """Return the fully expanded SQL for `name`. It reads views named after the raw tables."""
    return expand_includes(definition_files()[name].read_text(encoding="utf-8"))
