"""Load the reference SQL for each query, written in the DuckDB dialect.

The files live in `sql` folders next to the queries and favor clarity over scalability. Tests use
them as independent implementations to verify query results.
"""

import re
from functools import cache
from pathlib import Path

_FRAGMENT_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def load_sql(name: str) -> str:
    """Read `<name>.sql`, recursively replacing each `{{other}}` with the text of `other.sql`."""
    template = _find_sql_files()[name].read_text(encoding="utf-8").strip()
    return _FRAGMENT_PATTERN.sub(lambda match: load_sql(match[1]), template)


def has_sql(name: str) -> bool:
    return name in _find_sql_files()


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}
