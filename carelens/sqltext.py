"""Reference SQL queries in the DuckDB dialect, used to verify job output in tests.

Each query lives in the `sql` folder of its job's package and references tables by name. A
`{{name}}` placeholder expands to the named query as a subquery; `plans/sql` holds the queries that
are only used as subqueries.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SUBQUERY_DIR = _PACKAGE_DIR / "plans" / "sql"
_SQL_FILES = {path.stem: path for path in sorted(_PACKAGE_DIR.rglob("*.sql"))}


def load_statements() -> dict[str, str]:
    """Return the fully expanded SQL statements, keyed by job name."""
    return {
        name: _read_sql(name)
        for name, path in _SQL_FILES.items()
        if path.parent != _SUBQUERY_DIR
    }


def expand_subqueries(sql: str) -> str:
    """Replace each `{{name}}` placeholder with the corresponding subquery."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{_read_sql(match[1])})", sql)


def _read_sql(name: str) -> str:
    return expand_subqueries(_SQL_FILES[name].read_text(encoding="utf-8"))
