"""Reference SQL implementations of the jobs, in DuckDB's dialect.

Tests compare job output against these queries; no job runs them. Each is stored in the ``sql``
folder next to its job. A file includes another with ``{{name}}``, or with ``{{name argument}}`` to
substitute the argument for ``$value`` in the included expression.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+) ?(.*?)\}\}")


def has_sql_equivalent(name: str) -> bool:
    """Return whether the named job has a reference SQL query."""
    return name in _SQL_FILES


def statement(name: str) -> str:
    """Return the named SQL query over the input tables, with its includes expanded."""

    def expand_include(match: re.Match) -> str:
        return f"(\n{statement(match[1]).replace('$value', match[2])}\n)"

    return _INCLUDE_PATTERN.sub(
        expand_include, _SQL_FILES[name].read_text(encoding="utf-8").strip()
    )
