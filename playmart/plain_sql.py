"""Reference implementations of the queries in plain DuckDB SQL, used by tests to verify results.

Each statement lives in the ``sql`` folder of its query's package and reads views named after the tables
in a data folder. ``$name`` expands to the statement in ``name.sql``, and ``$name(a=b)`` expands to that
statement with table ``a`` replaced by ``b``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_INCLUDE_PATTERN = re.compile(r"\$(\w+)(?:\(([\w=, ]+)\))?")


def has_plain_sql(name: str) -> bool:
    return name in _SQL_FILES


def load_plain_sql(name: str) -> str:
    """Load the named SQL statement with all includes expanded."""
    return _INCLUDE_PATTERN.sub(
        _expand_include, _SQL_FILES[name].read_text(encoding="utf-8")
    )


def _expand_include(include: re.Match) -> str:
    statement = load_plain_sql(include[1])
    for table, replacement in re.findall(r"(\w+)=(\w+)", include[2] or ""):
        statement = re.sub(rf"\b{table}\b", replacement, statement)
    return f"(\n{statement})"
