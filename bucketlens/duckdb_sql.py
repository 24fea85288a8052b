"""Loads the DuckDB statements that restate the queries, so that a second engine can confirm results.

A statement is a ``.sql`` file beside the code it restates. A comment line ``-- uses: a, b`` lets it
select from the statements ``a.sql`` and ``b.sql`` as if they were tables.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def has_statement(name: str) -> bool:
    return name in _load_sql_files()


def build_statement(name: str) -> str:
    """The self-contained statement ``name``, over views named after the tables of an extract."""
    *helpers, _ = _resolve_dependencies(name)
    if not helpers:
        return _load_sql_files()[name]
    definitions = ",\n".join(
        f"{helper} AS (\n{_load_sql_files()[helper]})" for helper in helpers
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{_load_sql_files()[name]})"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    used = [
        helper
        for line in _USES_DIRECTIVE.findall(_load_sql_files()[name])
        for helper in line.split(", ")
    ]
    earlier = [step for helper in used for step in _resolve_dependencies(helper)]
    return list(dict.fromkeys([*earlier, name]))
