"""DuckDB reference SQL that defines each query's expected result independently of Spark.

A query's reference SQL is stored next to its module as ``sql/<function name>.sql`` and reads the
exported tables by name. It may also use the shared relations and macros in this directory: each
``<name>.sql`` file is included as a CTE wherever it is referenced, and ``macros.sql`` defines
expression macros invoked as ``@name(argument)``.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent
_MACRO_DEFINITION = re.compile(r"^@(\w+) = (.*?);$", re.MULTILINE | re.DOTALL)
_MACRO_USE = re.compile(r"@(\w+)\(([^()@]*)\)")


def equivalent_sql(query: Callable) -> str | None:
    """Return a query's self-contained reference SQL, or ``None`` if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return expand_sql(path.read_text(encoding="utf-8")) if path.exists() else None


def expand_sql(statement: str) -> str:
    """Prepend the shared relations a statement references as CTEs and expand its macros."""
    relations: dict[str, str] = {}
    _collect_shared_relations(statement, relations)
    if relations:
        ctes = ",\n".join(
            f"{name} AS MATERIALIZED (\n{sql})" for name, sql in relations.items()
        )
        statement = f"WITH {ctes}\nFROM (\n{statement})"
    macros = dict(
        _MACRO_DEFINITION.findall(
            (_SHARED_SQL_DIR / "macros.sql").read_text(encoding="utf-8")
        )
    )
    while _MACRO_USE.search(statement):
        statement = _MACRO_USE.sub(
            lambda match: f"({macros[match[1]].replace('$1', match[2])})", statement
        )
    return statement


def _collect_shared_relations(statement: str, relations: dict[str, str]) -> None:
    for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", statement):
        if name not in relations and (path := _SHARED_SQL_DIR / f"{name}.sql").exists():
            sql = path.read_text(encoding="utf-8")
            _collect_shared_relations(sql, relations)
            relations[name] = sql
