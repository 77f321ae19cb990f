"""Reference DuckDB SQL definitions of the job outputs, used to cross-check results on a second engine.

Each ``sql/<name>.sql`` file next to the jobs contains one SELECT over the input tables. A ``-- uses: a, b`` line
declares the other files it reads as tables. The macro ``@name(x)`` expands to the expression in ``name.sql``.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def _expand_macros(sql: str) -> str:
    return re.sub(
        r"@(\w+)\(([^()]*)\)", lambda match: f"({_render_sql(match[1], match[2])})", sql
    )


def _render_sql(name: str, arguments: str = "") -> str:
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return _expand_macros(
        re.sub(
            r"<(\d)>", lambda match: arguments.split(",")[int(match[1]) - 1], template
        )
    )


def _collect_dependencies(
    name: str, sql: str, queries: dict[str, str]
) -> dict[str, str]:
    for dependency in re.findall(
        r"\w+", " ".join(re.findall(r"^-- uses:(.*)", sql, re.MULTILINE))
    ):
        if dependency not in queries:
            _collect_dependencies(dependency, _render_sql(dependency), queries)
    queries[name] = sql
    return queries


def build_definition(name: str, sql: str | None = None) -> str:
    """Build a self-contained query for the named result from its SQL file, or from ``sql`` in the same format."""
    queries = _collect_dependencies(
        name, _render_sql(name) if sql is None else _expand_macros(sql), {}
    )
    ctes = ",\n".join(
        f"{table} AS MATERIALIZED (\n{query})" for table, query in queries.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
