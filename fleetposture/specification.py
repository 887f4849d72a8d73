"""Reference implementations of the jobs, written as plain DuckDB SQL over the source tables.

Each package keeps these statements in its ``sql`` folder. Jobs never run them: they document the expected results,
and the tests compare the Spark code against them. A statement can read other statements as tables by listing them in
a ``-- uses:`` line, or inline one with ``{{name}}``.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def get_statement_names() -> set[str]:
    """Return the names of all statements."""
    return set(_load_statements())


def build_sql(name: str) -> str:
    """Build self-contained SQL for statement ``name``, expanding includes and adding dependencies as CTEs."""
    *dependencies, _ = _resolve_dependencies(name)
    body = _INCLUDE_PATTERN.sub(
        lambda match: build_sql(match[1]), _load_statements()[name]
    )
    if not dependencies:
        return body
    ctes = ",\n".join(
        f"{dep} AS MATERIALIZED (\n{_load_statements()[dep]})" for dep in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})"


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_statements()[name])
        for dep in line.split(", ")
    ]
    return [
        *dict.fromkeys(
            resolved for dep in direct_deps for resolved in _resolve_dependencies(dep)
        ),
        name,
    ]


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }
