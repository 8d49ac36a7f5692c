"""Load the DuckDB statements in the `sql` directories, which are independent reference implementations of the queries.

A statement can declare dependencies on other statements with a line such as `-- uses: a, b as c`,
and then query them like tables.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_COMMENT_PATTERN = re.compile(r"^--.*\n", re.MULTILINE)


@cache
def _texts() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def has_statement(name: str) -> bool:
    return name in _texts()


def statement(name: str) -> str:
    """Return a self-contained SQL statement over the input tables, with its dependencies inlined as CTEs."""
    body = _COMMENT_PATTERN.sub("", _texts()[name])
    dependencies = [
        dep.split(" as ")
        for line in _USES_PATTERN.findall(_texts()[name])
        for dep in line.split(", ")
    ]
    if not dependencies:
        return body
    ctes = ",\n".join(
        f"{dep[-1]} AS MATERIALIZED (\n{statement(dep[0])})" for dep in dependencies
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})"
