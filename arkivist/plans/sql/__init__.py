"""Reference SQL (DuckDB dialect) stating what each query returns, over the tables as views.

Each ``<query>.sql`` file beside this module is one query; ``{{name}}`` marks a shared
fragment from ``fragments.sql`` (common table expressions that several statements
need, such as the document rows and the routed matches). ``QUERIES`` holds the
expanded statements, keyed by query name; ``CHECKS`` holds ``<name>.check.sql`` statements
that state part of a query.
"""

from __future__ import annotations

import re
from importlib import resources

_PART = re.compile(r"^-- part: (\w+)\s*$", re.M)


def _fragments() -> dict[str, str]:
    text = resources.files(__package__).joinpath("fragments.sql").read_text(encoding="utf-8")
    names = _PART.findall(text)
    bodies = _PART.split(text)[2::2]
    return {n: b.strip() for n, b in zip(names, bodies)}


def _expand(sql: str, parts: dict[str, str]) -> str:
    for _ in range(5):
        sql = re.sub(r"\{\{(\w+)\}\}", lambda m: parts[m.group(1)], sql)
    return sql


def _load(suffix: str) -> dict[str, str]:
    parts = _fragments()
    out = {}
    for entry in resources.files(__package__).iterdir():
        name = entry.name
        if name.endswith(suffix) and name != "fragments.sql" and (suffix != ".sql" or not name.endswith(CHECK_SUFFIX)):
            out[name[: -len(suffix)]] = _expand(entry.read_text(encoding="utf-8"), parts)
    return out


CHECK_SUFFIX = ".check.sql"
QUERIES: dict[str, str] = _load(".sql")
# Statements for the parts of a query that SQL can state when the whole cannot (a column
# holding the time of writing, for instance), keyed by what they compute.
CHECKS: dict[str, str] = _load(CHECK_SUFFIX)
