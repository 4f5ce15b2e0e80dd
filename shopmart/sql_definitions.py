"""Reference DuckDB SQL defining each job's expected output from the raw tables.

The queries live in the `sql` directory next to each job's code. They favour clarity over
scalability, and the tests validate the Spark jobs against them.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_TABLE_REFERENCE_PATTERN = re.compile(r"\b(?:from|join)\s+(\w+)")


@cache
def _load_definitions() -> dict[str, str]:
    paths = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def names() -> list[str]:
    return list(_load_definitions())


def compile_definition(name: str) -> str:
    """Compile a definition into a single statement, with its dependencies as CTEs."""
    return compile_query(f"select * from {name}")


def compile_query(query: str) -> str:
    """Compile a query into a single statement, with the definitions it depends on as CTEs."""
    ctes = ",\n".join(
        f"{name} as (\n{_load_definitions()[name]})"
        for name in dict.fromkeys(_resolve_dependencies(query))
    )
    return f"with {ctes}\n{query}"


def _resolve_dependencies(query: str) -> list[str]:
    sources = [
        source
        for source in _TABLE_REFERENCE_PATTERN.findall(query)
        if source in _load_definitions()
    ]
    return [
        name
        for source in sources
        for name in (*_resolve_dependencies(_load_definitions()[source]), source)
    ]
