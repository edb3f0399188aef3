"""DuckDB SQL reference queries over the input tables, for the jobs with exact results.

The queries favor readability over scalability, and the tests compare job output against them.
``NAME.sql`` is either the query for the job of that name or a shared CTE. An optional first line,
``-- uses: a, b``, declares the other files it depends on.
"""

from __future__ import annotations

from importlib.resources import files

_USES_DIRECTIVE = "-- uses:"


def names() -> list[str]:
    """Return the sorted names of all queries."""
    paths = files(__name__).iterdir()
    return sorted(
        path.name.removesuffix(".sql") for path in paths if path.name.endswith(".sql")
    )


def _resolve_ctes(name: str) -> dict[str, str]:
    sql = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    ctes: dict[str, str] = {}
    if sql.startswith(_USES_DIRECTIVE):
        dependencies, _, sql = sql.removeprefix(_USES_DIRECTIVE).partition("\n")
        for dependency in dependencies.split(","):
            ctes |= _resolve_ctes(dependency.strip())
    return {**ctes, name: sql}


def build_query(name: str) -> str:
    """Build a self-contained version of the named query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in _resolve_ctes(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
