"""DuckDB reference queries that define each job's expected output under the default settings.

The queries are in a ``sql`` folder next to the jobs. They favor readability over scalability,
and the tests compare the Spark jobs against them. Input tables are views of the same name,
and a ``-- uses: a, b`` line declares a query's dependencies on other queries.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def names() -> list[str]:
    return sorted(_load_sql_files())


def build_query(name: str) -> str:
    """Build a self-contained query for ``name``, with its transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(query_name: str) -> None:
        sql = _load_sql_files()[query_name]
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                if dependency not in ctes:
                    add_cte(dependency)
        ctes[query_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


@cache
def _load_sql_files() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/**/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
