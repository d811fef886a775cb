"""Reference SQL implementations of the queries, in the DuckDB dialect.

Each package stores them in its ``sql`` directory. They favour readability over speed, and the
tests compare every query with its reference SQL. A file declares its dependencies in a
``-- uses:`` line, where ``a as b`` substitutes ``a`` for ``b`` in all subsequent dependencies.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    """Return whether ``name`` has reference SQL. Estimates and models have none."""
    return name in _FILES


def statement(name: str) -> str:
    """Build the standalone SQL statement for ``name``, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(reference: str) -> None:
        query_name, _, alias = reference.partition(" as ")
        sql = _FILES[query_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(alias or query_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
