"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

The statements favour clarity over scalability, using range joins and subqueries freely, and share
no code with the jobs. The tests compare each job with the statement of the same name.
"""

from __future__ import annotations

import re
from importlib.resources import files

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_statement_names() -> list[str]:
    """Return the names of all SQL statements, including those used only as dependencies."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    )


def load_statement(name: str) -> str:
    """Load a SQL statement, recursively inlining the dependencies in its `-- uses:` line as CTEs."""
    sql = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    uses_match = _USES_PATTERN.search(sql)
    if not uses_match:
        return sql
    ctes = ",\n".join(
        f"{dependency} AS (\n{load_statement(dependency)})"
        for dependency in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
