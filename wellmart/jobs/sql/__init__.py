"""Reference implementations of the jobs, written in DuckDB SQL over the input tables.

The tests compare each job with the statement of the same name. A ``-- uses: a, t=b`` directive
includes statement ``a`` as a CTE under its own name and statement ``b`` under the alias ``t``.
"""

from __future__ import annotations

import re
from importlib import resources


def statement_names() -> list[str]:
    """Return the sorted names of the job statements and their shared dependencies."""
    files = resources.files(__name__).iterdir()
    return sorted(
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    )


def build_statement(name: str) -> str:
    """Build executable SQL for the named statement, inlining its dependencies as CTEs."""
    query = (resources.files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    directives = " ".join(re.findall(r"^-- uses:(.*)$", query, re.MULTILINE))
    ctes = [
        f"{alias or dependency} AS (\n{build_statement(dependency)}\n)"
        for alias, dependency in re.findall(r"(?:(\w+)=)?(\w+)", directives)
    ]
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query}\n)" if ctes else query
