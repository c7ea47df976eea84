"""Reference SQL definitions, in DuckDB's dialect, that the tests compare the queries against.

Each `sql/<name>.sql` file is written for clarity rather than performance. It references the input
tables by name and declares dependencies on other definitions in `-- uses:` lines.
"""

import re
from functools import cache
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"


def list_definitions() -> list[str]:
    return sorted(entry.name.removesuffix(".sql") for entry in _SQL_FOLDER.iterdir())


@cache
def definition(name: str) -> str:
    """Return the SQL text of the named definition."""
    return (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")


def resolve_dependencies(sql: str) -> list[str]:
    """Return a query's direct and transitive dependencies in topological order."""
    declared_deps = " ".join(re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE))
    ordered_deps = []
    for name in re.findall(r"\w+", declared_deps):
        ordered_deps += [*resolve_dependencies(definition(name)), name]
    return list(dict.fromkeys(ordered_deps))


def inline_dependencies(sql: str) -> str:
    """Inline a query's dependencies as CTEs so that it only references the input tables."""
    ctes = [
        f"{name} AS MATERIALIZED (\n{definition(name)})"
        for name in resolve_dependencies(sql)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{sql})" if ctes else sql
