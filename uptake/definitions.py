"""Reference definitions of the jobs, written as plain DuckDB SQL over the input tables.

The statements are stored in `sql/` next to the jobs. They favour readability over performance and
document the exact business rules; the tests compare every job against its statement. A statement
can query another as a table by declaring the dependency in a `-- uses: ...` line. A `$name`
placeholder inlines another statement, which can then reference the CTEs in the enclosing scope.
"""

import re
from functools import cache
from importlib import resources
from string import Template

_PACKAGES = ("uptake.plans", "uptake.streaming")
_USES_PATTERN = re.compile(r"^-- uses:(.*)", re.MULTILINE)


def list_definitions() -> list[str]:
    """Return the sorted names of all SQL definitions, covering both jobs and shared steps."""
    return sorted(_load_statements())


def get_definition_sql(name: str) -> str:
    """Return the named statement as a single query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{step} AS (\n{_load_statements()[step]})"
        for step in _resolve_dependencies(name)
    )
    return Template(f"WITH {ctes}\nSELECT * FROM {name}").substitute(_load_statements())


def _resolve_dependencies(name: str) -> list[str]:
    """Return the statement's transitive dependencies in topological order, followed by `name`."""
    direct_deps = " ".join(_USES_PATTERN.findall(_load_statements()[name])).split()
    return list(
        dict.fromkeys(
            [
                *[step for dep in direct_deps for step in _resolve_dependencies(dep)],
                name,
            ]
        )
    )


@cache
def _load_statements() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in _PACKAGES
        for file in (resources.files(package) / "sql").iterdir()
    }
