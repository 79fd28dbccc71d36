"""Reference DuckDB SQL for each query, used to cross-check the Spark jobs on a sample.

Each statement is stored in the `sql` directory of the package that defines the matching query. A statement
declares its dependencies in a line such as `-- uses: current_state`.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_sql(name: str) -> str:
    """Load the named statement with its dependencies, ready to run against views of the input tables."""
    return prepend_dependency_ctes(_SQL_FILES[name].read_text(encoding="utf-8"))


def prepend_dependency_ctes(statement: str) -> str:
    """Prepend a statement's dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{name} AS (\n{sql})" for name, sql in _resolve_dependencies(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


def _resolve_dependencies(statement: str) -> dict[str, str]:
    dependencies: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.+)$", statement, re.MULTILINE):
        for name in line.split(", "):
            sql = _SQL_FILES[name].read_text(encoding="utf-8")
            dependencies |= _resolve_dependencies(sql) | {name: sql}
    return dependencies
