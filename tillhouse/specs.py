"""Reference SQL specifications, used to validate query results against DuckDB.

Each package keeps one file per query in its ``sql`` folder. A file declares its dependencies with a directive such as
``-- uses: fact_orders, dim_date`` and can then select from them like tables.
"""

import re
from pathlib import Path

PACKAGE_FOLDER = Path(__file__).parent
USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def build_spec_sql(name: str) -> str:
    """Build the named specification as a single SQL statement over the input tables."""
    return with_dependencies(_read(name))


def with_dependencies(statement: str) -> str:
    """Prepend the direct and transitive dependencies of ``statement`` as common table expressions."""
    definitions: dict[str, str] = {}
    _collect_dependencies(statement, definitions)
    if not definitions:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in definitions.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _collect_dependencies(statement: str, definitions: dict[str, str]) -> None:
    for directive in USES_DIRECTIVE_PATTERN.findall(statement):
        for name in directive.split(", "):
            if name not in definitions:
                sql = _read(name)
                _collect_dependencies(sql, definitions)
                definitions[name] = sql


def _read(name: str) -> str:
    for path in PACKAGE_FOLDER.glob(f"*/sql/{name}.sql"):
        return path.read_text(encoding="utf-8")
    raise KeyError(f"there is no SQL specification named {name!r}")
