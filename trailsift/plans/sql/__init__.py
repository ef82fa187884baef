"""Reference implementations of the jobs in DuckDB SQL over the raw Parquet tables.

The queries favour obvious correctness over scalability: they compare all pairs and sort entire
groups. The tests check job output against them. A file's ``-- uses:`` line lists the queries it
depends on.
"""

import re
from importlib import resources


def statement(name: str) -> str:
    """Return the query in ``<name>.sql`` with its dependencies resolved."""
    return resolve_query_dependencies(_read_sql_file(name))


def resolve_query_dependencies(query: str) -> str:
    """Prepend the direct and transitive dependencies of ``query`` as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in " ".join(re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE)).split():
            if name not in ctes:
                collect_dependencies(dependency_sql := _read_sql_file(name))
                ctes[name] = dependency_sql

    collect_dependencies(query)
    if not ctes:
        return query
    definitions = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM (\n{query})"


def _read_sql_file(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
