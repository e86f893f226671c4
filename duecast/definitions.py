"""Reference SQL queries that define each job's expected output under the default settings.

The queries live in the `sql` directory next to the jobs, use the DuckDB dialect and favour clarity
over performance. The tests compare each job's output with its reference query. A query declares
its dependencies in a `-- uses:` line.
"""

import re
from functools import cache
from importlib.resources import files

PACKAGES = ("duecast.plans", "duecast.streaming")


@cache
def statements() -> dict[str, str]:
    """Return the SQL text of every reference query, keyed by name."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for package in PACKAGES
        for file in (files(package) / "sql").iterdir()
        if file.name.endswith(".sql")
    }


def definition_sql(name: str) -> str:
    """Build a single query over the input tables, with `name` and its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = statements()[cte_name]
        for line in re.findall(r"^-- uses: (.+)$", sql, flags=re.MULTILINE):
            for dependency in line.split(", "):
                if dependency not in ctes:
                    add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    cte_sql = ",\n".join(f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items())
    return f"WITH {cte_sql}\nSELECT * FROM {name}"
