"""Reference DuckDB queries that the tests use to verify job output.

Each file is one SELECT over the input tables and over the files named in its ``-- uses:`` line.
"""

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load ``<name>.sql`` as a complete statement, with its dependencies prepended as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            query = (files(__name__) / f"{cte_name}.sql").read_text(encoding="utf-8")
            for line in re.findall(r"^-- uses: (.*)$", query, re.MULTILINE):
                for dependency in line.split(", "):
                    add_cte(dependency)
            ctes[cte_name] = query

    add_cte(name)
    clauses = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{query})" for cte_name, query in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM {name}"
