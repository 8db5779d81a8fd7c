"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify results.

Each file is named after its result. It reads the raw tables and any dependencies declared on its
first line, in the form ``-- uses: name, name``.
"""

import re
from importlib.resources import files


def load_sql_statements() -> dict[str, str]:
    """Return each SQL file as a standalone statement with its dependencies as CTEs, keyed by name."""
    sql_by_name = {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    }

    def resolve_dependencies(name: str) -> list[str]:
        uses_match = re.match(r"-- uses: (.+)", sql_by_name[name])
        dependencies = uses_match[1].split(", ") if uses_match else []
        return [
            *(
                cte_name
                for dependency in dependencies
                for cte_name in resolve_dependencies(dependency)
            ),
            name,
        ]

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte_name} AS (\n{sql_by_name[cte_name]})"
            for cte_name in dict.fromkeys(resolve_dependencies(name))
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sorted(sql_by_name)}
