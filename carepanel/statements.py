"""Reference DuckDB SQL for each job's output, which the tests compare the jobs against.

Each statement is stored next to its job as ``<name>.sql``. It reads the raw tables, and can query other
statements as tables by declaring them as dependencies in a ``-- uses: name, name`` line. ``{{name}}``
inlines a full statement, which can then reference the tables defined by the enclosing one;
``{{name given other}}`` substitutes such a table for the statement ``other``.
"""

import re
from functools import cache
from pathlib import Path

_STATEMENT_REF_PATTERN = re.compile(r"\{\{(?P<name>\w+)(?: given (?P<given>\w+))?\}\}")


@cache
def statement_files() -> dict[str, Path]:
    """Map each statement name to its SQL file."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def render_statement(name: str, given: str | None = None) -> str:
    """Render a statement as a self-contained query over the raw tables, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes and cte_name != given:
            sql = statement_files()[cte_name].read_text(encoding="utf-8")
            for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
                for dependency in dependencies.split(","):
                    add_cte(dependency.strip())
            ctes[cte_name] = _STATEMENT_REF_PATTERN.sub(
                lambda match: render_statement(match["name"], match["given"] or given),
                sql,
            )

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
