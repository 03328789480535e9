"""Reference SQL for query results, used as documentation and for cross-checks with DuckDB.

Each package has one statement per result in its sql directory. Statements reference raw exports by file stem and other
results by name. They are never executed by Spark.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def definitions() -> dict[str, str]:
    """Load all SQL statements, keyed by result name."""
    return {
        file.stem: file.read_text(encoding="utf-8")
        for file in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def _get_dependencies(name: str) -> list[str]:
    return [
        table
        for table in re.findall(r"(?:FROM|JOIN)\s+(\w+)", definitions()[name])
        if table in definitions()
    ]


def build_standalone_sql(name: str) -> str:
    """Build the SQL for a result with its dependencies inlined as CTEs, so that it needs only the raw exports."""
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        dependencies[current] = _get_dependencies(current)
        pending += [
            table for table in dependencies[current] if table not in dependencies
        ]
    ctes = ",\n".join(
        f"{cte} AS (\n{definitions()[cte]})"
        for cte in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
