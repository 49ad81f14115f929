"""Reference SQL that defines each query's expected output. The tests run it on DuckDB.

Each spec is in the ``sql`` folder next to its query, in a file named after its result. Specs favour
readability over performance, and can reference the raw feeds and other specs by name.
"""

import re
from collections.abc import Mapping
from graphlib import TopologicalSorter
from pathlib import Path

_SOURCE_NAME_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def load_specs(*extra_folders: Path) -> dict[str, str]:
    """Load the SQL specs from this package and any extra folders, keyed by name."""
    folders = (Path(__file__).parent, *extra_folders)
    return {
        path.stem: path.read_text(encoding="utf-8")
        for folder in folders
        for path in sorted(folder.rglob("*.sql"))
    }


def resolve_dependencies(name: str, specs: Mapping[str, str]) -> list[str]:
    """Return a spec's transitive dependencies in topological order."""
    graph, pending = {}, [name]
    while pending:
        current = pending.pop()
        graph[current] = sorted(
            set(_SOURCE_NAME_PATTERN.findall(specs[current])) & specs.keys()
        )
        pending += [
            dependency for dependency in graph[current] if dependency not in graph
        ]
    return list(TopologicalSorter(graph).static_order())[:-1]


def build_standalone_sql(name: str, specs: Mapping[str, str]) -> str:
    """Build a query that inlines a spec's dependencies as CTEs, so it reads only the raw feeds."""
    ctes = [
        f"{cte} AS (\n{specs[cte]})"
        for cte in [*resolve_dependencies(name, specs), name]
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
