"""Reference SQL definitions of the datasets, used to test the Spark jobs.

Each package has a `sql` directory with one DuckDB query per dataset. A query reads source tables by name
and declares dependencies on other datasets in a `-- uses: first, second` line. An entry `first AS table`
aliases that dataset so that it shadows the source table in subsequent entries.
"""

import re
from pathlib import Path


class SqlDefinitions:
    """Registry of SQL definitions from the library and `extra_dirs`, keyed by dataset name."""

    def __init__(self, *extra_dirs: Path):
        search_dirs = (Path(__file__).parent, *extra_dirs)
        self._files = {
            file.stem: file
            for directory in search_dirs
            for file in directory.glob("*/sql/*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._files

    def statement(self, name: str) -> str:
        """Build a self-contained query for dataset `name` over the source tables, with dependencies as CTEs."""
        ctes: dict[str, str] = {}
        self._gather(name, ctes)
        clauses = ",\n".join(
            f"{cte_name} AS (\n{query})" for cte_name, query in ctes.items()
        )
        return f"WITH {clauses}\nSELECT * FROM {name}"

    def _gather(self, name: str, ctes: dict[str, str]) -> None:
        query = self._files[name].read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.+)$", query, re.MULTILINE):
            for dependency, _, alias in (
                entry.partition(" AS ") for entry in dependencies.split(", ")
            ):
                if dependency not in ctes:
                    self._gather(dependency, ctes)
                if alias:
                    ctes[alias] = f"SELECT * FROM {dependency}\n"
        ctes[name] = query
