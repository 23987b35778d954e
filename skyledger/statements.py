"""Load the DuckDB reference SQL for each query from the ``.sql`` file next to it.

The statements favour clear correctness over performance, and the tests validate the Spark jobs
against them. They read the input tables by name. A ``-- uses: a, b`` line declares the other
statements that a file depends on.
"""

import re
from pathlib import Path

LIBRARY_FOLDER = Path(__file__).parent


class StatementRegistry:
    """The SQL statements found under the given folders, keyed by file stem."""

    def __init__(self, *folders: Path):
        files = (file for folder in folders for file in folder.rglob("*.sql"))
        self._texts = {file.stem: file.read_text(encoding="utf-8") for file in files}

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def sql(self, name: str) -> str:
        """Build a self-contained query, with all of its dependencies included as CTEs."""
        ctes = ",\n".join(
            f"{cte} AS (\n{self._texts[cte]})" for cte in self._steps(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def _steps(self, name: str) -> list[str]:
        lines = re.findall(r"^-- uses: (.+)$", self._texts[name], re.MULTILINE)
        deps = [
            cte
            for line in lines
            for dep in line.split(", ")
            for cte in self._steps(dep)
        ]
        return list(dict.fromkeys([*deps, name]))
