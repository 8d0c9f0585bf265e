"""The queries restated in plain DuckDB SQL, with no regard for scale. The tests compare both.

Each file in ``sql/`` is one statement over the input tables. A line ``-- uses: a, b`` lets it read other files
as tables.
"""

import re
from graphlib import TopologicalSorter
from importlib.resources import files


def load_statement(name: str) -> str:
    """The self-contained SQL of ``sql/<name>.sql``."""
    needs, pending = {}, [name]
    while pending:
        current = pending.pop()
        uses = re.search(r"^-- uses: (.+)$", _read_sql(current), re.MULTILINE)
        needs[current] = uses[1].split(", ") if uses else []
        pending += needs[current]
    steps = ",\n".join(
        f"{step} AS (\n{_read_sql(step)})"
        for step in TopologicalSorter(needs).static_order()
    )
    return f"WITH {steps}\nSELECT * FROM {name}"


def has_statement(name: str) -> bool:
    """Whether SQL can restate the query of that name."""
    return _sql_path(name).is_file()


def _sql_path(name: str):
    return files(__package__) / "sql" / f"{name}.sql"


def _read_sql(name: str) -> str:
    return _sql_path(name).read_text(encoding="utf-8")
