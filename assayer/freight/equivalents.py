"""DuckDB reference SQL that defines the expected results of the freight queries independently of Spark."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

# Views available to every statement; each is defined in <name>.sql in this directory.
SHARED_VIEWS = ("bronze_columns", "bronze_cells")


def load_equivalent_sql(query_fn: Callable) -> str | None:
    """Load the SQL file named after a query function from its module's directory, or return None if missing.

    The SQL references tables by name and omits columns that hold run IDs, timestamps or free text.
    """
    path = Path(inspect.getfile(query_fn)).with_name(f"{query_fn.__name__}.sql")
    if not path.exists():
        return None
    statement = _read_text(path)
    view_paths = [
        Path(__file__).with_name(f"{name}.sql")
        for name in SHARED_VIEWS
        if name in statement
    ]
    ctes = [
        f"{view_path.stem} AS ({_read_text(view_path)})" for view_path in view_paths
    ]
    return f"WITH {', '.join(ctes)}\nFROM ({statement})" if ctes else statement


def _read_text(path: Path) -> str:
    return path.read_text(encoding="utf-8")
