"""Load the equivalent DuckDB queries used to validate job results."""

import inspect
from collections.abc import Callable
from pathlib import Path

_DEFINITIONS_PATH = Path(__file__).with_name("definitions.sql")


def get_sql_path(job: Callable) -> Path:
    """Return the path to ``<job name>.sql`` next to the job's module. The file may not exist."""
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def load_equivalent_sql(job: Callable) -> str:
    """Return a job's query prefixed with the shared definitions. It reads input tables by name."""
    definitions, query = (
        path.read_text(encoding="utf-8")
        for path in (_DEFINITIONS_PATH, get_sql_path(job))
    )
    return f"{definitions}SELECT * FROM (\n{query})"
