"""DuckDB reference SQL for the jobs whose result plain SQL can state.

Each ``sql/{name}.sql`` computes what the job ``name`` returns, over the input
tables registered as views under their names.  The test suite runs both and
compares the rows as multisets.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Jobs that have reference SQL."""
    folder = resources.files("visitlake.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files("visitlake.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
