"""Answer SQL kept beside each job, for checking answers with another engine.

Each ``chartwise/plans/<job>.sql`` states what the job returns, written
independently of the DataFrame code (correlated maxima instead of rank
windows, distinct counts instead of two-level sums).  The SQL is portable to
DuckDB and reads views named after the tables.
"""

from __future__ import annotations

from importlib import resources


def sql_for(name: str) -> str | None:
    """The answer SQL of job ``name``, or None if it has none."""
    path = resources.files("chartwise.plans").joinpath(f"{name}.sql")
    if not path.is_file():
        return None
    return path.read_text(encoding="utf-8")


def all_sql() -> dict[str, str]:
    """Every job name with answer SQL, mapped to its SQL text."""
    folder = resources.files("chartwise.plans")
    return {
        p.name[: -len(".sql")]: p.read_text(encoding="utf-8")
        for p in sorted(folder.iterdir(), key=lambda p: p.name)
        if p.name.endswith(".sql")
    }
