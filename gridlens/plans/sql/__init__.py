"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

Each ``<job>.sql`` file runs over views named after the feed tables and
states the same result as the Spark job of that name; the test suite
compares the two.  ``reference_sql(name)`` returns the text, or None.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str | None:
    path = _HERE / f"{name}.sql"
    return path.read_text() if path.exists() else None


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
