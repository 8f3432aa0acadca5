"""DuckDB statements stating what some jobs return, used to test those jobs.

Each ``<job>.sql`` file reads the tables as views named after them and returns the same
columns as the job of that name.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statement(name: str) -> str:
    """The statement in ``<name>.sql``."""
    return (_HERE / f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
