"""Access to the reference SQL statements kept beside the jobs.

Each ``*.sql`` file in this folder states, in DuckDB's dialect over views named
after the tables, what one job returns.  They are written independently of the
Spark plans and serve as test oracles.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """Text of ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
