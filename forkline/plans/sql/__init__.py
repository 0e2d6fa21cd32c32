"""DuckDB statements that state what a query returns, over views named after the source tables.

They are independent restatements used to check the Spark jobs, computing from the flat source
tables without sharing the library's code.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
