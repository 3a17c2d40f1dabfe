"""Reference SQL statements of the queries with an exactly stated result.

Each ``sql/<query>.sql`` file computes, in plain DuckDB SQL over the raw feed
tables (registered as views under their table names), what the query of that
name returns.  They are independent restatements used to test the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the queries that have a reference statement."""
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))


def statement(name: str) -> str:
    """The reference SQL of query ``name``."""
    return resources.files(__package__).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
