"""Plain-join SQL that states what each query returns, used to test the operators.

The operators compute fanned-out measures from per-application aggregates; the
SQL files beside this module compute the same results by joining everything
and aggregating once, in the dialect DuckDB and PostgreSQL share.  Rounding in
the SQL is done in integer hundredths so that it is exact in every engine.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text stored as ``<name>.sql`` beside this module."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of every query that has reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
