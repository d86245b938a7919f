"""Reference SQL (DuckDB dialect) stating what some reports return.

Each ``sql/<name>.sql`` file computes the result of the report of the same
name, written directly from the rules (pairs then ranks, plain joins), so
tests can compare the Spark plans against an independent formulation.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Report name -> its reference SQL text."""
    folder = resources.files("wardline.plans").joinpath("sql")
    return {p.name[:-4]: p.read_text(encoding="utf-8") for p in folder.iterdir() if p.name.endswith(".sql")}
