"""DuckDB reference SQL for queries whose result plain SQL can state.

Each ``<query>.sql`` file computes the query's result from the source tables, which
are registered as views under their own names. Tests compare the Spark jobs with them.
"""

from __future__ import annotations

from importlib import resources

REFERENCE_SQL: dict[str, str] = {
    p.name[:-4]: p.read_text()
    for p in resources.files(__name__).iterdir()
    if p.name.endswith(".sql")
}
