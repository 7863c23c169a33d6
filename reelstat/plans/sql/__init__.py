"""Reference SQL (DuckDB dialect) stating exactly what some film queries return.

Each ``<name>.sql`` file computes the query of that name from the raw tables
``film_records``, ``catalog_exports`` and ``visit_hits``, registered as views.
The test suite runs them in DuckDB and compares the results with the Spark
jobs of :mod:`reelstat.jobs`.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in this package."""
    out = {}
    for item in sorted(resources.files(__name__).iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return out
