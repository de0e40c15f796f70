"""Reference SQL (DuckDB dialect) for queries whose result plain SQL can
state; used by the tests to check the Spark jobs.  One ``<query>.sql`` file
per query, next to this module; tables are visible as views by name."""

from __future__ import annotations

from importlib import resources


def _load() -> dict[str, str]:
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out


REFERENCE_SQL = _load()
