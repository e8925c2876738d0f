"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each `<job name>.sql` file beside this module reads the stored tables as
views of the same names; the tests compare a job's rows with its SQL.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL text, for every .sql file in this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
