"""DuckDB reference SQL for the queries whose result can be stated in SQL.

Each ``<query>.sql`` file beside this module computes what the job of the same
name returns, over the input tables registered as views under their own names.
The test suite runs both and compares them; the SQL is never used by the jobs.
"""

from __future__ import annotations

from importlib import resources


def _load() -> dict[str, str]:
    out = {}
    for f in resources.files(__package__).iterdir():
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text()
    return dict(sorted(out.items()))


ORACLE_SQL: dict[str, str] = _load()
