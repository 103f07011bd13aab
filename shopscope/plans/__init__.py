"""Named jobs composed from the operators.

Some jobs carry a reference SQL text (``<job>.sql`` beside the modules) that
states the same result in plain SQL over the raw tables registered as views
under their own names.  The tests run that SQL in DuckDB and compare.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_sql(name: str) -> str:
    """The plain-SQL statement of a job's result, or KeyError when it has none."""
    path = os.path.join(_HERE, f"{name}.sql")
    if not os.path.exists(path):
        raise KeyError(name)
    with open(path, encoding="utf-8") as fh:
        return fh.read()


def reference_sql_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql"))
