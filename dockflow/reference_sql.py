"""DuckDB statements of what the jobs return, kept beside the operators they check.

Each ``<job>.sql`` file under ``operators/sql`` or ``sources/sql`` reads the
landed tables as views named after them (``trip_files``, ``trip_records``,
``legacy_trip_records``, ``daily_counts_archive``).  Tests run them in DuckDB
and compare with the Spark job's rows.  A line ``-- steps: <name>`` stands for
the common first steps in ``operators/sql/steps/<name>.sql``.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(os.path.abspath(__file__))
_FOLDERS = (os.path.join(_HERE, "operators", "sql"), os.path.join(_HERE, "sources", "sql"))


_STEPS = re.compile(r"^-- steps: (\w+)\n", re.MULTILINE)


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as fh:
        return fh.read()


def available() -> list[str]:
    names = []
    for folder in _FOLDERS:
        if os.path.isdir(folder):
            names += [f[:-4] for f in os.listdir(folder) if f.endswith(".sql")]
    return sorted(names)


def reference_sql(name: str) -> str:
    for folder in _FOLDERS:
        path = os.path.join(folder, f"{name}.sql")
        if os.path.exists(path):
            return _STEPS.sub(lambda m: _read(os.path.join(_FOLDERS[0], "steps", f"{m[1]}.sql")), _read(path))
    raise KeyError(name)
