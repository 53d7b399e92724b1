"""Reference SQL for checking job results with an independent engine.

Each ``sql/<name>.sql`` states, in plain SQL over the stored tables (one view
per table name), what the job of the same name returns with its default
parameters.  Tests run both and compare the rows.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def reference_names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def reference_sql(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read()
