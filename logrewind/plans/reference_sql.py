"""Reference SQL for jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file computes, in DuckDB's dialect over the service's
tables registered as views under their names, the same rows as the job of
that name. Tests run both and compare; the SQL is a specification, not a
code path.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql"))


def _read(file_name: str) -> str:
    with open(os.path.join(SQL_DIR, file_name), encoding="utf-8") as fh:
        return fh.read()


def reference_sql(name: str) -> str:
    """The SQL of one job. ``{{part}}`` stands for the shared common table
    expression in ``_part.sqlpart`` (the manifest, the latest checkpoints, the
    parsed requests, ...), so every file spells those rules the same way."""
    text = _read(f"{name}.sql")
    for f in sorted(os.listdir(SQL_DIR)):
        if f.startswith("_") and f.endswith(".sqlpart"):
            text = text.replace("{{" + f[1:-8] + "}}", _read(f).strip())
    return text
