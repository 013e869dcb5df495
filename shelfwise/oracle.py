"""Reference SQL for the jobs, run on DuckDB over the same Parquet tables.

Each job whose result plain SQL can state has a ``<name>.sql`` file beside its
module. ``reference_sql(name)`` returns its text; ``run_reference`` evaluates it
with every source table registered as a view under its own name.
"""

from __future__ import annotations

import glob
import os
from importlib import resources


def reference_sql(name: str) -> str:
    """Text of the reference SQL for job ``name``."""
    for package in ("shelfwise.plans",):
        path = resources.files(package).joinpath(f"{name}.sql")
        if path.is_file():
            return path.read_text()
    raise KeyError(name)


def available() -> list[str]:
    root = resources.files("shelfwise.plans")
    return sorted(p.name[:-4] for p in root.iterdir() if p.name.endswith(".sql"))


def run_reference(name: str, source_dir: str):
    """Evaluate the reference SQL of ``name`` with DuckDB; returns (columns, rows)."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(source_dir, "*.parquet"))):
        table = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(reference_sql(name))
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()
