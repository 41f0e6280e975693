"""SQL statements (DuckDB dialect) of what several jobs return.

Each ``sql/NAME.sql`` computes the rows of job NAME over the input tables
registered as views under their own names. Lines ``-- @part`` pull in the
shared common table expressions of ``sql/_part.sql``. The SQL is a second,
independent statement of the definitions and is used to test the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"
_INCLUDE = re.compile(r"^-- @(\w+)\s*$", re.MULTILINE)


def load_sql(name: str) -> str:
    """The SQL statement of job ``name`` with its shared parts filled in."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: (SQL_DIR / f"_{m.group(1)}.sql").read_text().strip(), text)


def available() -> list[str]:
    """Names of the jobs that have a SQL statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
