"""SQL statements (DuckDB dialect) of what some jobs return.

Each ``sql/<job>.sql`` file computes the result of the job of the same name
directly from the input tables, registered as views under their table
names.  The test suite runs the job on Spark and the SQL on DuckDB and
compares the two results as multisets.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

ORACLES: dict[str, str] = {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
