"""DuckDB statements of what some jobs return, used to test the Spark jobs.

Each ``sql/<name>.sql`` file states one job's result over views of the raw drop
tables named as the tables are (``raw_orders`` and so on). A file either is a
whole query or continues the silver-layer common table expressions in
``sql/silver_tables.sql`` (it then starts with ``,`` or ``SELECT``).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
PRELUDE = "silver_tables"


def statement(name: str) -> str:
    body = (SQL_DIR / f"{name}.sql").read_text()
    first = next((line.strip() for line in body.splitlines() if line.strip() and not line.startswith("--")), "")
    if first.startswith(",") or first.upper().startswith("SELECT"):
        return "WITH " + (SQL_DIR / f"{PRELUDE}.sql").read_text() + "\n" + body
    return body


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != PRELUDE)
