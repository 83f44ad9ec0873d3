"""DuckDB SQL stating what some route jobs return, over the tables registered
as views under their names.  Used by the tests to check the Spark jobs."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _load() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


ORACLE_SQL = _load()
