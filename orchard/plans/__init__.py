"""Whole jobs: each public function takes a session and the folder of input tables.

Every job reads its Parquet tables from the folder and returns a DataFrame;
jobs that save models or tables write under the session's checkpoint folder.
SQL files beside these modules state, for DuckDB over the same tables, what
the exact jobs return; the tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def expected_sql(name: str) -> str:
    """The DuckDB statement that states what job ``name`` returns."""
    return (_HERE / f"{name}.sql").read_text()


def expected_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
