"""Locate the DuckDB reference SQL that sits beside each query's code.

Each ``<query>.sql`` file states what a query returns in plain SQL over tables
registered under their own names. Tests run it in DuckDB and compare results.
"""

from __future__ import annotations

from pathlib import Path

ROOT = Path(__file__).resolve().parent


def reference_sql_files() -> dict[str, Path]:
    """Query name -> path of its reference SQL file, for every file in the package."""
    return {p.stem: p for p in sorted(ROOT.rglob("*.sql"))}


def reference_sql(name: str) -> str:
    return reference_sql_files()[name].read_text()
