"""Expected-result SQL (DuckDB dialect) stating what some jobs return, one file per job.

Each ``<job>.sql`` runs over the lake's tables registered as views under their
table names. Tests compare the Spark jobs with these statements.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def expected_sql() -> dict[str, str]:
    """Job name -> SQL text, for every ``.sql`` file in this folder."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
