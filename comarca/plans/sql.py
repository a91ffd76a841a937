"""Expected results, stated as SQL, for queries that plain SQL can describe exactly.

Each ``<query>.sql`` file beside this module is DuckDB SQL over the raw tables,
registered as views under their table names. Tests run it next to the Spark job
and compare the results; the SQL is a specification, not an execution path.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def expected_sql() -> dict[str, str]:
    """Query name to SQL text, for every ``.sql`` file beside this module."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_HERE.glob("*.sql"))}
