"""DuckDB SQL that states what a query returns, kept beside each query's code.

Each ``<query>.sql`` file next to the module that computes the query is an
independent statement of its result over the store's tables (registered as
views under their table names). The test suite runs both and compares them.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent


def expected_sql() -> dict[str, str]:
    """Query name to DuckDB SQL, for every query with a ``.sql`` statement."""
    return {p.stem: p.read_text() for p in sorted(_ROOT.glob("*/*.sql"))}
