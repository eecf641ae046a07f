"""Reference SQL of the queries, kept as ``.sql`` files beside the code they check.

Each file is DuckDB SQL over the stored tables, registered as views under
their table names; the file name is the query it states. The test suite
runs both and compares the rows.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE_DIR = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """Query name → SQL text, for every ``.sql`` file in the package."""
    return {p.stem: p.read_text() for p in sorted(PACKAGE_DIR.rglob("*.sql"))}
