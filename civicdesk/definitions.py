"""Reference SQL definitions of the jobs.

Most jobs have an adjacent ``.sql`` file that specifies their output, written for clarity rather
than scale. DuckDB runs these queries over views of the input tables, and the tests compare job
output against the results. ``shared_definitions.sql`` defines relations used by several queries.
"""

from pathlib import Path

_PACKAGE = Path(__file__).parent
_SHARED = _PACKAGE / "shared_definitions.sql"


def load_sql_definitions() -> dict[str, str]:
    """Return a self-contained DuckDB statement for each SQL definition, keyed by job name."""
    return {
        path.stem: with_shared_relations(path.read_text(encoding="utf-8"))
        for folder in ("plans", "streaming")
        for path in sorted((_PACKAGE / folder).rglob("*.sql"))
    }


def with_shared_relations(query: str) -> str:
    """Prepend the shared relation definitions to ``query``."""
    return f"{_SHARED.read_text(encoding='utf-8')}SELECT * FROM (\n{query}\n)"
