"""Plain DuckDB SQL for the corpus queries that SQL can state. The tests compare the two."""

from pathlib import Path


def corpus_sql(query: str) -> str:
    """The definition of a query, by the name of its function."""
    return Path(__file__).with_name(f"{query}.sql").read_text(encoding="utf-8")
