"""Small synthetic corpora and helpers for tests."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicdesk.llm.definitions import corpus_sql
from tests.support import assert_same_rows, to_tuples, values

Row = tuple[int | None, str | None]

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "pages": pa.schema({"page_id": pa.int64(), "url": pa.string()}),
}
# Column names that the operators use internally, plus one that requires quoting.
CLASHING_COLUMNS = (
    "doc _doc FOUND place fields words start end size row node bucket hash take queue page a.b"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate deterministic random text that is distinct for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("aeioulmnrstü", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def edited(text: str, *positions: int, marker: str = "x") -> str:
    """Return ``text`` with the words at ``positions`` replaced by placeholder tokens."""
    return " ".join(
        f"{marker}{i}" if i in positions else w for i, w in enumerate(text.split(" "))
    )


def make_edge_case_rows() -> list[Row]:
    """Return rows covering null and duplicate IDs; null, empty and long text; and duplicates."""
    return [
        (1001, None),
        (1002, ""),
        (1003, " \t\r\n"),
        (None, None),
        (None, generate_text(1004, 90)),
        (1005, generate_text(1005, 90)),
        (1005, generate_text(1005, 90)),
        (1006, generate_text(1006, 90)),
        (1006, generate_text(1007, 90)),
        (-1008, "ÉCOLE École İ 𝔘𝔫𝔦 \x00 漢字\x0b\x0c\x1cEND"),
        (2**62, generate_text(1009, 60_000)),
    ]


def documents(spark: SparkSession, rows: Iterable[Row]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows."""
    return values(spark, "doc_id long, text string", rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add ``CLASHING_COLUMNS`` to ``df``, each with its own name as a literal value."""
    return df.select("*", *[F.lit(name).alias(name) for name in CLASHING_COLUMNS])


def without_clashing_columns(df: DataFrame) -> list[tuple]:
    """Assert that ``CLASHING_COLUMNS`` are unchanged and return the rows without those columns."""
    table = df.toArrow()
    assert all(set(table[name].to_pylist()) <= {name} for name in CLASHING_COLUMNS)
    return to_tuples(table.drop_columns(CLASHING_COLUMNS))


def write_corpus(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write the corpus tables to ``data_dir`` as Parquet and return its path.

    Rows may omit trailing columns. Tables that are not provided are written empty.
    """
    for name, schema in SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=False)) for row in tables.get(name, [])
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def read_stored_rows(
    data_dir: str, table: str = "documents", columns: int = 2
) -> list[tuple]:
    """Read the leading columns of a Parquet table without using Spark."""
    return [
        row[:columns] for row in to_tuples(pq.read_table(f"{data_dir}/{table}.parquet"))
    ]


def assert_matches_sql(query: Any, spark: SparkSession, data_dir: str) -> None:
    """Assert that a query returns the same schema and rows as its reference SQL in DuckDB."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.sql(corpus_sql(query.__name__)).to_arrow_table()
    actual = query(spark, data_dir).toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the smallest node ID in each node's connected component, using union-find."""
    parent = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return [find_root(node) for node in range(num_nodes)]


def is_same_multiset(actual: Iterable[Any], expected: Iterable[Any]) -> bool:
    """Return whether both iterables contain the same items with the same counts.

    Returns a boolean because rendering an assertion diff is too slow for long texts.
    """
    return Counter(map(repr, actual)) == Counter(map(repr, expected))
