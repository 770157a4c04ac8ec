"""Helpers for building small tables and comparing results."""

import math
import os
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civicdesk.definitions import load_sql_definitions
from civicdesk.schema import INPUT_TABLES

Rows = Iterable[Mapping[str, Any]]

SQL_DEFINITIONS = load_sql_definitions()


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.", 2
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_arrow_table(table: str, rows: Rows) -> pa.Table:
    """Build an Arrow table with an input table's schema, filling omitted columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(INPUT_TABLES[table]))


def make_dataframe(spark: SparkSession, table: str, rows: Rows) -> DataFrame:
    """Build a DataFrame with an input table's schema."""
    return spark.createDataFrame(make_arrow_table(table, rows), INPUT_TABLES[table])


def values(spark: SparkSession, ddl: str, rows: Iterable[Sequence[Any]]) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def write_tables(data_dir: Path, **tables: Rows) -> str:
    """Write all input tables as Parquet and return the directory; omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def table_rows(data_dir: str, table: str) -> list[dict[str, Any]]:
    """Read the rows of an input table without Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL against the tables in a data directory."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def to_tuples(result: DataFrame | pa.Table | Iterable[Sequence[Any]]) -> list[tuple]:
    """Convert a DataFrame, Arrow table or iterable of rows to a list of tuples."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns], strict=True)
    return [tuple(row) for row in result]


def assert_same_rows(actual: Any, expected: Any) -> None:
    """Assert that two results have the same rows in any order, comparing floats to nine digits."""
    left = sorted(to_tuples(actual), key=_row_sort_key)
    right = sorted(to_tuples(expected), key=_row_sort_key)
    for left_row, right_row in zip(left, right, strict=False):
        assert len(left_row) == len(right_row) and all(
            map(_values_match, left_row, right_row)
        ), f"{left_row} != {right_row}"
    assert len(left) == len(right)


def assert_matches_definition(result: DataFrame, job: str, data_dir: str) -> None:
    """Assert that a result has the columns, types and rows of a job's SQL definition."""
    actual = result.toArrow()
    expected = run_sql(data_dir, SQL_DEFINITIONS[job])
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def parse(text: str | None) -> datetime | None:
    """Parse a timestamp for reference implementations, returning ``None`` if null or invalid."""
    if text is None or not re.fullmatch(
        r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?", text, re.A
    ):
        return None
    try:
        return datetime.strptime(text, "%Y-%m-%dT%H:%M:%S" + ".%f" * ("." in text))
    except ValueError:
        return None


def get_days_to_close(row: Mapping[str, Any]) -> float | None:
    """Compute a request's days from creation to closure, for reference implementations."""
    created = parse(row["created_date"])
    closed = parse(row["closed_date"])
    if created is None or closed is None or closed < created:
        return None
    return (closed - created).total_seconds() / 86400


@contextmanager
def configured(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [math.inf if math.isnan(v) else v for v in row if isinstance(v, float)]
    return non_floats, floats


def _values_match(a: Any, b: Any) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
