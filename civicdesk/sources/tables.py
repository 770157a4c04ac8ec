"""Readers for the input tables in a data directory, using their declared schemas.

A data directory contains one Parquet file or directory per table, named ``<table>.parquet``. It may
also be the root of a store, whose published tables are then used as ``stored_requests`` and
``stored_agencies``.
"""

from pyspark.sql import DataFrame, SparkSession

from civicdesk.schema import INPUT_TABLES
from civicdesk.storage.files import Folder
from civicdesk.storage.scratch import resolve_output_folder
from civicdesk.storage.store import Store
from civicdesk.storage.versions import Snapshot


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a streaming file source."""
    # File streams require a directory or a glob; a single-alternative glob also matches one file.
    pattern = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(INPUT_TABLES[name])
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)


def read_store(spark: SparkSession, data_dir: str) -> Store:
    """Open the store in ``data_dir`` for reading. Reading a missing table raises an error."""
    return Store.open(spark, data_dir, *_get_seed_paths(data_dir))


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored requests from ``data_dir``."""
    return read_store(spark, data_dir).requests


def open_store(spark: SparkSession, data_dir: str, root: str | None) -> Store:
    """Open a store for writing, under ``root`` or in a new directory.

    A new store is seeded from the stored tables in ``data_dir``, or starts empty if there are none.
    """
    seed_paths = [
        path if Folder(spark, path).exists() else None
        for path in _get_seed_paths(data_dir)
    ]
    store = Store.open(spark, resolve_output_folder(spark, root, "store"), *seed_paths)
    if (
        store.snapshot.version == 0
        and (source_snapshot := Snapshot.latest(spark, data_dir)).tables
    ):
        return store.seeded_from(source_snapshot)
    return store


def _get_seed_paths(data_dir: str) -> list[str]:
    return [
        table_path(data_dir, name) for name in ("stored_requests", "stored_agencies")
    ]
