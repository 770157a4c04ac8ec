"""Intermediate tables, stored in the shared checkpoint directory to survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from civicdesk.storage.files import TemporaryFolder

_SCRATCH_FOLDERS: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="civicdesk-"))
    return sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, path: str | None, prefix: str) -> str:
    """Return ``path`` if given, otherwise a unique path under the checkpoint directory."""
    return path or f"{get_checkpoint_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table that lasts until Spark exits, and read it back.

    This truncates the lineage and freezes any values that depend on partitioning. It also gives the
    optimizer accurate size statistics, so later joins broadcast the table only if it is small.
    """
    spark = df.sparkSession
    folder = TemporaryFolder(spark, get_checkpoint_folder(spark))
    table = _copy(df, spark, folder)
    _SCRATCH_FOLDERS[table] = folder
    return table


def release(*tables: DataFrame) -> None:
    """Delete scratch tables returned by :func:`materialize`. They must not be read afterwards."""
    for table in tables:
        _SCRATCH_FOLDERS.pop(table).remove()


@contextmanager
def materialized(df: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but read the table with ``spark`` and delete it on context exit."""
    folder = TemporaryFolder(spark, get_checkpoint_folder(spark))
    try:
        yield _copy(df, spark, folder)
    finally:
        folder.remove()


def _copy(df: DataFrame, spark: SparkSession, folder: TemporaryFolder) -> DataFrame:
    path = f"{folder.path}/rows"
    # By default Parquet checks buffer sizes every 100 rows, too rarely for rows holding CSV pages.
    df.write.option("parquet.page.size.row.check.min", 2).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
