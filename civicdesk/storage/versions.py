"""Atomic multi-table publishing on plain files.

Spark writes every table to a new folder. A small manifest, written last, lists the folders that
make up a version::

    root/_versions/0000000007.json
    root/requests/7-1f0c9a2e/part=2025-08/*.parquet

Readers use the latest manifest, so they never see partial writes, and an interrupted run can
safely be retried. Files are never overwritten or deleted: replacing a table points the next
manifest at different folders.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicdesk.operators.merge import replace_keys
from civicdesk.operators.projection import project
from civicdesk.session import create_empty_df
from civicdesk.storage.files import Folder
from civicdesk.storage.scratch import resolve_output_folder

DEFAULT_PARTITION = "none"
_MANIFEST_FOLDER = "_versions"
_PARTITION_COLUMN = "part"
_SUFFIX_DIGITS = 12
_DATA_FOLDER_GLOB = "[0-9]*-" + "[0-9a-f]" * _SUFFIX_DIGITS


class ConcurrentPublishError(RuntimeError):
    """Another run published a version after this one had started."""


class Partition(NamedTuple):
    """One folder of a table. ``label`` is its partition value; if unset, it may hold any rows."""

    path: str
    label: str | None = None


class Table(NamedTuple):
    """A table's schema and partitions."""

    schema: StructType
    parts: tuple[Partition, ...] = ()


@dataclass
class Snapshot:
    """The tables under ``root`` at one version. Version 0 means nothing is published yet."""

    spark: SparkSession
    root: str
    version: int = 0
    tables: dict[str, Table] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    @staticmethod
    def latest(spark: SparkSession, root: str) -> Snapshot:
        """Load the latest version. A corrupt manifest raises instead of being treated as empty."""
        manifest_folder = Folder(spark, f"{root}/{_MANIFEST_FOLDER}")
        latest_name = next(manifest_folder.names("[0-9]*.json"), None)
        if latest_name is None:
            return Snapshot(spark, root)
        return _parse_manifest(spark, root, manifest_folder.read_text(latest_name))

    def read(
        self, name: str, partitions: Sequence[Partition] | None = None
    ) -> DataFrame:
        """Read a Parquet table, or only the given partitions, using its recorded schema."""
        table = self.tables[name]
        paths = [
            partition.path
            for partition in (table.parts if partitions is None else partitions)
        ]
        if not paths:
            return create_empty_df(self.spark, table.schema)
        return self.spark.read.schema(table.schema).parquet(*paths)

    def find(self, name: str) -> DataFrame | None:
        """Read a Parquet table, or return ``None`` if it doesn't exist in this version."""
        return self.read(name) if name in self.tables else None

    def parts(
        self, name: str, predicate: Callable[[str | None], bool] | None = None
    ) -> list[Partition]:
        """List a table's partitions, optionally filtered by a predicate on the partition value."""
        return [
            p
            for p in self.tables[name].parts
            if predicate is None or predicate(p.label)
        ]

    def superseded_folders(self) -> list[str]:
        """List earlier runs' folders that this version doesn't reference, for a retention job."""
        referenced_folders = {
            partition.path.rsplit(f"/{_PARTITION_COLUMN}=", 1)[0].rsplit("/", 1)[-1]
            for table in self.tables.values()
            for partition in table.parts
        }
        return [
            f"{self.root}/{name}/{folder}"
            for name in Folder(self.spark, self.root).names("[a-z]*")
            for folder in Folder(self.spark, f"{self.root}/{name}").names(
                _DATA_FOLDER_GLOB
            )
            if folder not in referenced_folders
            and int(folder.partition("-")[0]) <= self.version
        ]

    def draft(self) -> Draft:
        """Start the next version from this one."""
        return Draft(
            self.spark, self.root, self.version + 1, dict(self.tables), dict(self.notes)
        )


class Draft(Snapshot):
    """An uncommitted version. It reads its own writes; others see them once it is published.

    Methods that take a ``label`` expression partition their output by it. Use low-cardinality
    values, such as months, because each partition is recorded in the manifest.
    """

    def ensure_table(self, name: str, schema: StructType) -> None:
        """Create an empty table if it doesn't already exist."""
        self.tables.setdefault(name, Table(schema))

    def replace(
        self, name: str, df: DataFrame, label: Column | None = None
    ) -> DataFrame:
        """Replace the whole table with ``df`` and read it back."""
        self.tables[name] = Table(df.schema, self._write(name, df, label))
        return self.read(name)

    def split(
        self,
        folder: str,
        df: DataFrame,
        target_table: Column,
        schemas: Mapping[str, StructType],
        append: bool = False,
    ) -> None:
        """Replace or append to several tables in one pass, routing rows by ``target_table``."""
        written_partitions = self._write(folder, df, target_table, rebalance=False)
        for name, schema in schemas.items():
            existing_partitions = (
                self.parts(name) if append and name in self.tables else []
            )
            new_partitions = [
                Partition(p.path) for p in written_partitions if p.label == name
            ]
            self.tables[name] = Table(schema, (*existing_partitions, *new_partitions))

    def replace_files(
        self, name: str, schema: StructType, write: Callable[[str], None]
    ) -> str:
        """Replace a table with the files that ``write`` puts in a new folder; return the folder."""
        folder = self._new_folder(name)
        write(folder)
        self.tables[name] = Table(schema, (Partition(folder),))
        return folder

    def append(
        self, name: str, df: DataFrame, label: Column | None = None
    ) -> DataFrame:
        """Append ``df`` to a table without rewriting existing files, and read the new rows back."""
        return self.replace_parts(name, (), df, label)

    def replace_parts(
        self,
        name: str,
        stale_partitions: Sequence[Partition],
        df: DataFrame,
        label: Column | None,
    ) -> DataFrame:
        """Replace ``stale_partitions`` with ``df`` and read the new rows back."""
        self.ensure_table(name, df.schema)
        schema, partitions = self.tables[name]
        new_partitions = self._write(name, project(df, schema.names), label)
        dropped = set(stale_partitions)
        self.tables[name] = Table(
            schema, (*(p for p in partitions if p not in dropped), *new_partitions)
        )
        return self.read(name, new_partitions)

    def replace_keys(
        self, name: str, keys: DataFrame, df: DataFrame, label: Column
    ) -> None:
        """Delete rows matching ``keys`` and insert ``df``, rewriting only the affected partitions.

        Affected partitions are determined from the existing rows rather than the new ones,
        because an update may move a row to another partition.
        """
        self.ensure_table(name, df.schema)
        affected_values: set[str] = set()
        if labelled_partitions := self.parts(name, lambda value: value is not None):
            matched_df = self.read(name, labelled_partitions).join(
                keys, keys.columns, "left_semi"
            )
            affected_values = _collect_partition_values(matched_df, label)
        self._rewrite(name, affected_values, keys, df, label)

    def revise(self, name: str, keys: DataFrame, df: DataFrame, label: Column) -> None:
        """Like :meth:`replace_keys`, but prune partitions; ``keys`` must determine ``label``."""
        self.ensure_table(name, df.schema)
        self._rewrite(
            name,
            _collect_partition_values(keys, label) if self.parts(name) else set(),
            keys,
            df,
            label,
        )

    def publish(self) -> Snapshot:
        """Publish all changes atomically by writing the manifest."""
        tables = {
            name: (
                schema.jsonValue(),
                [(self._portable(path), label) for path, label in partitions],
            )
            for name, (schema, partitions) in self.tables.items()
        }
        manifest_json = json.dumps(
            {"version": self.version, "tables": tables, "notes": self.notes}
        )
        manifest_folder = Folder(self.spark, f"{self.root}/{_MANIFEST_FOLDER}")
        try:
            manifest_folder.create_text(f"{self.version:010d}.json", manifest_json)
        except FileExistsError as exc:
            raise ConcurrentPublishError(
                f"Version {self.version} of {self.root} was published by another run."
            ) from exc
        return _parse_manifest(self.spark, self.root, manifest_json)

    def _rewrite(
        self,
        name: str,
        affected_values: set[str],
        keys: DataFrame,
        df: DataFrame,
        label: Column,
    ) -> None:
        stale_partitions = self.parts(
            name, lambda value: value is None or value in affected_values
        )
        merged_df = (
            replace_keys(self.read(name, stale_partitions), keys, df)
            if stale_partitions
            else df
        )
        self.replace_parts(name, stale_partitions, merged_df, label)

    def _portable(self, path: str) -> str:
        """Make paths under the root relative, so the root can be moved or copied."""
        if path.startswith(f"{self.root}/"):
            return f".{path.removeprefix(self.root)}"
        return Folder(self.spark, path).qualified()

    def _new_folder(self, name: str) -> str:
        return f"{self.root}/{name}/{self.version}-{uuid4().hex[:_SUFFIX_DIGITS]}"

    def _write(
        self, name: str, df: DataFrame, label: Column | None, rebalance: bool = True
    ) -> tuple[Partition, ...]:
        folder = self._new_folder(name)
        if label is None:
            df.write.parquet(folder)
            return (Partition(folder),)
        output_df = df.withColumn(_PARTITION_COLUMN, _partition_or_default(label))
        if rebalance:
            # Write one file per small partition and split large partitions across tasks.
            output_df = output_df.hint("rebalance", _PARTITION_COLUMN)
        output_df.write.partitionBy(_PARTITION_COLUMN).parquet(folder)
        return tuple(
            Partition(
                f"{folder}/{entry}",
                unquote(entry.removeprefix(f"{_PARTITION_COLUMN}=")),
            )
            for entry in Folder(self.spark, folder).names(f"{_PARTITION_COLUMN}=*")
        )


def start_draft(spark: SparkSession, output: str | None, label: str) -> Draft:
    """Start the next version under ``output``, or the first in a new folder if it is unset."""
    return Snapshot.latest(spark, resolve_output_folder(spark, output, label)).draft()


def publish_table(
    df: DataFrame, name: str, output: str | None, label: Column | None = None
) -> DataFrame:
    """Publish ``df`` as the table ``name``, replacing any existing one, and read it back."""
    draft = start_draft(df.sparkSession, output, name)
    written_df = draft.replace(name, df, label)
    draft.publish()
    return written_df


def _parse_manifest(spark: SparkSession, root: str, manifest_json: str) -> Snapshot:
    def resolve_partition(path: str, label: str | None) -> Partition:
        return Partition(root + path[1:] if path.startswith("./") else path, label)

    manifest = json.loads(manifest_json)
    tables = {
        name: Table(
            StructType.fromJson(schema),
            tuple(resolve_partition(*p) for p in partitions),
        )
        for name, (schema, partitions) in manifest["tables"].items()
    }
    return Snapshot(spark, root, manifest["version"], tables, manifest["notes"])


def _collect_partition_values(df: DataFrame, label: Column) -> set[str]:
    return {
        row[0] for row in df.select(_partition_or_default(label)).distinct().collect()
    }


def _partition_or_default(label: Column) -> Column:
    return F.coalesce(label, F.lit(DEFAULT_PARTITION))
