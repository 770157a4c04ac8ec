"""The request store: requests, the agency lookup and agency totals, published atomically.

The main table is partitioned by created month, and a load rewrites only the affected partitions.
Because even a few changes can touch many partitions, small loads write to a recent changes table
that is merged on read. That table is compacted into the main table before its keys become too
large to broadcast, so reading the store never shuffles it.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicdesk.functions.dates import parse_month
from civicdesk.operators.aggregates import count_loaded
from civicdesk.operators.dedup import union_pages
from civicdesk.operators.joins import join_dimension
from civicdesk.operators.merge import replace_keys, upsert, upsert_small
from civicdesk.schema import (
    CREATED_DATE,
    KEY,
    KEYLESS_SCHEMA,
    SOURCE_COLUMNS,
    TRACKED_AGENCY_SCHEMA,
    TRACKED_STORE_SCHEMA,
)
from civicdesk.session import run_in_parallel
from civicdesk.storage.versions import Draft, Partition, Snapshot, Table

logger = logging.getLogger(__name__)

REQUESTS = "requests"
RECENT_CHANGES = "recent_changes"
AGENCIES = "agencies"
AGENCY_TOTALS = "agency_totals"
STAGING = "staging"
KEYLESS = "keyless_rows"
TOTAL = "total_count_by_agency"

# Maximum hash table size for the keys of the recent changes, and the overhead per entry.
MAX_RECENT_KEY_BYTES = 128 * 2**20
_ENTRY_BYTES = 64

_ROWS_SINCE_COMPACTION = "rows_written_since_fold"
_MAIN_ROWS = "main_rows"
_RECENT_KEY_BYTES = "recent_key_bytes"
_SIZE_METADATA_KEYS = (_ROWS_SINCE_COMPACTION, _MAIN_ROWS, _RECENT_KEY_BYTES)

_TABLE_SCHEMAS = {
    REQUESTS: TRACKED_STORE_SCHEMA,
    RECENT_CHANGES: StructType(list(TRACKED_STORE_SCHEMA)).add("is_deleted", "boolean"),
    AGENCIES: TRACKED_AGENCY_SCHEMA,
    KEYLESS: KEYLESS_SCHEMA,
}


def agency_totals(requests: DataFrame, agencies: DataFrame) -> DataFrame:
    """Count requests per agency code, including null, and add the agency name."""
    counts = requests.groupBy("agency").agg(F.count("*").cast("double").alias(TOTAL))
    return _with_agency_name(counts, agencies)


def read_tracked_requests(snapshot: Snapshot) -> DataFrame:
    """Read the current requests with their lineage (source pull or download, if any)."""
    main_df = snapshot.read(REQUESTS)
    recent_changes = snapshot.find(RECENT_CHANGES)
    if recent_changes is None:
        return main_df
    keys, upserts = _split_changes(recent_changes)
    has_size_estimate = _RECENT_KEY_BYTES in snapshot.notes
    return replace_keys(
        main_df, F.broadcast(keys) if has_size_estimate else keys, upserts
    )


@dataclass(frozen=True)
class Store:
    """A consistent snapshot of the store, isolated from later loads."""

    snapshot: Snapshot

    @staticmethod
    def open(
        spark: SparkSession,
        root: str,
        seed_requests: str | None = None,
        seed_agencies: str | None = None,
    ) -> Store:
        """Open the latest published version under ``root``.

        If nothing has been published, fall back to the seed Parquet tables, or to empty tables
        if no seeds are given. Seed tables are read in place and never modified.
        """
        snapshot = Snapshot.latest(spark, root)
        if snapshot.version == 0:
            snapshot = replace(
                snapshot, tables=_build_initial_tables(seed_requests, seed_agencies)
            )
        return Store(snapshot)

    @property
    def requests(self) -> DataFrame:
        """One row per request, with the 40 store columns."""
        return read_tracked_requests(self.snapshot).drop(
            "last_pulled_at", "last_seq", "last_fetch_id"
        )

    @property
    def agencies(self) -> DataFrame:
        """The current name for each agency code."""
        return self.snapshot.read(AGENCIES).drop("named_at", "last_fetch_id")

    @property
    def agency_totals(self) -> DataFrame:
        """Request counts per agency code, computed on demand if no load has stored them yet."""
        if AGENCY_TOTALS in self.snapshot.tables:
            return self.snapshot.read(AGENCY_TOTALS)
        return agency_totals(self.requests, self.agencies)

    def seeded_from(self, source: Snapshot) -> Store:
        """Return this store with the tables of ``source``, without copying their data."""
        size_metadata = {
            name: source.notes[name]
            for name in _SIZE_METADATA_KEYS
            if name in source.notes
        }
        return Store(replace(self.snapshot, tables=source.tables, notes=size_metadata))

    def emptied(self) -> Store:
        """Return this store with empty tables. Readers see the old data until a load publishes."""
        return Store(
            replace(self.snapshot, tables=_build_initial_tables(None, None), notes={})
        )

    def start_load(self) -> Load:
        """Start a load that writes the next version."""
        return Load(self.snapshot.draft())

    def compacted(self) -> Store:
        """Compact recent changes into the main table and publish, so later reads avoid a join."""
        recent_changes = self.snapshot.find(RECENT_CHANGES)
        if recent_changes is None:
            return self
        load = self.start_load()
        load.fold_in(recent_changes)
        return load.publish()

    def sql(self, query: str) -> DataFrame:
        """Run Spark SQL over the views ``requests``, ``agencies`` and ``agency_totals``."""
        self.requests.createOrReplaceTempView(REQUESTS)
        self.agencies.createOrReplaceTempView(AGENCIES)
        self.agency_totals.createOrReplaceTempView(AGENCY_TOTALS)
        return self.snapshot.spark.sql(query)


@dataclass(frozen=True)
class Load:
    """One run's changes to the store: stage, then merge, then publish."""

    draft: Draft

    def __post_init__(self) -> None:
        # Schema evolution: columns missing from older files are read as null.
        for name in _TABLE_SCHEMAS.keys() & self.draft.tables.keys():
            self.draft.tables[name] = self.draft.tables[name]._replace(
                schema=_TABLE_SCHEMAS[name]
            )

    def write_staging(
        self, fetched_df: DataFrame, deduplicated_df: DataFrame
    ) -> DataFrame:
        """Overwrite staging with ``deduplicated_df`` (one row per key) and read it back.

        In parallel, record the row counts of ``fetched_df`` in the version metadata and
        quarantine rows with a null key.
        """
        staged_df, _ = run_in_parallel(
            self.draft.spark,
            lambda: self.draft.replace(STAGING, deduplicated_df),
            lambda: self._account_for(fetched_df),
        )
        return staged_df

    def merge(
        self,
        upserts: DataFrame,
        agency_names: DataFrame,
        deleted: DataFrame | None = None,
        replaced: DataFrame | None = None,
    ) -> None:
        """Upsert requests and agency names, remove ``deleted`` keys and update the totals.

        Pass the ``agency`` of each overwritten row in ``replaced`` to avoid a full recount.
        """
        changes = _align_to_schema(upserts, TRACKED_STORE_SCHEMA).withColumn(
            "is_deleted", F.lit(False)
        )
        if deleted is not None:
            tombstones = deleted.select(KEY, F.lit(True).alias("is_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        agency_updates = _align_to_schema(agency_names, TRACKED_AGENCY_SCHEMA)
        agencies = upsert_small(self.draft.read(AGENCIES), agency_updates, ["agency"])
        run_in_parallel(
            self.draft.spark,
            lambda: self._write_changes(changes),
            lambda: self.draft.replace(AGENCIES, agencies),
        )
        if replaced is None or AGENCY_TOTALS not in self.draft.tables:
            self.refresh_agency_totals()
        else:
            self._adjust_agency_totals(upserts, replaced)

    def fold_in(self, recent_changes: DataFrame) -> None:
        """Compact all ``recent_changes`` into the main table."""
        self.draft.replace_keys(
            REQUESTS, *_split_changes(recent_changes), parse_month(CREATED_DATE)
        )
        self.draft.tables.pop(RECENT_CHANGES, None)
        for metadata_key in _SIZE_METADATA_KEYS:
            self.draft.notes.pop(metadata_key, None)

    def refresh_agency_totals(self) -> None:
        """Recompute the agency totals over the whole store."""
        totals = agency_totals(
            read_tracked_requests(self.draft), self.draft.read(AGENCIES)
        )
        self.draft.replace(AGENCY_TOTALS, totals)

    def publish(self) -> Store:
        """Publish the run's changes atomically."""
        return Store(self.draft.publish())

    def _adjust_agency_totals(self, added_df: DataFrame, removed_df: DataFrame) -> None:
        partial_counts = union_pages(
            self.draft.read(AGENCY_TOTALS).select("agency", TOTAL),
            added_df.select("agency", F.lit(1.0).alias(TOTAL)),
            removed_df.select("agency", F.lit(-1.0).alias(TOTAL)),
        )
        counts = (
            partial_counts.groupBy("agency")
            .agg(F.sum(TOTAL).alias(TOTAL))
            .filter(F.col(TOTAL) > 0)
        )
        self.draft.replace(
            AGENCY_TOTALS, _with_agency_name(counts, self.draft.read(AGENCIES))
        )

    def _write_changes(self, changes: DataFrame) -> None:
        """Upsert into the recent changes table, compacting it when needed.

        Compaction runs when the keys exceed the broadcast limit, or when the cumulative rows
        written reach the cost of rewriting the main table.
        """
        draft = self.draft
        existing_changes = self.draft.find(RECENT_CHANGES)
        keys = union_pages(
            *[df.select(KEY) for df in (changes, existing_changes) if df is not None]
        )
        key_stats = keys.agg(
            F.count("*"), F.zeroifnull(F.sum(F.octet_length(KEY) + _ENTRY_BYTES))
        )
        main_row_count, (recent_row_count, key_bytes) = run_in_parallel(
            draft.spark,
            lambda: draft.notes.get(_MAIN_ROWS) or draft.read(REQUESTS).count(),
            key_stats.first,
        )
        rows_written = draft.notes.get(_ROWS_SINCE_COMPACTION, 0) + recent_row_count
        recent_changes = upsert(existing_changes, changes, [KEY])
        if rows_written >= main_row_count or key_bytes > MAX_RECENT_KEY_BYTES:
            self.fold_in(recent_changes)
        else:
            draft.replace(RECENT_CHANGES, recent_changes)
            draft.notes.update(
                zip(
                    _SIZE_METADATA_KEYS,
                    (rows_written, main_row_count, key_bytes),
                    strict=True,
                )
            )

    def _account_for(self, fetched_df: DataFrame) -> None:
        counts = count_loaded(fetched_df, KEY).first()
        self.draft.notes["last_load"] = counts.asDict()
        logger.info(
            "Fetched %d rows, %d of them without a key.", counts.fetched, counts.keyless
        )
        if counts.keyless:
            self._set_aside(fetched_df.filter(F.col(KEY).isNull()))

    def _set_aside(self, null_key_df: DataFrame) -> None:
        if "pulled_at" in null_key_df.columns:
            self.draft.ensure_table(KEYLESS, KEYLESS_SCHEMA)
            dedup_keys = ["pulled_at", "seq"]
            null_key_df = null_key_df.dropDuplicates(dedup_keys).join(
                self.draft.read(KEYLESS), dedup_keys, "anti"
            )
        else:
            null_key_df = null_key_df.select(*SOURCE_COLUMNS)
        versioned_df = null_key_df.withColumn(
            "store_version", F.lit(self.draft.version)
        )
        self.draft.append(KEYLESS, _align_to_schema(versioned_df, KEYLESS_SCHEMA))


def _with_agency_name(counts: DataFrame, agencies: DataFrame) -> DataFrame:
    return join_dimension(counts, agencies, "agency").select(
        "agency", "agency_name", TOTAL
    )


def _build_initial_tables(
    requests_path: str | None, agencies_path: str | None
) -> dict[str, Table]:
    def to_partitions(path: str | None) -> Sequence[Partition]:
        return (Partition(path),) if path else ()

    return {
        REQUESTS: Table(TRACKED_STORE_SCHEMA, to_partitions(requests_path)),
        AGENCIES: Table(TRACKED_AGENCY_SCHEMA, to_partitions(agencies_path)),
    }


def _align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema``, filling any missing from ``df`` with nulls."""
    existing_columns = set(df.columns)
    missing_columns = {
        f.name: F.lit(None).cast(f.dataType)
        for f in schema
        if f.name not in existing_columns
    }
    return df.withColumns(missing_columns).selectExpr(*schema.names)


def _split_changes(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``changes`` into the keys to remove and the rows to insert."""
    return changes.select(KEY), changes.filter(~F.col("is_deleted")).drop("is_deleted")
