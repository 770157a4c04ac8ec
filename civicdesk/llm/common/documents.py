"""Helpers for building document keys and joining per-document results back to the input rows.

Operators work on narrow tables keyed by ``doc`` and only join back to the text at the end.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicdesk.sources.tables import table_path
from civicdesk.storage.scratch import materialize

# Cast struct keys to the nullable type they have after being written. Otherwise, joining to a
# materialized table adds an implicit cast, which reshuffles rows that are already partitioned.
KEY_TYPE = "struct<unnumbered: boolean, doc_id: bigint, digest: bigint>"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the raw ``documents``, ``benchmark`` or ``pages`` table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def document_key() -> Column:
    """Build the ``doc`` column, a non-null document key that sorts by id."""
    return (
        F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text"))
        .cast(KEY_TYPE)
        .alias("doc")
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes."""
    return text_or_empty().cast("binary")


def settle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared scratch directory and clean up its shuffle files.

    Spark otherwise keeps them until GC, and a few steps can use several times the corpus size.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        # When steps run concurrently, only the one that enabled the setting restores it.
        if previous_value != "true":
            conf.set(_SHUFFLE_CLEANUP, previous_value)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns."""
    tmp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(tmp_col, struct)
    fields = struct_df.schema[tmp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(tmp_col)[field] for field in fields}
    ).drop(tmp_col)


def with_findings(
    docs: DataFrame,
    findings: DataFrame,
    derive: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``docs`` to ``findings`` by document key and add the columns built by ``derive``.

    ``derive`` receives the matching ``findings`` row as a struct, or null if there is no match.
    """
    key_col = unique_column_name(docs, "doc")
    findings_col = unique_column_name(docs, "found")
    findings_struct = F.struct(*findings.drop("doc").columns)
    lookup_df = findings.select(
        F.col("doc").alias(key_col), findings_struct.alias(findings_col)
    )
    joined_df = docs.withColumn(key_col, document_key()).join(
        lookup_df, key_col, "left"
    )
    return joined_df.withColumns(dict(derive(F.col(findings_col)))).drop(
        key_col, findings_col
    )


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deterministically keep one row per ``key``. Duplicates are dropped before the shuffle."""
    rank = unique_column_name(df, "place")
    other_cols = [
        F.col(f"`{name.replace('`', '``')}`") for name in df.drop("text", key).columns
    ]
    window = Window.partitionBy(key).orderBy(
        F.xxhash64(F.struct(*other_cols).cast("string"))
    )
    return (
        df.withColumn(rank, F.row_number().over(window))
        .filter(F.col(rank) == 1)
        .drop(rank)
    )


def without_documents(
    docs: DataFrame, dropped: DataFrame, once: bool = False
) -> DataFrame:
    """Remove rows whose ``doc`` key is in ``dropped``, and deduplicate if ``once`` is set."""
    key_col = unique_column_name(docs, "doc")
    flag_col = unique_column_name(docs, "goes")
    keyed_df = docs.withColumn(key_col, document_key())
    if once:
        keyed_df = deduplicate_by_key(keyed_df, key_col)
    # Avoid an anti join: Spark would push it below the deduplication and shuffle every duplicate.
    flags_df = dropped.select(F.col("doc").alias(key_col), F.lit(True).alias(flag_col))
    return (
        keyed_df.join(flags_df, key_col, "left")
        .filter(F.isnull(flag_col))
        .drop(key_col, flag_col)
    )
