"""Union and deduplication operators."""

from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame

from civicdesk.functions.columns import ColumnOrName
from civicdesk.operators.ordering import top_per_group


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``columns``, including those with nulls."""
    return df.select(*columns).distinct()


def distinct_stream(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate like :func:`distinct_rows`, for a stream that may be heavily skewed.

    Spark's streaming deduplication has no map-side aggregation, so all duplicates would be shuffled
    to the task that holds their state. To avoid this, each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    projected = df.select(*columns)
    return projected.mapInArrow(deduplicate_batches, projected.schema).dropDuplicates()


def dedup_first(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the entire first row per key by ``order``; ``dropDuplicates`` keeps an arbitrary one.

    Each map task emits only its first row per key, so a heavily duplicated key cannot overload a
    single task.
    """
    return top_per_group(df, keys, order, 1, "_copy").drop("_copy")


def union_pages(*dfs: DataFrame) -> DataFrame:
    """Union all DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
