"""Sorting, row numbering and pagination without moving all rows to a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicdesk.functions.columns import ColumnOrName, array_literal
from civicdesk.storage.scratch import materialize


def sort_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort by ``keys`` ascending with nulls last, comparing strings by code point."""
    return df.orderBy(*[F.asc_nulls_last(key) for key in keys])


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a one-based row number in ``rank_col``.

    Spark plans a row number filter as a group limit before the shuffle (for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so each map task emits at most ``n`` rows
    per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def with_position(df: DataFrame, order: Sequence[ColumnOrName]) -> DataFrame:
    """Add ``position``, a consecutive zero-based row index under the total ordering ``order``.

    Rows are numbered within each partition after a distributed sort. The result is materialized to
    keep the partitions stable, and their row counts (one collected row each) determine the offsets.
    """
    numbered = materialize(
        df.orderBy(*order).withColumns(
            {
                "_block": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        numbered.groupBy("_block").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    rows_before = 0
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = rows_before - first_row_id
        rows_before += row_count
    position = F.col("_serial") + F.get(array_literal(offsets, "bigint"), "_block")
    return numbered.withColumn("position", position).drop("_block", "_serial")


def page(df: DataFrame, key: str, offset: int, limit: int) -> DataFrame:
    """Return ``limit`` rows starting at ``offset``, ranked by a unique ``key``, with ``position``.

    Only the keys are sorted. ``orderBy().offset().limit()`` would pass ``offset + limit`` full
    rows through a single task.
    """
    positions = with_position(df.select(key), [key])
    return df.join(
        positions.filter(F.col("position").between(offset, offset + limit - 1)), key
    )
