"""Merge and upsert operators for keyed tables, implemented as pure transformations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicdesk.operators.dedup import dedup_first
from civicdesk.operators.projection import project

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
DELETED = "deleted"


def replace_keys(
    target: DataFrame, keys_to_delete: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Remove the rows of ``target`` that match ``keys_to_delete`` and append ``new_rows``."""
    retained = target.join(keys_to_delete, keys_to_delete.columns, "left_anti")
    return project(retained, target.columns).unionByName(
        project(new_rows, target.columns)
    )


def upsert(
    target: DataFrame | None, delta: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert ``delta`` rows with new keys and replace the entire row for existing keys.

    The delta always takes precedence, even if its values are null or older. If there is no
    ``target``, as on an initial load, return ``delta``.
    """
    return delta if target is None else replace_keys(target, delta.select(*keys), delta)


def upsert_small(target: DataFrame, delta: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert into a lookup table.

    Unlike :func:`upsert`, this shuffles ``target`` but evaluates ``delta`` only once.
    """
    existing = target.withColumn("_is_old", F.lit(True))
    incoming = project(delta, target.columns).withColumn("_is_old", F.lit(False))
    return dedup_first(incoming.unionByName(existing), keys, ["_is_old"]).drop(
        "_is_old"
    )


def compare_rows(
    delta: DataFrame,
    target: DataFrame,
    key: str,
    columns: Sequence[str],
    is_whole: bool = False,
) -> DataFrame:
    """Add the merge ``action`` and the target's ``stored`` values to each row of ``delta``.

    Rows are compared on ``columns`` with null-safe equality, and NaN equals NaN. If ``is_whole`` is
    true, the delta is a full snapshot, and each key missing from it gets a 'deleted' row.
    """
    values = F.expr(f"struct({', '.join(f'`{name}`' for name in columns)})")
    action = (
        F.when(F.col("stored").isNull(), INSERTED)
        .when(F.col("_in_delta").isNull(), DELETED)
        .when(F.col("stored") == values, UNCHANGED)
        .otherwise(UPDATED)
    )
    joined = delta.withColumn("_in_delta", F.lit(True)).join(
        target.select(key, values.alias("stored")), key, "full" if is_whole else "left"
    )
    return joined.withColumn("action", action).drop("_in_delta")


def get_latest_attributes(
    df: DataFrame, keys: Sequence[str], attributes: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return each key's most recently introduced attribute combination, according to ``order``.

    Combinations are ranked by first occurrence, so a new name supersedes an old one that still
    appears in later rows. Null attributes are valid values; rows with a null key are dropped.
    """
    first_seen = (
        df.dropna(subset=list(keys))
        .groupBy(*keys, *attributes)
        .agg(
            F.min(order[0] if len(order) == 1 else F.struct(*order)).alias(
                "_first_seen"
            )
        )
    )
    latest_attributes = F.max_by(F.struct(*attributes), "_first_seen").alias("_newest")
    return first_seen.groupBy(*keys).agg(latest_attributes).select(*keys, "_newest.*")


def upsert_dimension(
    dimension: DataFrame,
    source: DataFrame,
    key: str,
    attributes: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Upsert the latest attributes from ``source`` into ``dimension``, retaining unmatched rows."""
    return upsert_small(
        dimension, get_latest_attributes(source, [key], attributes, order), [key]
    )
