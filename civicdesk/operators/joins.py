"""Join operators.

Neither side is broadcast unless its size is known. A materialized table has a known size, so the
planner broadcasts it when it is below ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it
otherwise.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicdesk.operators.skew import HotKeys

# Maximum size of a broadcast lookup table, measured with its rows serialized as JSON.
MAX_LOOKUP_BYTES = 32 * 2**20


def join_dimension(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Left join a dimension's attributes; rows with a null or unmatched join key get nulls."""
    return facts.join(dimension, key, "left")


def join_group_totals(
    df: DataFrame, totals: DataFrame, key: str, total_col: str
) -> DataFrame:
    """Left join each key's precomputed total. Null keys never match, even if in ``totals``."""
    return df.join(totals.select(key, total_col), key, "left")


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join on ``keys`` using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "inner",
    measured_on: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join a large lookup table with unique keys, salting hot keys to handle skew.

    Rows with a hot key are salted with a hash of ``row_id``, and only the lookup rows for hot keys
    are replicated. The salt is deterministic, so a retried task partitions its rows identically.
    Hot keys are detected in ``rows``; pass ``measured_on`` to use a cheaper source of those keys.
    """
    num_salts = HotKeys.measure(
        rows if measured_on is None else measured_on, keys
    ).splits
    salted_rows = rows.withColumn("_salt", F.pmod(F.xxhash64(row_id), num_salts))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized table's JSON size is at most ``MAX_LOOKUP_BYTES``."""
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return (size_bytes or 0) <= MAX_LOOKUP_BYTES


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, row_id: str, how: str = "inner"
) -> DataFrame:
    """Broadcast join a small lookup to avoid shuffling ``rows``; otherwise use a salted join."""
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), key, how)
    return salted_join(rows, lookup, [key], row_id, how)
