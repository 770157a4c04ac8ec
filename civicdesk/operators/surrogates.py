"""Hash-based surrogate keys backed by a lookup table.

A surrogate key is a hash of the natural key, so it can be assigned to a large table without a join
or a shuffle. Hashes can collide, so every new surrogate key is checked against the lookup table and
rehashed on collision. Only those few rehashed entries ever require a lookup.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicdesk.operators.dedup import distinct_rows
from civicdesk.operators.joins import join_null_safe, salted_join
from civicdesk.storage.scratch import materialize


@dataclass(frozen=True)
class SurrogateKey:
    """Surrogate key ``name`` for natural key ``columns``. Matching is null-safe and NaN-safe."""

    name: str
    columns: Sequence[str]
    bits: int = 63

    def new_entries(self, df: DataFrame, lookup: DataFrame | None = None) -> DataFrame:
        """Return the natural keys in ``df`` missing from ``lookup``, each with an unused ID."""
        new_keys = distinct_rows(df, self.columns)
        if lookup is not None:
            new_keys = join_null_safe(new_keys, lookup, self.columns, "left_anti")
        entries = new_keys.withColumn(self.name, self._hash(0))
        for attempt in count(1):
            entries = materialize(entries)
            all_entries = entries if lookup is None else entries.unionByName(lookup)
            id_counts = all_entries.groupBy(self.name).agg(
                F.count("*").alias("_claims")
            )
            collisions = id_counts.filter(F.col("_claims") > 1)
            if collisions.isEmpty():
                return entries
            new_id = F.when(F.col("_claims") > 1, self._hash(attempt)).otherwise(
                F.col(self.name)
            )
            entries = entries.join(collisions, self.name, "left").select(
                *self.columns, new_id.alias(self.name)
            )

    def encode(self, df: DataFrame, lookup: DataFrame) -> DataFrame:
        """Replace natural keys with surrogate keys. ``lookup`` must contain every key in ``df``."""
        rehashed = lookup.filter(F.col(self.name) != self._hash(0))
        if rehashed.isEmpty():
            return df.withColumn(self.name, self._hash(0)).drop(*self.columns)
        joined = join_null_safe(df, materialize(rehashed), self.columns, "left")
        surrogate_id = F.coalesce(self.name, self._hash(0))
        return joined.withColumn(self.name, surrogate_id).drop(*self.columns)

    def decode(self, df: DataFrame, lookup: DataFrame, row_id: str) -> DataFrame:
        """Replace the surrogate key in ``df`` with the original natural key columns."""
        return salted_join(df, lookup, [self.name], row_id).drop(self.name)

    def _hash(self, attempt: int) -> Column:
        # xxhash64 skips nulls, so include null flags to distinguish their positions.
        null_flags = [F.col(name).isNull() for name in self.columns]
        hashed = F.xxhash64(F.lit(attempt), *self.columns, *null_flags)
        return F.shiftrightunsigned(hashed, 64 - self.bits)
