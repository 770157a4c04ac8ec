"""Hot key detection for handling data skew."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicdesk.functions.columns import map_lookup
from civicdesk.session import get_shuffle_partitions

_MAX_SHARES = 16_384
_SLOTS_PER_SHARE = 4


@dataclass(frozen=True)
class HotKeys:
    """A compact summary of the keys whose row count exceeds a target share of a table.

    Keys are hashed into a fixed number of slots, as in one row of a count-min sketch. A hot key
    always pushes its slot over the threshold, so there are no false negatives. The few cold keys
    in a hot slot are false positives, which add a little overhead but never affect results.
    """

    slot: Column
    rows: int
    shares_by_slot: dict[int, int]

    @staticmethod
    def measure(
        df: DataFrame, keys: Sequence[str], shares: int | None = None
    ) -> HotKeys:
        """Count rows per slot in one pass over ``keys``; only the slot counts are shuffled.

        The target share is ``1 / shares`` of the rows, by default a quarter of a shuffle partition.
        """
        shares = shares or min(4 * get_shuffle_partitions(df.sparkSession), _MAX_SHARES)
        # Cast the keys: hashes are type-sensitive, and the slot may be computed on another table.
        typed_keys = [F.col(key).try_cast(df.schema[key].dataType) for key in keys]
        slot = F.pmod(F.xxhash64(*typed_keys), F.lit(shares * _SLOTS_PER_SHARE))
        counts = dict(df.groupBy(slot).count().collect())
        total_rows = sum(counts.values())
        slot_shares = {
            slot_id: math.ceil(n * shares / total_rows) for slot_id, n in counts.items()
        }
        return HotKeys(
            slot,
            total_rows,
            {slot_id: n for slot_id, n in slot_shares.items() if n > 1},
        )

    @property
    def is_hot(self) -> Column:
        """True for rows with a hot key."""
        return self.slot.isin(list(self.shares_by_slot))

    @property
    def splits(self) -> Column:
        """The number of splits a row's key needs so that none exceeds the target share."""
        return F.when(
            self.is_hot, map_lookup(self.slot, self.shares_by_slot)
        ).otherwise(1)
