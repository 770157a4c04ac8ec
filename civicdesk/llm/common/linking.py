"""Cluster similar bucket members into connected components without emitting every pair.

Each task compares a bucket's members and emits only a spanning forest. A bucket too large for one
task is split into blocks, and its most duplicated member (the pivot) is replicated to each block.
This resolves a large group of near-duplicates in linear time. Members not connected to the pivot
are then compared with every other block in tiles (block pairs), so no required edge is missed.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicdesk.llm.common.batches import Batches, align_batches_to_groups
from civicdesk.llm.common.documents import settle
from civicdesk.operators.components import connected_components
from civicdesk.operators.joins import salted_join

# Takes the payloads of n members and returns an n-by-n boolean similarity matrix. Only entries
# above the diagonal are used.
Similarity = Callable[[pa.Array], np.ndarray]

_LINK_SCHEMA = "bucket long, node long, root long"


@dataclass(frozen=True)
class BucketLinker:
    """Links bucket members by ``similarity``, in blocks of roughly ``block_weight`` total weight.

    ``payloads`` maps each ``node`` to the ``payload`` to compare, which defaults to the node value.
    """

    similarity: Similarity
    block_weight: int
    payloads: DataFrame | None = None

    def leaders(self, members_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
        """Return each linked ``node`` with the minimum ``first`` in its component as ``leader``.

        ``members_df`` has columns ``bucket``, ``node``, ``weight`` and ``copies``; ``nodes_df`` has
        ``node`` and ``first``. Isolated nodes are excluded.
        """
        roots_df = connected_components(
            self._links(members_df).select("node", "root").distinct()
        )
        joined_df = roots_df.join(nodes_df.select("node", "first"), "node")
        leaders_df = joined_df.groupBy("root").agg(F.min("first").alias("leader"))
        return salted_join(roots_df, leaders_df, ["root"], "node").select(
            "node", "leader"
        )

    def _links(self, members_df: DataFrame) -> DataFrame:
        sizes_df = members_df.groupBy("bucket").agg(
            self._blocks(F.lit(True)).alias("blocks"),
            F.max_by("node", "copies").alias("pivot"),
        )
        oversized_df = settle(sizes_df.filter(F.col("blocks") > 1))
        if oversized_df.isEmpty():
            return self._forest(members_df, F.array(F.lit(0)))

        joined_df = salted_join(
            members_df, oversized_df, ["bucket"], "node", "left"
        ).fillna({"blocks": 1})
        is_pivot = F.col("node").eqNullSafe(F.col("pivot"))
        all_blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
        block_ids = F.when(is_pivot, all_blocks).otherwise(
            F.array(_assign_block(F.col("blocks")))
        )
        forest_df = self._forest(joined_df, block_ids, ~is_pivot)
        split_df = joined_df.filter(F.col("blocks") > 1).join(
            forest_df, ["bucket", "node"], "left"
        )
        reached = (F.coalesce("root", "node") == F.col("pivot")).alias("reached")
        return forest_df.union(
            self._tiled(settle(split_df.select("bucket", "node", "weight", reached)))
        )

    def _tiled(self, members_df: DataFrame) -> DataFrame:
        """Compare each block of members not connected to the pivot with every other block."""
        reached = F.col("reached")
        num_pending = F.col("open")
        num_linked = F.col("done")
        sizes_df = members_df.groupBy("bucket").agg(
            self._blocks(~reached).alias("open"), self._blocks(reached).alias("done")
        )
        num_blocks = num_pending + num_linked
        block_id = F.when(reached, num_pending + _assign_block(num_linked)).otherwise(
            _assign_block(num_pending)
        )
        candidate_ids = F.sequence(
            F.lit(0), F.when(reached, num_pending).otherwise(num_blocks) - 1
        )
        tile_ids = F.transform(
            F.array_remove(candidate_ids, block_id),
            lambda other: F.least(block_id, other) * num_blocks
            + F.greatest(block_id, other),
        )
        joined_df = salted_join(
            members_df, sizes_df.filter(num_pending > 0), ["bucket"], "node"
        )
        return self._forest(joined_df, tile_ids)

    def _blocks(self, condition: Column) -> Column:
        total_weight = F.sum(F.when(condition, F.col("weight")).otherwise(0))
        return F.least(F.ceil(total_weight / self.block_weight), F.count_if(condition))

    def _forest(
        self, members_df: DataFrame, tile_ids: Column, *order: Column
    ) -> DataFrame:
        """Link each ``node`` to its ``root``, the first node of its component within a tile."""
        tiled_df = members_df.withColumn("tile", F.explode(tile_ids))
        if self.payloads is None:
            tiled_df = tiled_df.withColumn("payload", F.col("node"))
        else:
            tiled_df = tiled_df.join(self.payloads, "node")
        return settle(
            tiled_df.repartition("bucket", "tile")
            .sortWithinPartitions("bucket", "tile", *order)
            .select("bucket", "tile", "node", "payload")
            .mapInArrow(
                partial(_link_tile_batches, similarity=self.similarity), _LINK_SCHEMA
            )
        )


def _assign_block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("bucket", "node"), num_blocks)


def _link_tile_batches(batches: Batches, similarity: Similarity) -> Batches:
    for batch, bounds in align_batches_to_groups(batches, ["bucket", "tile"]):
        payloads = batch["payload"]
        roots = np.arange(len(batch))
        for start, end in pairwise(bounds.tolist()):
            if end - start > 1:
                roots[start:end] = start + _component_roots(
                    similarity(payloads[start:end])
                )
        links = batch.select(["bucket", "node"]).append_column(
            "root", batch["node"].take(roots)
        )
        yield links.filter(roots != np.arange(len(batch)))


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest index in each member's connected component."""
    roots = np.arange(len(adjacency))
    low, high = np.nonzero(adjacency)
    while (unmerged := low < high).any():
        low, high = low[unmerged], high[unmerged]
        np.minimum.at(roots, high, low)
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        low, high = np.minimum(roots[low], roots[high]), np.maximum(
            roots[low], roots[high]
        )
    return roots
