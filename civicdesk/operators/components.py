"""Connected components by iterative local contraction.

Each pass shuffles the edges by node, and each task merges the nodes connected by its local edges.
Nodes seen by several tasks link those tasks' representatives, and these links form the next,
smaller graph. Representatives are chosen with a new hash seed in each pass, so the graph shrinks
geometrically for any topology, including long chains (Boegeholz, Brand and Todor, "In-database
connected component analysis", 2020). Each pass is materialized to shared storage.
"""

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicdesk.operators.joins import salted_join
from civicdesk.operators.projection import explode_rows
from civicdesk.storage.scratch import materialize, materialized, release

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_EDGES_IN_MEMORY = 1_000_000


def label_components(
    nodes: DataFrame, edges: DataFrame, node_col: str, weight_col: str
) -> DataFrame:
    """Label each node with its component's minimum node ID, size and sum of ``weight_col``.

    ``edges`` has two columns of node IDs. The new columns are ``group_id``, ``group_size`` and
    ``group_weight``. An isolated node forms its own component.
    """
    roots = connected_components(edges).toDF(node_col, "_root")
    nodes_with_roots = materialize(
        nodes.join(roots, node_col, "left").withColumn(
            "_root", F.coalesce("_root", node_col)
        )
    )
    component_stats = nodes_with_roots.groupBy("_root").agg(
        F.min(node_col).alias("group_id"),
        F.count("*").alias("group_size"),
        F.sum(weight_col).alias("group_weight"),
    )
    return salted_join(nodes_with_roots, component_stats, ["_root"], node_col).drop(
        "_root"
    )


def connected_components(
    edges: DataFrame, edges_in_memory: int = _MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Map each ``node`` in the two columns of ``edges`` to the ``root`` of its component."""
    passes = [_contract_edges(edges, 0, edges_in_memory)]
    while not (multi_root_nodes := passes[-1].where(F.size("roots") > 1)).isEmpty():
        other_roots = F.explode(F.array_remove("roots", F.col("root")))
        root_edges = multi_root_nodes.select("root", other_roots).distinct()
        passes.append(_contract_edges(root_edges, len(passes), edges_in_memory))

    roots = passes.pop()
    for earlier_pass in reversed(passes):
        final_roots = roots.select("node", "root").toDF("root", "final")
        joined = salted_join(earlier_pass, final_roots, ["root"], "node", "left")
        later_pass = roots
        roots = materialize(
            joined.select("node", F.coalesce("final", "root").alias("root"))
        )
        release(earlier_pass, later_pass)
    return roots.select("node", "root")


def _contract_edges(edges: DataFrame, seed: int, edges_in_memory: int) -> DataFrame:
    """Return each node's local ``roots`` (at most one per edge chunk) and the minimum ``root``."""
    a, b = F.col("a"), F.col("b")
    symmetric_edges = edges.toDF("a", "b").select(
        explode_rows({"node": a, "root": b}, {"node": b, "root": a})
    )
    # Rebalancing colocates each node's edges but splits high-degree nodes across tasks.
    local_roots = symmetric_edges.hint("rebalance", "node").mapInPandas(
        partial(_merge_chunks, seed=seed, edges_in_memory=edges_in_memory),
        symmetric_edges.schema,
    )
    # Chunk boundaries can change on task retry, so materialize the output before shuffling it.
    with materialized(local_roots, edges.sparkSession) as committed:
        roots_by_node = committed.groupBy("node").agg(
            F.collect_set("root").alias("roots")
        )
        return materialize(roots_by_node.withColumn("root", F.array_min("roots")))


def _merge_chunks(
    batches: Iterator[pd.DataFrame], seed: int, edges_in_memory: int
) -> Iterator[pd.DataFrame]:
    buffer: list[pd.DataFrame] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= edges_in_memory:
            yield _merge_components(pd.concat(buffer), seed)
            buffer = []
    if buffer:
        yield _merge_components(pd.concat(buffer), seed)


def _merge_components(edges: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Map each node in ``edges`` to the node with the lowest hash in its local component."""
    codes, nodes = pd.factorize(edges.to_numpy().ravel())
    hash_order = np.argsort(
        pd.util.hash_array(pd.util.hash_array(nodes) + np.uint64(seed))
    )
    nodes = nodes[hash_order]
    endpoints = np.argsort(hash_order)[codes].reshape(-1, 2)
    root = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
    return pd.DataFrame({"node": nodes, "root": nodes[root]})
