"""Connected components of a similarity graph."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from granary.llm.corpus import store
from granary.operators.graph import connected_components, build_edges_from_shared_keys

EDGES_PER_BLOCK = 1_000_000


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label nodes 0, 1, ... with the smallest node id in their component, given undirected edges ``(src[i], dst[i])``."""
    roots = np.arange(num_nodes)
    while (is_unmerged := src != dst).any():
        src, dst = src[is_unmerged], dst[is_unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((next_roots := roots[roots]) != roots).any():
            roots = next_roots
        src, dst = roots[src], roots[dst]
    return roots


def _contract_edges(links: pa.Table) -> pa.Table:
    nodes, endpoints = np.unique(
        np.concatenate([links["a"].to_numpy(), links["b"].to_numpy()]),
        return_inverse=True,
    )
    return pa.table(
        {
            "node": nodes,
            "component": nodes[label_components(len(nodes), *endpoints.reshape(2, -1))],
        }
    )


def find_connected_components(
    links: DataFrame, block_links: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return each ``node`` in the edge list ``(a, b)`` with its ``component``, the smallest node id connected to it.

    Blocks of about ``block_links`` edges are contracted in memory. Components that span blocks are then merged
    with joins, so no task holds more than one block at a time.
    """
    num_blocks = max(math.ceil(links.count() / block_links), 1)
    edges_df = links.select(
        "a", "b", pmod(xxhash64("a", "b"), lit(num_blocks)).alias("block")
    )
    contracted_df = store(
        edges_df.groupBy("block").applyInArrow(
            _contract_edges, "node bigint, component bigint"
        )
    )
    if num_blocks == 1:
        return contracted_df
    nodes_df = contracted_df.groupBy("node").agg(F.min("component").alias("component"))
    merged_df = connected_components(
        nodes_df,
        "component",
        build_edges_from_shared_keys(contracted_df, "component", ["node"]),
    )
    return store(merged_df.select("node", col("cluster_id").alias("component")))
