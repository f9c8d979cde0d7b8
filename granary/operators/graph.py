"""Join-based graph traversal in a number of iterations that is logarithmic in the path length.

Each iteration is checkpointed to shared storage, so plans stay small and losing an executor costs at most one iteration.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from granary.functions.columns import as_rows
from granary.functions.rules import all_not_null
from granary.operators.groups import with_group_aggregates
from granary.operators.joins import lookup
from granary.session import checkpoint_table, run_concurrently


def build_edges_from_shared_keys(
    memberships: DataFrame, node: str, keys: Sequence[str]
) -> DataFrame:
    """Build edges ``(a, b)`` that connect all nodes with the same non-null keys.

    Each node is linked to the smallest node in its group, so n nodes need n - 1 edges rather than all pairs.
    """
    members = memberships.select(node, *keys).filter(all_not_null(*keys))
    groups = members.groupBy(*keys).agg(
        F.min(node).alias("a"), F.max(node).alias("_last")
    )
    joined_df = lookup(members, groups.filter(col("a") < col("_last")), keys, "inner")
    return joined_df.select("a", col(node).alias("b"))


def _normalize_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    ordered = edges.select(least(src, dst).alias("a"), greatest(src, dst).alias("b"))
    return checkpoint_table(ordered.filter(col("a") != col("b")).distinct())


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: the node with the smallest hash among itself and its neighbours."""
    endpoints = [col("a"), col("b")]
    candidates = edges.select(
        as_rows(
            {"node": node, "choice": candidate}
            for node in endpoints
            for candidate in endpoints
        )
    )
    min_by_hash = F.min(struct(xxhash64("choice", lit(seed)), "choice"))
    return candidates.groupBy("node").agg(min_by_hash["choice"].alias("leader"))


def connected_components(nodes: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Add ``cluster_id``, the smallest node reachable through edges ``(a, b)``, and ``cluster_size``.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): in every iteration each node merges into
    a neighbour picked by hash. The graph shrinks by a constant factor per iteration, regardless of id distribution.
    """
    contractions = []
    edges = _normalize_edges(edges, "a", "b")
    while not edges.isEmpty():
        leaders = _select_leaders(edges, seed=len(contractions))
        contractions.append(leaders)
        for endpoint in ("a", "b"):
            edges = lookup(
                edges,
                leaders.toDF(endpoint, f"leader_of_{endpoint}"),
                [endpoint],
                "inner",
            )
        edges = _normalize_edges(edges, "leader_of_a", "leader_of_b")

    roots = edges.toDF("leader", "root")
    for leaders in reversed(contractions):
        resolved = lookup(leaders, roots, ["leader"])
        roots = resolved.select(
            col("node").alias("leader"), coalesce("root", "leader").alias("root")
        )

    cluster_aggs = {"cluster_id": F.min(node), "cluster_size": count("*")}
    clusters = with_group_aggregates(
        roots.toDF(node, "root"), ["root"], cluster_aggs, spread_by=[node]
    ).drop("root")
    singleton_defaults = {
        "cluster_id": coalesce("cluster_id", node),
        "cluster_size": coalesce("cluster_size", lit(1)),
    }
    return lookup(nodes, clusters, [node]).withColumns(singleton_defaults)


def _extend_visits(visits: DataFrame, jumps: DataFrame, jump_length: int) -> DataFrame:
    """Add the nodes ``jump_length`` steps past each visited node. A node reached twice keeps its earliest step."""
    next_visits = visits.join(jumps, "node").select(
        "target", col("step") + jump_length, col("before") + col("skipped")
    )
    by_node = visits.union(next_visits).groupBy("node")
    return by_node.agg(
        F.min("step").alias("step"), min_by("before", "step").alias("before")
    )


def _double_jumps(jumps: DataFrame) -> DataFrame:
    """Double each jump's length (pointer jumping). Nodes near the end of a chain drop out, so the table shrinks."""
    two_hops = lookup(
        jumps, jumps.toDF("target", "far_target", "far_skipped"), ["target"], "inner"
    )
    return two_hops.select(
        "node", "far_target", col("skipped") + col("far_skipped")
    ).toDF(*jumps.columns)


def walk_chains(
    links: DataFrame, node: str, successor: str, is_start: Column, weight: str
) -> DataFrame:
    """Follow ``successor`` from every start node until it is null, unknown or leads back to a visited node.

    ``links`` must have one row per node, and paths from different starts must not overlap. Returns the visited rows
    with their 1-based ``step`` and the cumulative ``weight_so_far``. Each iteration doubles the length of all paths.
    """
    links = checkpoint_table(links)
    visits = (
        links.filter(is_start)
        .select(node, lit(1), lit(0))
        .toDF("node", "step", "before")
    )
    jumps = links.filter(all_not_null(successor)).select(
        node, successor, col(weight).cast("bigint")
    )
    jumps = jumps.toDF("node", "target", "skipped")
    jump_length = 1
    while not visits.filter(col("step") == jump_length).isEmpty():
        dfs = _extend_visits(visits, jumps, jump_length), _double_jumps(jumps)
        visits, jumps = run_concurrently(
            links.sparkSession, *(partial(checkpoint_table, df) for df in dfs)
        )
        jump_length *= 2
    visited_df = links.join(visits.withColumnRenamed("node", node), node)
    return visited_df.withColumn(
        "weight_so_far", col("before").cast("bigint") + col(weight)
    ).drop("before")
