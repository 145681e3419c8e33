"""Iterative graph algorithms for paths of arbitrary length.

Each algorithm doubles the distance covered per iteration, so long chains need few iterations. Every iteration is
materialized to scratch storage, which truncates lineage and limits recomputation after executor loss to one iteration.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    posexplode,
    when,
)

from fundtally.operators.filters import filter_not_null
from fundtally.operators.joins import lookup
from fundtally.operators.sets import union_by_name
from fundtally.scratch import materialize

RESOLVED = "resolved"
DEAD_END = "dead_end"
LOOP = "loop"


def build_ancestor_pairs(tree: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Build the transitive closure as distinct ``node``, ``ancestor`` pairs, including self-pairs. Handles cycles."""
    distance = col("distance")
    initial_pairs = tree.select(
        col(node_col).alias("node"),
        posexplode(array(node_col, parent_col)).alias("distance", "ancestor"),
    )
    pairs = filter_not_null(initial_pairs, "ancestor")
    max_distance = 1
    while max_distance == 1 or not pairs.filter(distance == max_distance).isEmpty():
        frontier = pairs.filter(distance == max_distance).select(
            "node", col("ancestor").alias("via")
        )
        frontier_ancestors = lookup(
            frontier, pairs.withColumnRenamed("node", "via"), ["via"], "inner"
        )
        extended_pairs = frontier_ancestors.withColumn(
            "distance", distance + max_distance
        )
        shortest_paths = (
            union_by_name([pairs, extended_pairs])
            .groupBy("node", "ancestor")
            .agg(F.min(distance).alias("distance"))
        )
        pairs = materialize(shortest_paths)
        max_distance = 2 * max_distance
    return pairs.drop("distance")


def resolve_chains(
    nodes: DataFrame,
    group_keys: Sequence[str],
    node_col: str,
    next_col: str,
    is_goal: Column,
) -> DataFrame:
    """Follow ``next_col`` from every non-goal node, within its group, until a goal node is reached.

    The ``outcome`` is ``resolved``, ``dead_end`` or ``loop``; ``goal`` and ``hops`` are null unless resolved.
    """
    join_keys = [*group_keys, "at"]
    is_pending = isnull("outcome")
    sources = nodes.filter(~is_goal.eqNullSafe(True)).select(
        *group_keys, node_col, col(next_col).alias("at")
    )
    targets = nodes.select(
        *group_keys,
        col(node_col).alias("at"),
        is_goal.eqNullSafe(True).alias("is_goal"),
    )
    outcome = when(isnull("is_goal"), DEAD_END).when(col("is_goal"), RESOLVED)
    first_hop = lookup(sources, targets, join_keys).withColumns(
        {"hops": lit(1).cast("bigint"), "outcome": outcome}
    )
    paths = materialize(first_hop.drop("is_goal"))

    # Each iteration completes at least one path while acyclic paths remain. If none completes, the rest lead to cycles.
    completed, prev_n_pending = [], None
    while (n_pending := paths.filter(is_pending).count()) not in (0, prev_n_pending):
        next_hops = union_by_name([*completed, paths]).select(
            *group_keys,
            col(node_col).alias("at"),
            col("at").alias("next_at"),
            col("hops").alias("more"),
            "outcome",
        )
        extended_paths = lookup(
            paths.filter(is_pending).drop("outcome"), next_hops, join_keys
        ).select(
            *group_keys,
            node_col,
            col("next_at").alias("at"),
            (col("hops") + col("more")).alias("hops"),
            "outcome",
        )
        completed.append(paths.filter(~is_pending))
        paths = materialize(extended_paths)
        prev_n_pending = n_pending

    is_resolved = col("outcome") == RESOLVED
    return union_by_name([*completed, paths]).select(
        *group_keys,
        node_col,
        coalesce("outcome", lit(LOOP)).alias("outcome"),
        when(is_resolved, col("at")).alias("goal"),
        when(is_resolved, col("hops")).cast("int").alias("hops"),
    )


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by the component's smallest node.

    Large-star and small-star steps alternate until every component is a star around that node (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014). Neither step adds edges or collects adjacency lists.
    """
    high = col("high")
    low = col("low")
    min_neighbour = col("least")

    def get_min_neighbours(edges_df: DataFrame) -> DataFrame:
        return edges_df.groupBy("high").agg(F.min("low").alias("least"))

    def large_star(edges_df: DataFrame) -> DataFrame:
        min_neighbours_df = get_min_neighbours(edges_df).withColumnRenamed(
            "high", "low"
        )
        return lookup(edges_df, min_neighbours_df, ["low"]).select(
            "high", coalesce(min_neighbour, low).alias("low")
        )

    def small_star(edges_df: DataFrame) -> DataFrame:
        edges_with_min = lookup(edges_df, get_min_neighbours(edges_df), ["high"])
        rewired_edges = edges_with_min.select(
            when(low == min_neighbour, high).otherwise(low).alias("high"),
            min_neighbour.alias("low"),
        )
        return rewired_edges.distinct()

    def has_converged(edges_df: DataFrame) -> bool:
        endpoints = edges_df.select(
            posexplode(array("low", "high")).alias("is_high", "node")
        )
        degrees = endpoints.groupBy("node").agg(
            F.sum("is_high").alias("as_high"), count("*").alias("degree")
        )
        return degrees.filter((col("as_high") > 0) & (col("degree") > 1)).isEmpty()

    canonical_edges = edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    star_edges = materialize(canonical_edges.filter(high != low).distinct())
    while not has_converged(star_edges):
        star_edges = materialize(small_star(large_star(star_edges)))
    return star_edges.select(
        explode(array("high", "low")).alias("node"), low.alias("component")
    ).distinct()
