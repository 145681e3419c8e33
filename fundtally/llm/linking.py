"""Compute connected components of a relation that only holds within known groups, without enumerating all pairs.

Each group is split into blocks of bounded size, and tasks find the components of each block. The group's most central
member (the hub) is replicated to every block, and a sample of the others to a second block, so a large group of items
similar to each other, or to one original, merges into a single component at linear cost. Only the outliers, members
outside a large group's main component, are then compared with their whole group, block by block. A pair is skipped only
if it is already connected, and a task emits at most one link per input row.
"""

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftleft,
    struct,
    transform,
    when,
    xxhash64,
)

from fundtally.operators.graphs import connected_components
from fundtally.operators.groups import with_group_totals
from fundtally.operators.joins import lookup
from fundtally.scratch import materialize, materialized

# Takes a tile's payloads and returns a matcher that reports which candidate rows are related to a given row.
MatcherFactory = Callable[[list[bytes]], Callable[[int, np.ndarray], np.ndarray]]

BLOCK_ROWS = 1024
_BLOCK_BYTES = 8 << 20
# The first pass only needs to find obvious matches, so it uses smaller blocks spread across more tasks.
_FIRST_BLOCK_BYTES = _BLOCK_BYTES // 8
_CROSS_BLOCK_SAMPLE_MODULUS = 8
_VISITS_PER_ROW = 1024
_LINKS_PER_TASK = 1 << 20
_LINKS_SCHEMA = "node bigint, component bigint"


def _build_link_batch(
    nodes: list[int] | np.ndarray, components: list[int] | np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "node": pa.array(nodes, pa.int64()),
            "component": pa.array(components, pa.int64()),
        }
    )


def _find_tile_components(
    n_rows: int, matcher: Callable[[int, np.ndarray], np.ndarray]
) -> Iterator[list[int]]:
    """Yield a tile's components of two or more rows, using BFS to compare each row only with unvisited rows."""
    unvisited = np.arange(n_rows)
    while len(unvisited) > 1:
        component = [int(unvisited[0])]
        unvisited = unvisited[1:]
        n_compared = 0
        while n_compared < len(component) and len(unvisited):
            is_match = matcher(component[n_compared], unvisited)
            component += unvisited[is_match].tolist()
            unvisited = unvisited[~is_match]
            n_compared = n_compared + 1
        if len(component) > 1:
            yield component


def _find_links_in_tiles(members: DataFrame, relation: MatcherFactory) -> DataFrame:
    """Return spanning links between existing components that are found to be connected within a tile.

    ``members`` has the columns ``group``, ``component`` (current id), ``payload`` and ``visits`` (assigned tile ids).
    """

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        links: set[tuple[int, int]] = set()
        for _, tile in groupby(rows, itemgetter(0, 1)):
            _, _, component_ids, payloads = zip(*tile)
            for connected_rows in _find_tile_components(
                len(component_ids), relation(list(payloads))
            ):
                min_id, *other_ids = sorted(
                    {component_ids[row] for row in connected_rows}
                )
                links.update((other_id, min_id) for other_id in other_ids)
            if len(links) >= _LINKS_PER_TASK // 16:
                yield _build_link_batch(*zip(*links))
                links.clear()
        if links:
            yield _build_link_batch(*zip(*links))

    rows = members.select(
        "group", explode("visits").alias("tile"), "component", "payload"
    )
    return (
        rows.repartition("group", "tile")
        .sortWithinPartitions("group", "tile")
        .mapInArrow(find_links, _LINKS_SCHEMA)
    )


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's links in bounded chunks, linking each node to the smallest node reachable in its chunk."""

    def contract(buffered: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(buffered).columns]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        (src, dst), root = node_indices.reshape(2, -1), np.arange(len(nodes))
        while len(src):
            np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
            while ((grandparent := root[root]) != root).any():
                root = grandparent
            roots_differ = root[src] != root[dst]
            src = root[src[roots_differ]]
            dst = root[dst[roots_differ]]
        return _build_link_batch(nodes, nodes[root])

    buffered, n_buffered = [], 0
    for batch in batches:
        buffered, n_buffered = [*buffered, batch], n_buffered + len(batch)
        if n_buffered >= _LINKS_PER_TASK:
            yield contract(buffered)
            buffered, n_buffered = [], 0
    if n_buffered:
        yield contract(buffered)


def _compute_components(links: DataFrame) -> DataFrame:
    """Contract bounded partitions of the graph locally, so the distributed algorithm only has to merge the results."""
    materialized_links = materialize(links)
    n_partitions = materialized_links.count() // _LINKS_PER_TASK + 1
    stars = materialized_links.coalesce(n_partitions).mapInArrow(
        _contract_to_stars, _LINKS_SCHEMA
    )
    return (
        connected_components(stars, "node", "component") if n_partitions > 1 else stars
    )


def _hash_bucket(n_buckets: Column | str | int, seed: int = 0) -> Column:
    return pmod(xxhash64("group", "node", lit(seed)), n_buckets)


def _build_initial_tiles(members: DataFrame, payloads: DataFrame) -> DataFrame:
    """Build one tile per block, containing its own members and those replicated from other blocks."""
    primary_block = _hash_bucket("n_blocks")
    secondary_block = when(
        _hash_bucket(_CROSS_BLOCK_SAMPLE_MODULUS, seed=1) == 0,
        _hash_bucket("n_blocks", seed=2),
    ).otherwise(primary_block)
    with_payloads = lookup(members, payloads, ["node"], "inner").withColumn(
        "component", col("node")
    )
    # Repartition each hub's tile ranges first, so that no single task has to create all of its replicas.
    first = col("first")
    last = col("n_blocks") - 1
    hubs = (
        with_payloads.filter("is_hub")
        .withColumn("first", explode(sequence(lit(0), last, lit(_VISITS_PER_ROW))))
        .repartition("group", "first")
        .withColumn("visits", sequence(first, least(first + _VISITS_PER_ROW - 1, last)))
    )
    non_hubs = with_payloads.filter(~col("is_hub")).withColumn(
        "visits", array_distinct(array(primary_block, secondary_block))
    )
    return non_hubs.unionByName(hubs.drop("first"))


def _unsettled_blocks(members: DataFrame, components: DataFrame) -> DataFrame:
    """Assign each member of a group with outliers to a ``block``, to be compared with the first ``n_met`` blocks.

    Outlier blocks are numbered first and compared with every block in the group. Main component blocks are compared
    only with outlier blocks.
    """
    component = coalesce("component", "node").alias("component")
    labelled = lookup(members, components, ["node"]).select(
        "group", "node", "weight", component
    )
    component_weights = labelled.groupBy("group", "component").agg(
        F.sum("weight").alias("weight")
    )
    largest = F.max(struct("weight", "component"))
    groups = component_weights.groupBy("group").agg(
        largest["component"].alias("main"),
        ceil(largest["weight"] / _BLOCK_BYTES).alias("n_main"),
        ceil((F.sum("weight") - largest["weight"]) / _BLOCK_BYTES).alias("n_stray"),
    )
    n_outlier_blocks = col("n_stray")
    is_outlier = col("component") != col("main")
    return lookup(
        labelled, groups.filter(n_outlier_blocks > 0), ["group"], "inner"
    ).select(
        "group",
        "node",
        "component",
        when(is_outlier, _hash_bucket(n_outlier_blocks))
        .otherwise(n_outlier_blocks + _hash_bucket("n_main"))
        .alias("block"),
        when(is_outlier, n_outlier_blocks + col("n_main"))
        .otherwise(n_outlier_blocks)
        .alias("n_met"),
    )


def _build_block_pair_tiles(blocks: DataFrame, payloads: DataFrame) -> DataFrame:
    """Build one tile per pair of blocks to compare. Each tile also covers comparisons within its two blocks."""
    block = col("block")
    other_blocks = array_remove(sequence(lit(0), col("n_met") - 1), block)
    tile_ids = transform(
        other_blocks,
        lambda other: shiftleft(least(block, other), 32) + greatest(block, other),
    )
    return lookup(blocks, payloads, ["node"], "inner").withColumn("visits", tile_ids)


@materialized
def connect_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    relation: MatcherFactory,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the ``component`` of each linked ``node``. Nodes are linked if they share a group and are related.

    ``members`` contains distinct (``group``, ``node``) pairs with the payload size ``n_bytes`` and ``centrality``, an
    estimate of the node's degree that only affects performance. ``payloads`` contains one binary ``payload`` per node.
    Both inputs must be materialized, and the relation must be symmetric.
    """
    weight = greatest("n_bytes", lit(_BLOCK_BYTES // block_rows)).alias("weight")
    aggregates = {
        "n_blocks": ceil(F.sum("weight") / _FIRST_BLOCK_BYTES),
        "hub": max_by("node", "centrality"),
    }
    weighted = with_group_totals(
        members.select("group", "node", "centrality", weight), ["group"], **aggregates
    )
    is_multi_block = col("n_blocks") > 1
    is_hub = is_multi_block & (col("node") == col("hub"))
    weighted = materialize(
        weighted.select("group", "node", "weight", "n_blocks", is_hub.alias("is_hub"))
    )
    components = _compute_components(
        _find_links_in_tiles(_build_initial_tiles(weighted, payloads), relation)
    )
    if weighted.filter(is_multi_block).isEmpty():
        return components
    components = materialize(components)
    # Materialize the blocks so their size is known. If they are small, the join avoids shuffling the payloads again.
    blocks = materialize(_unsettled_blocks(weighted.filter(is_multi_block), components))
    if blocks.isEmpty():
        return components
    return _compute_components(
        components.union(
            _find_links_in_tiles(_build_block_pair_tiles(blocks, payloads), relation)
        )
    )
