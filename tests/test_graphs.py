"""Tests for graph operators against iterative Python reference implementations."""

from random import Random

from pyspark.sql.functions import col

from fundtally.operators.graphs import (
    build_ancestor_pairs,
    connected_components,
    resolve_chains,
)


def test_build_ancestor_pairs_handles_deep_and_cyclic_hierarchies(spark):
    parents = {node: node - 1 for node in range(1, 20)} | {
        0: None,
        30: 31,
        31: 32,
        32: 30,
        33: 30,
        40: 40,
    }
    expected = set()
    for node in parents:
        ancestor = node
        while ancestor is not None and (node, ancestor) not in expected:
            expected.add((node, ancestor))
            ancestor = parents[ancestor]
    hierarchy_df = spark.createDataFrame(parents.items(), "code int, parent int")
    assert sorted(
        build_ancestor_pairs(hierarchy_df, "code", "parent").collect()
    ) == sorted(expected)


def test_resolve_chains_detects_targets_dead_ends_and_cycles(spark):
    rng = Random(11)
    links = {node: node + 1 for node in range(70)} | {70: 0}
    links |= {
        node: rng.choice([None, 999, 50, *range(100, 160)]) for node in range(100, 160)
    }
    links |= {node: 200 + (node + 1) % 5 for node in range(200, 210)}
    targets = {70, 110, 120}

    def traverse_chain(node):
        visited = []
        while node in links and node not in targets and node not in visited:
            visited.append(node)
            node = links[node]
        return (
            ("resolved", node, len(visited))
            if node in targets
            else ("loop" if node in visited else "dead_end", None, None)
        )

    rows = [(1, node, link) for node, link in links.items()] + [(2, 69, 70)]
    nodes_df = spark.createDataFrame(rows, "company int, node int, link int")
    actual = resolve_chains(
        nodes_df, ["company"], "node", "link", col("node").isin(targets)
    ).collect()
    expected = [
        (1, node, *traverse_chain(node)) for node in links if node not in targets
    ] + [(2, 69, "dead_end", None, None)]
    assert sorted(actual) == expected
    assert {row.outcome for row in actual} == {"resolved", "dead_end", "loop"}


def test_connected_components_handles_long_path_star_and_small_components(spark):
    rng = Random(13)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((199, node) for node in range(100, 150)),
        (300, 300),
    ]
    edges += [(rng.randrange(200, 260), rng.randrange(200, 260)) for _ in range(30)]
    component_ids = {
        node: node for edge in edges if edge[0] != edge[1] for node in edge
    }
    for _ in component_ids:
        for a, b in edges:
            if a != b:
                component_ids[a] = component_ids[b] = min(
                    component_ids[a], component_ids[b]
                )
    actual_df = connected_components(
        spark.createDataFrame(edges * 2, "a int, b int"), "a", "b"
    )
    assert sorted(actual_df.collect()) == sorted(component_ids.items())
