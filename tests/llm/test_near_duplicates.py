"""Test near-duplicate grouping and the Hamming join against brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import collect_list

from fundtally.llm import linking
from fundtally.llm.hamming import MultiIndex, hamming_join
from fundtally.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from fundtally.llm.queries import document_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    assert_query_matches_sql,
    to_multiset,
    generate_text,
    table,
)


def find_connected_components(n_nodes: int, has_edge) -> list[int]:
    labels = list(range(n_nodes))
    for left, right in combinations(range(n_nodes), 2):
        if labels[left] != labels[right] and has_edge(left, right):
            low, high = sorted([labels[left], labels[right]])
            labels = [low if label == high else label for label in labels]
    return labels


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {
        tuple(words[pos : pos + 5])
        for pos in range(max(len(words) - 4, min(len(words), 1)))
    }


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = generate_text(rng, 1, 6)
    return " ".join(words)


@pytest.mark.parametrize(
    "index", [MultiIndex(), MultiIndex(6, 3, 0, 8), MultiIndex(4, 6, 2, 32)]
)
def test_signatures_within_radius_share_key_for_any_error_distribution(index):
    rng = np.random.default_rng(1)
    for _ in range(50):
        signature = rng.integers(0, 200, (1, index.n_symbols)).astype(
            f"u{index.bits // 8}"
        )
        worst_case_mask = np.tile(
            np.arange(index.chunk_symbols) <= index.chunk_errors, (index.n_chunks, 1)
        )
        errors = rng.permuted(worst_case_mask, axis=1).ravel()
        assert not (index.keys(signature) == index.keys(signature + errors)).any()
        errors[rng.choice(np.flatnonzero(errors))] = False
        assert (
            errors.sum() == index.radius
            and (index.keys(signature) == index.keys(signature + errors)).any()
        )


def test_hamming_join_covers_pairs_within_radius_and_finds_exact_components(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "_LINKS_PER_TASK", 256)
    index = MultiIndex(n_chunks=2, chunk_symbols=5, chunk_errors=1, bits=8)
    random_symbols = np.random.default_rng(2).integers(0, 4, (300, index.n_symbols))
    chain = (
        10
        + (3 * np.arange(100)[:, None] + np.arange(index.n_symbols)) // index.n_symbols
    )
    symbols = np.concatenate([random_symbols, chain]).astype(np.uint8)
    signatures = table(
        spark,
        enumerate(row.tobytes() for row in symbols),
        "node bigint, signature binary",
    )
    within_radius = (symbols[:, None] != symbols).sum(axis=2) <= index.radius
    expected = find_connected_components(len(symbols), within_radius.item)
    result = hamming_join(signatures, index, block_rows=2)
    labels = dict(result.select("node", "component").collect())
    assert 20 < len(set(expected)) < 250
    assert [labels.get(node, node) for node in range(len(symbols))] == expected

    same_group = np.eye(len(symbols), dtype=bool)
    for _, nodes in result.groupBy("group").agg(collect_list("node")).collect():
        same_group[np.ix_(nodes, nodes)] = True
    assert same_group[within_radius].all()
    assert same_group.sum() < np.equal.outer(expected, expected).sum() / 2


def test_pairs_at_similarity_threshold_are_within_radius():
    config = SimilarityConfig()
    rng = np.random.default_rng(3)
    hash_sets = [
        rng.integers(0, 2**64, size, np.uint64)
        for size in (4, 8, 40, 400)
        for _ in range(500)
    ]
    full_signatures, subset_signatures = (
        config.signatures(sets)
        for sets in (hash_sets, [hashes[len(hashes) // 4 :] for hashes in hash_sets])
    )
    distances = (full_signatures != subset_signatures).sum(axis=1)
    assert distances.max() <= config.index.radius
    assert distances.mean() == pytest.approx(
        40, abs=0.5
    ) and distances.std() == pytest.approx(5.5, abs=0.4)


def test_groups_match_brute_force_when_large_cluster_is_split_into_blocks(spark):
    rng = Random(4)
    base_text = generate_text(rng, 100)
    long_text = generate_text(rng, 250_000)
    chain = [generate_text(rng, 80)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    texts = [apply_random_edits(rng, base_text, rng.randint(1, 5)) for _ in range(120)]
    texts += [*chain, long_text, apply_random_edits(rng, long_text, 999)]
    texts += [
        "a b c d e f g h",
        "a b c d e f g",
        "k l m n o p q",
        "k l m n o p",
        "A\tb  c",
        "a b c",
        "a b",
        "É",
        "é",
    ]
    rows = [
        *zip(rng.sample(range(1000), len(texts)), texts),
        *EDGE_CASE_ROWS,
        (2000, "A row without an ID"),
    ]
    shingle_sets = [shingles(text) for _, text in rows]

    def is_similar(left, right):
        n_common = len(shingle_sets[left] & shingle_sets[right])
        return n_common and 100 * n_common >= 75 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - n_common
        )

    labels = find_connected_components(len(rows), is_similar)
    ids_by_label = {
        label: [
            i
            for (i, _), row_label in zip(rows, labels)
            if row_label == label and i is not None
        ]
        for label in labels
    }
    result = find_near_duplicates(table(spark, rows), block_rows=8)
    assert to_multiset(
        result.select("doc_id", "n_shingles", "component_id")
    ) == to_multiset(
        (doc_id, len(shingle_set), min(ids_by_label[label], default=None))
        for (doc_id, _), shingle_set, label in zip(rows, shingle_sets, labels)
    )
    assert result.filter("is_first").count() == len(ids_by_label)


def test_skips_pairwise_comparison_of_copies_similar_only_to_original(
    spark, monkeypatch
):
    def spy_unsettled_blocks(*tables):
        blocks = original_fn(*tables)
        block_counts.append(blocks.count())
        return blocks

    block_counts = []
    original_fn = linking._unsettled_blocks
    words = generate_text(Random(5), 100).split()
    monkeypatch.setattr(linking, "_unsettled_blocks", spy_unsettled_blocks)
    monkeypatch.setattr(linking, "_VISITS_PER_ROW", 4)
    copies = [
        " ".join(words + [f"copy{copy_id}-{pos}" for pos in range(22)])
        for copy_id in range(3000)
    ]
    result = find_near_duplicates(table(spark, enumerate([*copies, " ".join(words)])))
    assert result.groupBy("component_id").count().collect() == [(0, 3001)]
    assert block_counts == [0, 0]


def test_keeps_one_row_per_duplicate_group(spark):
    docs = table(
        spark, [*EDGE_CASE_ROWS, (7, "Same words here"), (3, "same  words here")]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated.select("doc_id", "text")) == to_multiset(
        {*EDGE_CASE_ROWS, (3, "same  words here")}
    )


def test_query_matches_reference_sql(spark, sample_dir):
    assert_query_matches_sql(spark, document_duplicate_groups, sample_dir)
