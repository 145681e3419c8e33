"""Compare top-k inner product search with a brute-force reference."""

import math

import numpy as np
import pyarrow as pa
import pytest

from fundtally.llm import top_k
from fundtally.llm.queries import nearest_embeddings
from fundtally.llm.top_k import top_inner_products
from tests.llm.corpus import assert_query_matches_sql, table, write_corpus

VECTOR_SCHEMA = "vec_id bigint, vector array<bigint>"


def generate_vectors(kind: str, n_rows: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    noise = rng.normal(size=(n_rows, 6))
    return {
        "lengths": noise * np.exp(rng.normal(3, 1.5, (n_rows, 1))),
        "directions": 1000
        * noise[:, :2]
        / np.linalg.norm(noise[:, :2], axis=1)[:, None],
        "ties": noise.clip(-1, 1),
        "opposed": np.abs(noise) * np.where(np.arange(n_rows) == 0, -50, 50)[:, None],
        "beyond doubles": noise * 2.0**28,
    }[kind].astype(np.int64)


def best(matrix: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = matrix @ matrix[query_id]
        neighbor_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1].tolist()
            if vec_id != query_id
        ][:k]
        results += [
            (query_id, rank, vec_id, int(scores[vec_id]))
            for rank, vec_id in enumerate(neighbor_ids, 1)
        ]
    return results


@pytest.mark.parametrize(
    "kind", ["lengths", "directions", "ties", "opposed", "beyond doubles"]
)
def test_results_match_brute_force(spark, kind):
    matrix = generate_vectors(kind, 5000)
    vectors_df = table(spark, enumerate(matrix.tolist()), VECTOR_SCHEMA)
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 50 = 0"),
        vectors_df,
        5,
        exclude_self=True,
        block_rows=40,
    )
    assert sorted(result_df.collect()) == best(matrix, range(0, 5000, 50), 5)


@pytest.mark.parametrize("kind", ["lengths", "directions"])
def test_pruning_skips_most_inner_products(monkeypatch, kind):
    matrix = generate_vectors(kind, 20_000)
    product_counts = []
    original_products = top_k._products
    shard = pa.table(
        {
            "vec_id": range(20_000),
            "vector": matrix.tolist(),
            "length": np.linalg.norm(matrix, axis=1),
        }
    )
    monkeypatch.setattr(
        top_k,
        "_products",
        lambda q, b: product_counts.append(len(q.ids) * len(b.ids))
        or original_products(q, b),
    )
    actual = top_k._search_shard(
        shard[:50].append_column("floor", pa.nulls(50, pa.int64())), shard, 3, True
    )
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in best(matrix, range(50), 3)
    ]
    assert list(zip(*actual.to_pydict().values())) == expected
    assert sum(product_counts) < 0.1 * 50 * 20_000


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, [1, 2]),
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, [1, None]),
        (5, None),
        (None, [9, 9]),
        (6, [-1, 0, 7]),
    ]
    vectors_df = table(spark, rows, VECTOR_SCHEMA)
    empty_df = table(spark, [], VECTOR_SCHEMA)
    result_df = top_inner_products(vectors_df.filter("vec_id IN (1, 4, 5)"), vectors_df)
    assert sorted(result_df.collect()) == [
        (1, 1, 1, 5),
        (1, 2, 2, 3),
        (1, 3, 3, 0),
        (1, 4, 6, -1),
    ]
    assert (
        top_inner_products(vectors_df, empty_df).isEmpty()
        and top_inner_products(empty_df, vectors_df).isEmpty()
    )
    with pytest.raises(OverflowError):
        top_inner_products(vectors_df, table(spark, [(1, [2**62])], VECTOR_SCHEMA))


def test_query_matches_reference_sql(spark, sample_dir, tmp_path):
    rows = [
        (0, [0.5, -0.0001]),
        (1, [0.25, 1]),
        (2, [0.25, 1]),
        (3, [0, 0]),
        (200, [0, 0]),
        (4, None),
    ]
    rows += [
        (100, [math.nan, 1]),
        (5, [math.inf, 1]),
        (6, [1, None]),
        (7, [-math.inf, 0]),
    ]
    for data_dir in (sample_dir, write_corpus(tmp_path, embeddings=rows)):
        assert_query_matches_sql(spark, nearest_embeddings, data_dir)
