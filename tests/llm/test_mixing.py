"""Test source quotas, token flows (against exhaustive search), and the resulting data mixes."""

from collections import Counter
from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from fundtally.llm.mixing import apply_mix, plan_mix
from fundtally.llm.queries import document_mix, plan_standard_mix
from fundtally.llm.quota_flow import compute_capped_shares, route_tokens
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, table, write_corpus

TAGGED_DOC_SCHEMA = "doc_id bigint, text string, tags array<string>, tokens bigint"


def test_redistributes_excess_from_capped_sources():
    assert compute_capped_shares(
        dict(a=5, b=2, c=1), dict(a=6, b=60, c=900, d=9), 100
    ) == dict(a=6, b=60, c=34, d=0)


@pytest.mark.parametrize("seed", range(40))
def test_route_tokens_finds_min_cost_max_flow(seed):
    rng = Random(seed)
    patterns = rng.sample(
        [members for n in (1, 2, 3) for members in combinations("abc", n)], 4
    )
    supplies = {p: rng.randint(0, 2) for p in patterns}
    quotas = {source: rng.randint(0, 5) for source in "abc"}

    def is_feasible(usage):
        # Hall's condition: no subset of patterns supplies more than the combined quota of its sources.
        subsets = (subset for n in range(1, 5) for subset in combinations(patterns, n))
        return all(
            sum(map(usage.get, subset)) <= sum(map(quotas.get, set().union(*subset)))
            for subset in subsets
        )

    def compute_objective(usage):
        return sum(usage.values()), -sum(
            (token // supplies[p] + 1) ** 2 for p in usage for token in range(usage[p])
        )

    candidates = (
        dict(zip(patterns, usage))
        for usage in product(*(range(3 * supplies[p] + 1) for p in patterns))
    )
    flow = route_tokens(supplies, quotas, max_repeats=3)
    assert compute_objective({p: sum(flow[p].values()) for p in patterns}) == max(
        map(compute_objective, filter(is_feasible, candidates))
    )
    assert all(set(flow[p]) <= set(p) for p in patterns)
    assert sum(map(Counter, flow.values()), Counter()) <= Counter(quotas)


def test_fills_quotas_with_many_overlapping_patterns():
    rng = Random(1)
    supplies = {
        tuple(sorted(rng.sample(range(40), 4))): rng.randint(1, 10**9)
        for _ in range(30_000)
    }
    quotas = {
        source: sum(supplies.values()) // (5 if source < 3 else 60)
        for source in range(40)
    }
    tokens_by_source = Counter()
    for allocation in route_tokens(supplies, quotas, max_repeats=3).values():
        tokens_by_source.update(allocation)
    assert tokens_by_source == quotas


def test_assigns_shared_documents_to_minimize_repetition(spark):
    tags = (
        [["books"]] * 100
        + [["web", "books", "web"]] * 200
        + [["web"]] * 600
        + [[], None, ["unweighted"]]
    )
    rows = [(doc_id, "text", doc_tags, 10) for doc_id, doc_tags in enumerate(tags)]

    def get_assignments(docs, seed):
        mix = plan_mix(
            docs,
            col("tags"),
            col("tokens"),
            {"books": 1, "web": 3},
            total=9000,
            seed=seed,
        )
        return dict(mix.documents.select("doc_id", "uses").collect())

    result = get_assignments(table(spark, rows, TAGGED_DOC_SCHEMA), seed=0)
    assert Counter(source for sources in result.values() for source in sources) == {
        "books": 225,
        "web": 675,
    }
    assert [len(result[doc_id]) for doc_id in range(len(tags))] == [1] * 900 + [0] * 3
    assert all(
        set(result[doc_id]) <= set(doc_tags or [])
        for doc_id, doc_tags in enumerate(tags)
    )
    assert result == get_assignments(
        table(spark, rows[::-1], TAGGED_DOC_SCHEMA).coalesce(1), seed=0
    )
    assert result != get_assignments(table(spark, rows, TAGGED_DOC_SCHEMA), seed=1)


def test_targets_match_hand_computed_results(spark, tmp_path):
    sizes = {"Z": [1, 1], "a": [2] * 20, "é": [3] * 30, None: [4] * 12}
    source_size_pairs = [(source, size) for source in sizes for size in sizes[source]]
    rows = [
        (doc_id, "w w\t" * size, "en", source)
        for doc_id, (source, size) in enumerate(source_size_pairs)
    ]
    result = document_mix(
        spark, write_corpus(tmp_path, documents=[*rows, (99, None, "en", "a")])
    )
    by_source = result.groupBy("source_size", "target").agg(
        F.sum("taken"), F.max(try_divide("taken", "size"))
    )
    assert sorted(by_source.collect()) == [
        (2, 6, 6, 3),
        (40, 43.5, 44, 2),
        (48, 108.75, 108, 3),
        (90, 21.75, 21, 1),
    ]


def test_sample_source_totals_are_within_tolerance_of_targets(spark, sample_dir):
    result = document_mix(spark, sample_dir)
    assert result.filter("taken > 3 * size").isEmpty()
    for _, target, sampled_tokens in (
        result.groupBy("source_size", "target").sum("taken").collect()
    ):
        assert sampled_tokens == pytest.approx(target, rel=0.05)


def test_apply_mix_emits_one_row_per_use_including_edge_cases(spark):
    rows = [(*row, source) for row in EDGE_CASE_ROWS for source in ("a", None)] + [
        (1, "many words " * 30, "b")
    ] * 3
    docs = table(spark, rows, "doc_id bigint, text string, source string")
    mix = plan_standard_mix(docs)
    planned = mix.documents.collect()
    mixed = apply_mix(docs, mix)
    assert len(planned) == len(rows) and mixed.columns == docs.columns
    assert to_multiset(mixed.select("doc_id")) == to_multiset(
        (row.doc_id,) for row in planned for _ in row.uses
    )


def test_accepts_empty_table_and_rejects_too_many_patterns(spark):
    assert plan_mix(
        table(spark, [], TAGGED_DOC_SCHEMA), col("tags"), col("tokens"), {}
    ).documents.isEmpty()
    docs = table(spark, [(n, "", [str(n)], 1) for n in range(3)], TAGGED_DOC_SCHEMA)
    with pytest.raises(ValueError, match="more than 2 combinations"):
        plan_mix(docs, col("tags"), col("tokens"), {}, max_patterns=2)
