"""Tests for name normalization and fuzzy matching against a brute-force pairwise reference."""

import unicodedata
from collections import Counter
from random import Random

import pytest

from fundtally.operators.names import find_fuzzy_matches
from fundtally.plans.audits.rules import classify_with_name_repair, normalize_names
from tests.books import generate_edge_case_tables, write_source_tables


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        diagonal, row[0] = row[0], i
        for j, char_b in enumerate(b, start=1):
            diagonal, row[j] = row[j], min(
                row[j] + 1, row[j - 1] + 1, diagonal + (char_a != char_b)
            )
    return row[-1]


def cleaned(name: str | None) -> str:
    decomposed = unicodedata.normalize("NFKD", (name or "").lower().strip())
    return "".join(
        char
        for char in decomposed
        if char not in ",." and unicodedata.combining(char) == 0
    )


def add_typos(rng: Random, text: str) -> str:
    for _ in range(rng.randrange(4)):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", "a", "b", "\U0001f600"])
            + text[position + rng.randrange(2) :]
        )
    return text


@pytest.mark.parametrize(("max_edits", "crowd"), [(2, 64), (2, 2), (1, 1)])
def test_fuzzy_matching_finds_all_pairs_regardless_of_bucket_splits(
    spark, max_edits, crowd
):
    rng = Random(17)
    base_names = [
        "",
        "ab",
        "aaaaaaaa",
        *(f"trilha de pescado {rng.randrange(1000)}" for _ in range(12)),
    ]
    names, candidates = (
        {add_typos(rng, rng.choice(base_names)) for _ in range(90)} for _ in range(2)
    )
    input_dfs = [
        spark.createDataFrame(zip(texts), "text string")
        for texts in (names, candidates)
    ]
    pairs = {
        (name, candidate, edit_distance(name, candidate))
        for name in names
        for candidate in candidates
    }
    assert set(find_fuzzy_matches(*input_dfs, max_edits, crowd).collect()) == {
        pair for pair in pairs if pair[2] <= max_edits
    }


def test_name_repair_ranks_by_exact_match_then_edit_distance_then_sort_order(
    spark, tmp_path
):
    projects = [
        "Polo Norte",
        "Polo Norta",
        "Núcleo Sul",
        "Rede Azul",
        "Trilha",
        "Sem Rótulo",
        None,
    ]
    rules = [
        ("Polo Norte", "CCTF"),
        ("Polo Norte", "100% EB"),
        ("NUCLEO SUL.", "CCTF"),
        ("Núcleo Sol", "100% CSN"),
        ("Rede Azuk", "CCTF"),
        ("Rede Azuz", "100% CSN"),
        ("Trilhando", "CCTF"),
        ("Sem Rótulo", None),
        (None, "CCTF"),
    ]
    data_dir = write_source_tables(
        tmp_path,
        budget_facts=[(1, 202401, None, name) for name in projects * 2],
        project_rules=rules,
    )
    assert sorted(classify_with_name_repair(spark, data_dir).collect()) == [
        ("Núcleo Sul", "cleaned", "NUCLEO SUL.", "CCTF", 0),
        ("Polo Norta", "none", None, "Outra Regra", None),
        ("Polo Norte", "exact", "Polo Norte", "100% EB", 0),
        ("Rede Azul", "near", "Rede Azuk", "CCTF", 1),
        ("Sem Rótulo", "none", None, "Outra Regra", None),
        ("Trilha", "none", None, "Outra Regra", None),
    ]


def test_all_names_are_normalized_and_counted(spark, awkward_dir):
    source_tables = generate_edge_case_tables()
    name_index_by_table = {
        "budget_facts": 3,
        "project_rules": 0,
        "cost_center_master": 2,
    }
    counts = Counter(
        row[index]
        for table, index in name_index_by_table.items()
        for row in source_tables[table]
    )
    expected = [(name, cleaned(name), n) for name, n in counts.items()]
    assert Counter(
        map(tuple, normalize_names(spark, awkward_dir).collect())
    ) == Counter(expected)
