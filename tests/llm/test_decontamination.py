"""Test phrase search and contamination detection against brute-force text scans."""

from random import Random

import pytest

from fundtally.llm.decontamination import drop_contaminated, find_contamination
from fundtally.llm.positional_index import PositionalIndex
from fundtally.llm.queries import document_contamination
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    alphanumeric_words,
    assert_query_matches_sql,
    to_multiset,
    generate_text,
    table,
    write_corpus,
)

ITEM_SCHEMA = "item_id bigint, text string"


def find_phrase_matches(words: list[str], phrase: list[str], slop: int):
    for start in (pos for pos, word in enumerate(words) if [word] == phrase[:1]):
        for end in range(
            start + len(phrase), min(start + len(phrase) + slop, len(words)) + 1
        ):
            window = iter(words[start:end])
            if all(word in window for word in phrase):
                yield start, end
                break


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_search_match_brute_force(spark, tmp_path, slop):
    rng = Random(slop)
    rows = [
        *EDGE_CASE_ROWS,
        *((doc_id, generate_text(rng, rng.randrange(60), 1)) for doc_id in range(80)),
        (99, "ba " * 300),
    ]
    phrases = [generate_text(rng, rng.randint(1, 4), 1).split() for _ in range(60)]
    phrases += [
        [],
        ["ba"] * 5,
        ["ba", "absent"],
        ["row", "twice"],
        ["a", "row", "id"],
        ["over", "the"],
    ]
    index = PositionalIndex.build(
        table(spark, rows), str(tmp_path / "index"), shard_bytes=700
    )
    result = index.find(
        table(spark, enumerate(phrases), "phrase_id bigint, words array<string>"), slop
    )
    assert index.postings.select("shard").distinct().count() > 10
    assert to_multiset(
        result.select("doc_id", "phrase_id", "start", "end")
    ) == to_multiset(
        (doc_id, phrase_id, *span)
        for doc_id, text in rows
        for phrase_id, phrase in enumerate(phrases)
        for span in find_phrase_matches(alphanumeric_words(text), phrase, slop)
    )


def test_contamination_matches_hand_computed_results(spark):
    item_words = [f"w{i}" for i in range(15)]
    items = [
        (7, " ".join(item_words)),
        (7, " ".join(item_words)),
        (10, "Row, TWICE!"),
        (None, "one id"),
        (3, None),
        (4, "?!"),
    ]
    rows = [
        (1, " ".join(item_words[:13] + ["x"] * 247)),
        (2, " ".join(item_words[:13] + ["x"] * 248)),
        (3, " ".join(item_words[:12])),
        (4, "-".join(item_words).upper() + " row twice"),
        (5, "x " * 600_000 + " ".join(item_words)),
    ]
    docs = table(spark, rows + EDGE_CASE_ROWS)
    benchmark = table(spark, items, ITEM_SCHEMA)
    result = find_contamination(docs, benchmark).drop("text_key").collect()
    assert len(result) == len(rows + EDGE_CASE_ROWS)
    assert sorted(tuple(row) for row in result if row.n_hit) == [
        (1, 260, 13, [7], True),
        (2, 261, 13, [7], False),
        (4, 17, 17, [7, 10], True),
        (5, 600_015, 15, [7], False),
        (9004, 5, 2, [10], True),
        (9004, 5, 2, [10], True),
        (9005, 2, 2, [], True),
    ]
    clean_docs = drop_contaminated(docs, benchmark)
    assert clean_docs.columns == docs.columns
    assert to_multiset(rows + EDGE_CASE_ROWS) - to_multiset(
        clean_docs.select("doc_id", "text")
    ) == to_multiset([rows[0], rows[3], *EDGE_CASE_ROWS[5:8]])


def test_empty_tables(spark):
    assert find_contamination(
        table(spark, []), table(spark, [(1, "a")], ITEM_SCHEMA)
    ).isEmpty()
    assert find_contamination(
        table(spark, [(1, "a")]), table(spark, [], ITEM_SCHEMA)
    ).first()[2:] == (1, 0, [], False)


def test_query_matches_reference_sql(spark, tmp_path):
    rng = Random(3)
    items = [
        (item_id, generate_text(rng, rng.choice([2, 13, 30])))
        for item_id in range(5, 15)
    ]
    excerpts = [text[rng.randrange(20) :] for _, text in items] + [""] * 10
    rows = [
        (n, f" {generate_text(rng, rng.randrange(300))} ".join(rng.sample(excerpts, 3)))
        for n in range(60)
    ]
    data_dir = write_corpus(
        tmp_path, documents=rows + EDGE_CASE_ROWS[:3], benchmark=items + [(1, None)]
    )
    assert_query_matches_sql(spark, document_contamination, data_dir)
