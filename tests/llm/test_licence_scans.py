"""Test the suffix automaton against substring search, and licence detection on intact and edited notices."""

from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from fundtally.llm.licence_scans import LicenceTemplate, find_licences
from fundtally.llm.licence_texts import BASE_PHRASES, LICENCE_NOTICES
from fundtally.llm.queries import document_licences
from fundtally.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    alphanumeric_words,
    to_multiset,
    generate_text,
    table,
    write_corpus,
)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=30))
def test_matching_statistics_agree_with_substring_search(templates, text):
    automaton = SuffixAutomaton([template.encode() for template in templates])
    for end, (length, state) in enumerate(
        automaton.matching_statistics(text.encode()), 1
    ):
        match_lengths = [
            n
            for n in range(1, end + 1)
            if any(text[end - n : end] in template for template in templates)
        ]
        assert length == max(match_lengths, default=0)
        positions = {
            (n, pos)
            for n, template in enumerate(templates)
            for pos in range(len(template) + 1)
        }
        expected_ends = {
            (n, pos)
            for n, pos in positions
            if length and templates[n][:pos].endswith(text[end - length : end])
        }
        assert set(automaton.ends[state]) == expected_ends


def test_base_phrases_match_consecutive_words(spark, tmp_path):
    def build_expected_row(doc_id, text):
        words = alphanumeric_words(text)
        matches = [
            (pos, label)
            for phrase, label in BASE_PHRASES.items()
            for pos in range(len(words))
            if words[pos : pos + len(phrase.split())] == phrase.split()
        ]
        starts = [pos for pos, _ in matches]
        labels = ",".join(sorted({label for _, label in matches}))
        return (
            doc_id,
            len(words),
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            labels,
        )

    fragments = [
        "GNU General",
        "public",
        "License,",
        "license",
        "CC",
        "by-nc",
        "MIT",
        "Apache\n",
    ]
    fragments += ["licenseé", "the", "cc_by"]
    rows = [
        (seed, " ".join(Random(seed).choices(fragments, k=seed % 40)))
        for seed in range(300)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        *enumerate(LICENCE_NOTICES.values(), 400),
        (500, "x " * 600_000 + "mit license"),
    ]
    result = document_licences(spark, write_corpus(tmp_path, documents=rows)).collect()
    assert to_multiset(row[:6] for row in result) == to_multiset(
        build_expected_row(*row) for row in rows
    )
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        and 0 <= row.score <= 1
        for row in result
    )


def test_matches_are_chained_across_edits(spark):
    words = alphanumeric_words(LICENCE_NOTICES["mit"])
    edited = (
        words[:20] + ["of", "some", "made", "up", "firm"] + words[22:50] + words[55:]
    )
    texts = [
        f"{generate_text(Random(1), 7)} {' '.join(edited)} {generate_text(Random(2), 7)}",
        " ".join(words[:30]),
        " ".join(words[:40] + ["x"] * 13 + words[50:]),
        " ".join(words[60:] + words[30:60] + words[:30]),
        LICENCE_NOTICES["lgpl"] + LICENCE_NOTICES["lgpl"],
    ]
    result = dict(
        find_licences(table(spark, enumerate(texts)))
        .select("doc_id", "licences")
        .collect()
    )
    assert result[0] == [
        (7, 7 + len(edited), "mit", "mit notice", (len(words) - 7) / len(words))
    ]
    assert result[1] == result[2] == result[3] == []
    assert [
        (row.label, row.coverage)
        for row in result[4]
        if row.template.endswith("notice")
    ] == [("lgpl", 1)] * 2


def test_custom_templates_and_empty_table(spark):
    templates = [
        LicenceTemplate("short", "own", "Least", verbatim=True),
        LicenceTemplate("brief", "own", "same row"),
    ]
    result = find_licences(table(spark, EDGE_CASE_ROWS), templates).collect()
    starts = sorted(
        (row.doc_id, row.licences[0].start) for row in result if row.licences
    )
    assert starts == [(-(2**63), 0), (9004, 1), (9004, 1)]
    assert find_licences(table(spark, [])).isEmpty()
