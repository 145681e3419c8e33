"""Evaluate the toxicity classifier on held-out documents. The toxic terms are synthetic."""

from random import Random
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from fundtally.llm import toxicity
from fundtally.llm.queries import document_toxicity
from fundtally.llm.toxicity import (
    CharacterNgrams,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    generate_text,
    table,
    write_corpus,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


def generate_labelled_rows(n_rows: int = 200) -> list[tuple[int, str, int]]:
    rng = Random(1)
    toxic_terms = {
        doc_id: rng.choice([" Dunderwig! ", " fopwhack "])
        for doc_id in range(0, n_rows, 4)
    }
    texts = {
        doc_id: toxic_terms.get(doc_id, " ").join(
            [generate_text(rng, 30), generate_text(rng, 9)]
        )
        for doc_id in range(n_rows)
    }
    return [
        (doc_id, text, int(doc_id in toxic_terms)) for doc_id, text in texts.items()
    ]


def test_ngrams_are_character_level_and_do_not_span_texts():
    ngrams = CharacterNgrams()
    texts = ["Ab, cÉ😀 ab", "", "x", "ab cé😀   AB!"]
    rows, features = ngrams.present([text.encode() for text in texts])
    features_per_text = [ngrams.present([text.encode()])[1].tolist() for text in texts]
    assert [
        features[rows == row].tolist() for row in range(len(texts))
    ] == features_per_text
    normalized = " ab cé😀 ab "
    sizes = range(ngrams.shortest, ngrams.longest + 1)
    assert len(features_per_text[0]) == len(
        {
            normalized[start : start + n]
            for n in sizes
            for start in range(len(normalized) - n + 1)
        }
    )
    assert features_per_text[0] == features_per_text[3] and not features_per_text[1]


@pytest.mark.parametrize("stretch", [1, 5, 64])
def test_ngrams_are_preserved_across_chunk_boundaries(monkeypatch, stretch):
    texts = [
        (text or "").encode()
        for _, text, *_ in [*EDGE_CASE_ROWS, *generate_labelled_rows(8)]
    ]
    expected = CharacterNgrams().present(texts)
    monkeypatch.setattr(toxicity, "_CHARACTERS_AT_ONCE", stretch)
    assert np.array_equal(CharacterNgrams().present(texts), expected)


def test_scores_edge_case_rows_and_detects_toxic_term_at_end_of_long_text(spark):
    rows = generate_labelled_rows()
    labels = [(doc_id, toxic) for doc_id, _, toxic in rows] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9001, 0),
        (9004, 0),
    ]
    model = train_toxicity(
        table(spark, [*rows, *EDGE_CASE_ROWS]), table(spark, labels, LABEL_SCHEMA)
    )
    long_text = generate_text(Random(2), 250_000)
    docs_df = table(
        spark, [*EDGE_CASE_ROWS, (1, long_text), (2, f"{long_text} FOPWHACK")]
    )
    scores = score_toxicity(docs_df, model).collect()
    assert len(scores) == len(EDGE_CASE_ROWS) + 2 and all(
        0 <= row.score <= 1 for row in scores
    )
    assert [row.doc_id for row in scores if row.score >= 0.5] == [2]
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(
        [*EDGE_CASE_ROWS, (1, long_text)]
    )
    assert score_toxicity(table(spark, []), model).isEmpty()


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_keeps_all_documents_when_trained_without_toxic_examples(spark, labels):
    docs_df = table(spark, [(1, "some text"), (2, None)])
    assert (
        drop_toxic(
            docs_df, train_toxicity(docs_df, table(spark, labels, LABEL_SCHEMA))
        ).count()
        == 2
    )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    def compute_scores(dir_name, flip_held_out):
        rows = generate_labelled_rows()
        labels = [
            (i, 1, toxic ^ (flip_held_out and crc32(str(i).encode()) % 5 == 0))
            for i, _, toxic in rows
        ]
        data_dir = write_corpus(
            tmp_path / dir_name, documents=[row[:2] for row in rows], labels=labels
        )
        return document_toxicity(spark, data_dir)

    assert_same_rows(compute_scores("true", False), compute_scores("flipped", True))


def test_held_out_accuracy_on_sample_documents(spark, large_sample_dir):
    labels = pq.read_table(f"{large_sample_dir}/labels.parquet")
    held_out = document_toxicity(spark, large_sample_dir).filter("held_out").toArrow()
    rows = held_out.join(labels, "doc_id", join_type="inner")
    predicted, toxic = (rows[name].to_numpy() == 1 for name in ("predicted", "toxic"))
    assert toxic.sum() >= 50
    assert np.mean(predicted[toxic]) >= 0.85 and np.mean(predicted[~toxic]) <= 0.01
