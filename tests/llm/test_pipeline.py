"""Each pipeline stage processes the output of the previous stage. The toxic terms are synthetic."""

from random import Random

import corpus_pipeline
from fundtally.llm.documents import SCHEMAS
from fundtally.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    generate_text,
    table,
    write_corpus,
)


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = Random(1)
    benchmark_text = generate_text(rng, 30)
    boilerplate = generate_text(rng, 60)
    texts = {doc_id: generate_text(rng, 80) for doc_id in range(160)}
    toxic_ids = set(range(100, 140))
    texts |= {doc_id: f"{texts[doc_id]} dunderwig" for doc_id in toxic_ids}
    # The first duplicate is toxic, and the other two match only after boilerplate removal.
    texts |= {
        -1: f"{texts[50]} dunderwig",
        51: f"{texts[50]} ba\n{boilerplate}",
        60: f"{texts[60]} {benchmark_text}",
    }
    texts |= {doc_id: f"{boilerplate}\n{texts[doc_id]}" for doc_id in range(9)}
    rows = [
        (doc_id, text, "en", f"s{doc_id % 3}", len(text))
        for doc_id, text in texts.items()
    ] + EDGE_CASE_ROWS
    labels = [(doc_id, 1, int(doc_id in toxic_ids)) for doc_id in range(160)]
    data_dir = write_corpus(
        tmp_path, documents=rows, labels=labels, benchmark=[(1, benchmark_text)]
    )

    docs_df, dropped_ids = table(spark, rows, SCHEMAS["documents"]), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, data_dir))
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids.append(
            sorted(
                i
                for (i,) in (
                    to_multiset(docs_df.select("doc_id"))
                    - to_multiset(output_df.select("doc_id"))
                ).elements()
            )
        )
        docs_df = output_df
    assert dropped_ids == [[-1, *sorted(toxic_ids)], [], [51, 9004], [60]]
    clean_rows = docs_df.collect()
    assert all(
        boilerplate not in row.text and row.n_chars == len(row.text)
        for row in clean_rows
        if row.text
    )

    mixed_rows = corpus_pipeline.mix_sources(spark, docs_df, data_dir).collect()
    assert (
        set(mixed_rows) < set(clean_rows) and max(to_multiset(mixed_rows).values()) == 3
    )


def test_empty_corpus_returns_empty_result(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
