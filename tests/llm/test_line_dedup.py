"""Test line deduplication against a pure-Python reference implementation."""

from collections import defaultdict
from random import Random

import pytest

from fundtally.llm.line_dedup import (
    drop_repeated_lines,
    keep_bitmaps,
    filter_lines_by_bitmap,
)
from fundtally.llm.queries import document_line_drops
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    assert_query_matches_sql,
    to_multiset,
    generate_text,
    table,
)


def reference_line_dedup(rows: list[tuple], min_documents: int, keep_first: bool):
    def normalize(line):
        return ascii_lower(line).strip(" \t\n\x0b\x0c\r")

    occurrences_by_line = defaultdict(list)
    for doc_id, text in rows:
        for position, line in enumerate((text or "").split("\n")):
            occurrences_by_line[normalize(line)].append((doc_id, position))

    def should_keep(line, occurrence):
        occurrences = occurrences_by_line[normalize(line)]
        return (
            not normalize(line)
            or len({i for i, _ in occurrences}) < min_documents
            or (keep_first and occurrence == min(occurrences))
        )

    for doc_id, text in rows:
        yield doc_id, text and "\n".join(
            line
            for pos, line in enumerate(text.split("\n"))
            if should_keep(line, (doc_id, pos))
        )


@pytest.mark.parametrize(
    "min_documents, keep_first, batch_rows",
    [(1, True, 7), (10, False, 3), (4, True, 1000)],
)
def test_deduplicates_lines_across_batches_and_partitions(
    spark, configure, min_documents, keep_first, batch_rows
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(batch_rows)})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = Random(1)
    lines = ["Hot line", " hot LINE\r", "", " ", "É", "é", " hot line"] * 8 + [
        generate_text(rng, 2) for _ in range(60)
    ]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(16))))
        for doc_id in range(120)
    ]
    rows += rows[:20] + EDGE_CASE_ROWS
    docs = table(spark, rows)
    deduplicated = drop_repeated_lines(docs, min_documents, keep_first)
    assert deduplicated.columns == docs.columns
    assert to_multiset(deduplicated.select("doc_id", "text")) == to_multiset(
        reference_line_dedup(rows, min_documents, keep_first)
    )


def test_bitmap_is_compact_for_long_document(spark):
    text = "first\n" + "again\n" * 300_000 + "last"
    [row] = keep_bitmaps(table(spark, [(1, text), (2, "untouched")])).collect()
    assert (row.doc_id, row.n_dropped, len(row.keep_bitmap)) == (1, 299_999, 4)
    assert (
        filter_lines_by_bitmap(text.encode(), row.keep_bitmap) == b"first\nagain\nlast"
    )


def test_empty_table_and_blank_documents(spark):
    assert drop_repeated_lines(table(spark, [])).isEmpty()
    assert keep_bitmaps(table(spark, EDGE_CASE_ROWS[:3])).isEmpty()


def test_query_matches_reference_sql(spark, sample_dir):
    assert_query_matches_sql(spark, document_line_drops, sample_dir)
