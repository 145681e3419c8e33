"""Tests for the helpers shared by all operators."""

import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fundtally.llm.arrays import decode_varints, encode_varints, slice_by_size
from fundtally.llm.documents import row_key_columns, without
from fundtally.llm.texts import NOT_ALPHANUMERIC, WHITE_SPACE, split_words
from fundtally.operators.joins import BROADCAST_LIMIT_KEY
from tests.compare import executed_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    alphanumeric_words,
    ascii_lower,
    to_multiset,
    table,
)


@settings(deadline=None, database=None)
@given(st.lists(st.text("aZé9_ \n\x0b\x1f .😀")))
def test_split_words_matches_reference_regexes(texts):
    def tokenize(separators):
        words = split_words([text.encode() for text in texts], separators)
        decoded_words = [
            words.vocabulary[code].as_py().decode() for code in words.codes
        ]
        return [
            decoded_words[start:stop]
            for start, stop in zip(words.bounds, words.bounds[1:])
        ]

    assert tokenize(NOT_ALPHANUMERIC) == [alphanumeric_words(text) for text in texts]
    assert tokenize(WHITE_SPACE) == [
        re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text)) for text in texts
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 2**35 - 1) | st.sampled_from([127, 128, 2**14, 2**21 - 1, 2**28])
    )
)
def test_varints_round_trip(numbers):
    assert (
        decode_varints(
            encode_varints(np.array(numbers, np.int64))[0].tobytes()
        ).tolist()
        == numbers
    )


def test_slices_respect_size_limit_except_for_oversized_elements():
    sizes = np.array([0, 3, 2, 9, 0, 5, 1])
    assert [sizes[chunk].tolist() for chunk in slice_by_size(sizes, 5)] == [
        [0, 3, 2],
        [9],
        [0, 5],
        [1],
    ]


@pytest.mark.parametrize("limit, is_broadcast", [(10_000, True), (10, False)])
def test_rejected_keys_are_broadcast_only_within_limit(
    spark, configure, limit, is_broadcast
):
    configure(
        {BROADCAST_LIMIT_KEY: str(limit), "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    docs_df = table(spark, EDGE_CASE_ROWS)
    rejected_rows = [(None, None), (9005, "one id")]
    filtered_df = without(
        docs_df, table(spark, rejected_rows).select(*row_key_columns())
    )
    assert ("BroadcastHashJoin" in executed_plan(filtered_df)) == is_broadcast
    assert filtered_df.columns == docs_df.columns
    assert to_multiset(filtered_df.select("doc_id", "text")) == to_multiset(
        EDGE_CASE_ROWS
    ) - to_multiset(rejected_rows)
