"""Compare token counts with the Hugging Face and SentencePiece unigram tokenizers."""

import os
import struct
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from fundtally.llm.queries import VOCABULARY_FILE, document_token_counts
from fundtally.llm.token_counts import UnigramTokenizer, count_tokens, mark_spaces
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, generate_text, table

# Appending this protobuf field to a SentencePiece model sets its type to unigram.
UNIGRAM_MODEL_TYPE_BYTES = bytes([0x12, 0x02, 0x18, 0x01])


@pytest.fixture(scope="module")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def make_reference_counter(tokenizer: UnigramTokenizer):
    min_score = min(tokenizer.scores.values())
    byte_pieces = [(f"<0x{code:02X}>", min_score) for code in range(256)]
    model = Unigram(
        [("<unk>", min_score), *byte_pieces, *tokenizer.scores.items()],
        0,
        tokenizer.byte_fallback,
    )
    return lambda text: len(model.tokenize(mark_spaces(text or "")))


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("ab▁", min_size=1, max_size=4),
        st.integers(-4, -1).map(float),
        min_size=1,
    ),
    st.text("aab é😀", max_size=30),
    st.booleans(),
)
def test_ties_and_unknown_characters_match_reference_tokenizer(
    scores, text, byte_fallback
):
    tokenizer = UnigramTokenizer(scores, byte_fallback)
    assert tokenizer.word_counter()(mark_spaces(text)) == make_reference_counter(
        tokenizer
    )(text)


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    scores = {"a": -1.0, "b": -1.0, "cd": -2.0, "abc": -3.0, "d": -1.0}
    assert UnigramTokenizer(scores).word_counter()("abcd") == len(["a", "b", "cd"])


def test_counts_match_sentencepiece_in_unigram_mode(
    spark, sample_dir, model_path, tmp_path
):
    # SentencePiece sums scores in float32, so this model's -1e9 whitespace score would round away the other scores.
    model_bytes = (
        Path(model_path)
        .read_bytes()
        .replace(struct.pack("<f", -1e9), struct.pack("<f", -4e4))
        + UNIGRAM_MODEL_TYPE_BYTES
    )
    (path := tmp_path / "unigram.model").write_bytes(model_bytes)
    reference_tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    rows = [
        *zip(docs["doc_id"], docs["text"]),
        *EDGE_CASE_ROWS,
        (-1, " x𠀀𠀀y  <s> <0x41>   12345 "),
    ]
    result_df = count_tokens(
        table(spark, rows), UnigramTokenizer.from_sentencepiece(str(path))
    )
    assert to_multiset(result_df) == to_multiset(
        (doc_id, len(reference_tokenizer.encode(text or ""))) for doc_id, text in rows
    )


@pytest.mark.parametrize("further_pieces", [{}, {"a▁b": -1.0}])
def test_handles_edge_case_rows_and_pieces_spanning_words(spark, further_pieces):
    tokenizer = UnigramTokenizer(
        {"▁": -2.0, "▁▁": -3.0, "▁b": -2.0, "a": -1.0, "ke": -3.0, **further_pieces}
    )
    rows = [
        *EDGE_CASE_ROWS,
        (1, "ba  ba   ba ba "),
        (2, generate_text(Random(2), 250_000)),
    ]
    reference_counter = make_reference_counter(tokenizer)
    assert to_multiset(count_tokens(table(spark, rows), tokenizer)) == to_multiset(
        (doc_id, reference_counter(text)) for doc_id, text in rows
    )
    assert count_tokens(table(spark, []), tokenizer).isEmpty()


def test_sample_document_counts_match_reference_tokenizer(
    spark, sample_dir, model_path
):
    reference_counter = make_reference_counter(
        UnigramTokenizer.from_sentencepiece(model_path)
    )
    docs = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    expected = {row["doc_id"]: reference_counter(row["text"]) for row in docs}
    assert dict(document_token_counts(spark, sample_dir).collect()) == expected
