"""Process texts in size-bounded batches and tokenize them into words."""

import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    regexp_extract_all,
    translate,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from fundtally.llm.arrays import lengths_to_offsets, slice_by_size
from fundtally.llm.documents import limit_arrow_batch_size, to_utf8_bytes

# Both sets of word separators are ASCII, so texts can be split without decoding them.
WHITE_SPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_MAX_BATCH_BYTES = 1 << 20


def word_pattern(separators: bytes) -> Column:
    """Return a regex literal that matches a word delimited by ``separators``."""
    return lit("[^" + "".join(f"\\x{code:02x}" for code in separators) + "]+")


def extract_words(text: Column | str, separators: bytes) -> Column:
    """Return an array column of words, tokenized the same way as in ``split_words``."""
    lowercase_text = translate(
        coalesce(text, lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercase_text, word_pattern(separators), 0)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts: text ``i`` is ``codes[bounds[i]:bounds[i + 1]]``, as indices into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: Sequence[bytes], separators: bytes) -> TokenizedTexts:
    """Lowercase ASCII letters and split each text on ``separators``, which must include the space character."""
    joined = b" ".join([b"", *texts, b""]).lower()
    in_word = np.frombuffer(
        joined.translate(bytes(code not in separators for code in range(256))), bool
    )
    word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(ends - starts)),
        pa.py_buffer(joined.translate(None, separators)),
    ]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    bounds = np.searchsorted(
        starts, lengths_to_offsets([len(text) + 1 for text in texts])
    )
    return TokenizedTexts(
        words.dictionary.cast(pa.binary()), words.indices.to_numpy(), bounds
    )


def split_text_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = _MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into at most ``max_bytes`` of ``text`` each. An oversized text gets its own batch."""
    for batch in batches:
        yield from (
            batch[rows]
            for rows in slice_by_size(
                pc.binary_length(batch["text"]).to_numpy(), max_bytes
            )
        )


def map_texts(
    text: Column | str, batch_fn: Callable[[list[bytes]], Sequence], return_type: str
) -> Column:
    """Apply ``batch_fn`` to batches of whole texts to build a ``return_type`` column. Null text is treated as empty."""
    limit_arrow_batch_size(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        slices = slice_by_size(pc.binary_length(texts).to_numpy(), _MAX_BATCH_BYTES)
        return pa.array(
            [value for rows in slices for value in batch_fn(texts[rows].to_pylist())],
            arrow_type,
        )

    return apply_in_batches(to_utf8_bytes(text))
