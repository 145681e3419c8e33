"""Deduplicate lines across a corpus without sorting or shuffling the line text.

Line hashes are range-partitioned and sorted by hash, document and position. The partition key includes the document,
so very frequent lines are spread across partitions to avoid skew. Each task streams its sorted batches and resolves
every line contained in a single batch. The first and last lines of a batch may continue in other batches, so they are
resolved afterwards from a few rows per batch. The result is a run-length encoded bitmap per document.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count_distinct,
    isnotnull,
    lit,
    posexplode,
    size,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import BinaryType

from fundtally.llm.arrays import (
    decode_varints,
    encode_varints,
    lengths_to_offsets,
    run_start_mask,
)
from fundtally.llm.documents import (
    ROW_KEY,
    select_keyed_texts,
    to_utf8_bytes,
    join_decisions,
)
from fundtally.llm.texts import split_text_batches
from fundtally.operators.joins import lookup
from fundtally.scratch import materialize, materialized

_LINE_HASH_COLUMNS = ["hash_high", "hash_low"]
_OCCURRENCES_SCHEMA = "doc_id bigint, text_key bigint, hash_high bigint, hash_low bigint, positions array<int>"


def _hash_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Emit one row per distinct non-blank line in each document, with its hash and positions in ascending order."""
    for docs in split_text_batches(batches):
        row_indices, hashes, positions = [], [], []
        for row_idx, text in enumerate(docs["text"].to_pylist()):
            positions_by_hash: dict[bytes, list[int]] = {}
            for position, line in enumerate(text.lower().split(b"\n")):
                if key := line.strip():
                    positions_by_hash.setdefault(
                        xxhash.xxh3_128_digest(key), []
                    ).append(position)
            row_indices += [row_idx] * len(positions_by_hash)
            hashes += positions_by_hash
            positions += positions_by_hash.values()
        high, low = np.frombuffer(b"".join(hashes), np.int64).reshape(-1, 2).T
        row_keys = docs.select(ROW_KEY).take(pa.array(row_indices, pa.int64()))
        columns = [
            *row_keys.columns,
            pa.array(high),
            pa.array(low),
            pa.array(positions, pa.list_(pa.int32())),
        ]
        yield pa.record_batch(
            columns, names=[*ROW_KEY, *_LINE_HASH_COLUMNS, "positions"]
        )


def _scan_sorted_batch(batch: pa.RecordBatch, min_documents: int) -> pa.RecordBatch:
    """Filter a sorted batch to occurrences of lines that are frequent within it or touch a batch boundary.

    ``n_before`` is the number of preceding documents in the batch that contain the same line.
    """
    is_new_line = run_start_mask(
        *(batch[name].to_numpy() for name in _LINE_HASH_COLUMNS)
    )
    ids = batch["doc_id"]
    is_new_doc = is_new_line | run_start_mask(
        ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)
    )
    line_idx = np.cumsum(is_new_line) - 1
    doc_rank = np.cumsum(is_new_doc)
    at_boundary = (line_idx == 0) | (line_idx == line_idx[-1])
    is_frequent = np.bincount(line_idx, is_new_doc)[line_idx] >= min_documents
    extra_columns = {
        "is_first": is_new_line,
        "at_edge": at_boundary,
        "n_before": doc_rank - doc_rank[is_new_line][line_idx],
    }
    return pa.record_batch(
        {**dict(zip(batch.column_names, batch.columns)), **extra_columns}
    ).filter(is_frequent | at_boundary)


def _find_frequent_lines(occurrences: DataFrame, min_documents: int) -> DataFrame:
    """Return occurrences of lines in at least ``min_documents`` documents, with ``is_first`` set on the first one."""
    sort_keys = [*_LINE_HASH_COLUMNS, *ROW_KEY]
    scanned = materialize(
        occurrences.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            lambda batches: (
                _scan_sorted_batch(batch, min_documents)
                for batch in batches
                if len(batch)
            ),
            f"{_OCCURRENCES_SCHEMA}, is_first boolean, at_edge boolean, n_before bigint",
        )
    )
    boundary_rows = scanned.filter("at_edge")
    leading_rows = boundary_rows.filter(col("n_before") < min_documents).groupBy(
        *_LINE_HASH_COLUMNS
    )
    line_stats = leading_rows.agg(
        count_distinct(struct("doc_id")).alias("n"),
        F.min(struct(*ROW_KEY)).alias("first"),
    )
    frequent_boundary_rows = lookup(
        boundary_rows,
        line_stats.filter(col("n") >= min_documents),
        _LINE_HASH_COLUMNS,
        "inner",
    )
    return (
        scanned.filter(~col("at_edge"))
        .select(*ROW_KEY, "positions", "is_first")
        .union(
            frequent_boundary_rows.select(
                *ROW_KEY, "positions", struct(*ROW_KEY) == col("first")
            )
        )
    )


def _encode_bitmap(dropped: np.ndarray) -> bytes:
    """Encode alternating run lengths of kept and dropped lines as varints. Lines after the last run are kept."""
    is_dropped = np.zeros(dropped.max() + 3, bool)
    is_dropped[dropped + 1] = True
    return encode_varints(np.diff(np.flatnonzero(np.diff(is_dropped)), prepend=0))[
        0
    ].tobytes()


def filter_lines_by_bitmap(text: bytes, bitmap: bytes) -> bytes:
    """Return the text with only the lines that the bitmap marks as kept."""
    lines = text.split(b"\n")
    offsets = [*lengths_to_offsets(decode_varints(bitmap)).tolist(), len(lines)]
    return b"\n".join(
        line
        for start, stop in zip(offsets[::2], offsets[1::2])
        for line in lines[start:stop]
    )


@arrow_udf(BinaryType())
def _encode_bitmaps(dropped: pa.Array) -> pa.Array:
    positions = dropped.flatten().to_numpy()
    offsets = lengths_to_offsets(pc.list_value_length(dropped).to_numpy())
    return pa.array(
        [
            _encode_bitmap(positions[start:stop])
            for start, stop in zip(offsets, offsets[1:])
        ],
        pa.binary(),
    )


@arrow_udf(BinaryType())
def _apply_bitmaps(texts: pa.Array, bitmaps: pa.Array) -> pa.Array:
    pairs = zip(texts, bitmaps.to_pylist())
    return pa.array(
        [
            bitmap and filter_lines_by_bitmap(text.as_py(), bitmap)
            for text, bitmap in pairs
        ],
        pa.binary(),
    )


@materialized
def keep_bitmaps(
    docs: DataFrame, min_documents: int = 1, keep_first: bool = True
) -> DataFrame:
    """Return the row key, ``n_dropped`` and a compressed ``keep_bitmap`` for each document with lines to drop.

    Texts are split on line feeds. Lines are normalized by stripping leading and trailing ASCII whitespace and
    lowercasing A-Z, then compared by 128-bit hash. If a line appears in at least ``min_documents`` documents, all its
    occurrences are dropped, except that ``keep_first`` retains the first one in the document with the smallest id.
    The defaults therefore keep one copy of every line.

    Blank lines are always kept, so null and empty texts are unchanged. Rows with the same id, including null, count as
    one document, and duplicate rows get the same result. Empty input produces empty output. Other columns are ignored.
    """
    occurrences = materialize(
        select_keyed_texts(docs).mapInArrow(_hash_lines, _OCCURRENCES_SCHEMA)
    )
    lines = _find_frequent_lines(occurrences, min_documents).select(
        "*", posexplode("positions").alias("nth", "at")
    )
    should_keep = lit(keep_first) & col("is_first") & (col("nth") == 0)
    by_document = lines.groupBy(*ROW_KEY).agg(
        array_except(
            collect_set("at"), collect_set(when(should_keep, col("at")))
        ).alias("dropped")
    )
    return by_document.filter(size("dropped") > 0).select(
        *ROW_KEY,
        size("dropped").cast("bigint").alias("n_dropped"),
        _encode_bitmaps("dropped").alias("keep_bitmap"),
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each document as a ``row`` struct with ``kept_text``, ``n_dropped`` and a nullable ``keep_bitmap``."""
    text: Column = col("row.text")
    text_to_filter = when(isnotnull("keep_bitmap"), to_utf8_bytes(text))
    kept_text = coalesce(
        _apply_bitmaps(text_to_filter, "keep_bitmap").cast("string"), text
    )
    return join_decisions(docs, bitmaps).select(
        "row",
        kept_text.alias("kept_text"),
        zeroifnull("n_dropped").alias("n_dropped"),
        "keep_bitmap",
    )


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 1, keep_first: bool = True
) -> DataFrame:
    """Deduplicate lines in ``text`` using ``keep_bitmaps``. Preserves all rows and columns; a text may become empty."""
    deduplicated = apply_bitmaps(docs, keep_bitmaps(docs, min_documents, keep_first))
    return deduplicated.select(
        col("row").withField("text", col("kept_text")).alias("row")
    ).select("row.*")
