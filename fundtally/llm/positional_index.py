"""Positional inverted index with phrase and proximity search.

The index is sharded by document: each shard covers a few megabytes of text and has one posting list per term. This
bounds posting lists by the shard size, even for frequent terms, and lets the index be built without a shuffle. Each
phrase is routed only to the shards that contain its rarest term, where posting lists are intersected rarest first.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, posexplode, struct, zeroifnull

from fundtally.llm.arrays import (
    decode_varints,
    distinct,
    encode_varints,
    lengths_to_offsets,
    lengths_to_segment_ids,
    slice_by_size,
    concat_ranges,
)
from fundtally.llm.documents import select_keyed_texts
from fundtally.llm.texts import NOT_ALPHANUMERIC, split_words, split_text_batches
from fundtally.operators.joins import broadcast_if_small, lookup
from fundtally.scratch import materialize

# Each row holds a term's delta-encoded positions in a shard. The empty term's row lists the shard's documents instead.
_POSTINGS_SCHEMA = """
    shard bigint, term binary, n_postings bigint, gaps binary,
    documents array<struct<doc_id: bigint, text_key: bigint, n_words: bigint>>"""
_DIRECTORY_TERM = b""
_MATCHES_SCHEMA = (
    "shard bigint, slot int, doc_id bigint, phrase_id bigint, start bigint, end bigint"
)

_SHARD_BYTES = 6 << 20
_MAX_CANDIDATES_PER_BATCH = 1 << 20
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def _index_shard(shard_id: int, docs: pa.RecordBatch) -> pa.RecordBatch:
    words = split_words(docs["text"].to_pylist(), NOT_ALPHANUMERIC)
    n_terms = len(words.vocabulary)
    positions = (
        np.sort(
            words.codes.astype(np.int64) << _POSITION_BITS | np.arange(len(words.codes))
        )
        & _POSITION_MASK
    )
    counts = np.bincount(words.codes, minlength=n_terms)
    list_offsets = lengths_to_offsets(counts)
    gaps = np.diff(positions, prepend=0)
    gaps[list_offsets[:-1]] = positions[list_offsets[:-1]]
    encoded, byte_offsets = encode_varints(gaps)
    buffers = [
        None,
        pa.py_buffer(np.append(0, byte_offsets[list_offsets]).astype(np.int32)),
        pa.py_buffer(encoded),
    ]
    directory = (
        docs.drop_columns("text")
        .append_column("n_words", pa.array(np.diff(words.bounds)))
        .to_struct_array()
    )
    return pa.record_batch(
        {
            "shard": np.full(n_terms + 1, shard_id),
            "term": pa.concat_arrays([pa.array([_DIRECTORY_TERM]), words.vocabulary]),
            "n_postings": np.append(0, counts),
            "gaps": pa.Array.from_buffers(pa.binary(), n_terms + 1, buffers),
            "documents": pa.ListArray.from_arrays(
                np.append(0, np.full(n_terms + 1, len(docs))), directory
            ),
        }
    )


class _PostingLists:
    """A shard's posting lists as one sorted array of (list id, position) keys, for vectorized binary search."""

    def __init__(self, postings: pa.Table):
        self.sizes = postings["n_postings"].to_numpy()
        self.firsts = lengths_to_offsets(self.sizes)[:-1]
        prefix_sums = lengths_to_offsets(
            decode_varints(b"".join(postings["gaps"].to_pylist()))
        )
        positions = prefix_sums[1:] - np.repeat(prefix_sums[self.firsts], self.sizes)
        self._keys = lengths_to_segment_ids(self.sizes) << _POSITION_BITS | positions

    def position(self, posting_idx: np.ndarray) -> np.ndarray:
        return self._keys[posting_idx] & _POSITION_MASK

    def between(
        self, list_ids: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each list's first posting index at or after ``low`` and its posting count in ``[low, high]``."""
        base = list_ids << _POSITION_BITS
        first = np.searchsorted(self._keys, base + np.maximum(low, 0))
        return (
            first,
            np.searchsorted(self._keys, base + np.maximum(high + 1, 0)) - first,
        )

    def intersect(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield matches as (row, start, end) arrays for equal-length phrases given as rows of posting list ids."""
        by_rarity = np.argsort(self.sizes[phrases], axis=1)
        rarest = phrases[np.arange(len(phrases)), by_rarity[:, 0]]
        for chunk in slice_by_size(
            self.sizes[rarest], _MAX_CANDIDATES_PER_BATCH // (slop + 1)
        ):
            n_anchors = self.sizes[rarest[chunk]]
            row = chunk.start + lengths_to_segment_ids(n_anchors)
            origin = (
                self.position(concat_ranges(self.firsts[rarest[chunk]], n_anchors))
                - by_rarity[row, 0]
            )
            for rank in range(1, phrases.shape[1]):
                offset = by_rarity[row, rank]
                has_match = (
                    self.between(
                        phrases[row, offset],
                        origin + offset - slop,
                        origin + offset + slop,
                    )[1]
                    > 0
                )
                row, origin = row[has_match], origin[has_match]
            yield (
                self._in_order(phrases, row, origin, slop)
                if slop
                else (row, origin, origin + phrases.shape[1])
            )

    def _in_order(
        self, phrases: np.ndarray, row: np.ndarray, origin: np.ndarray, slop: int
    ) -> tuple[np.ndarray, ...]:
        """Verify proximity candidates by matching the terms in order from each possible start near ``origin``."""
        first, n_starts = self.between(phrases[row, 0], origin - slop, origin)
        starts = distinct(
            np.repeat(row, n_starts) << _POSITION_BITS
            | self.position(concat_ranges(first, n_starts))
        )
        row = starts >> _POSITION_BITS
        start = starts & _POSITION_MASK
        cursor = start
        for offset in range(1, phrases.shape[1]):
            next_posting, n_matches = self.between(
                phrases[row, offset], cursor + 1, start + offset + slop
            )
            has_match = n_matches > 0
            row = row[has_match]
            start = start[has_match]
            cursor = self.position(next_posting[has_match])
        return row, start, cursor + 1


def _search_shard(postings: pa.Table, phrases: pa.Table, slop: int) -> pa.Table:
    documents = pc.list_flatten(postings["documents"])
    doc_offsets = lengths_to_offsets(pc.struct_field(documents, "n_words").to_numpy())
    posting_lists = _PostingLists(postings)
    list_ids = (
        pc.index_in(pc.list_flatten(phrases["terms"]), postings["term"])
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )
    lengths = pc.list_value_length(phrases["terms"]).to_numpy()
    phrase_offsets = lengths_to_offsets(lengths)

    hits = [np.empty((3, 0), np.int64)]
    for length in distinct(lengths):
        rows = np.flatnonzero(lengths == length)
        terms = list_ids[phrase_offsets[rows, None] + np.arange(length)]
        has_all_terms = (terms >= 0).all(axis=1)
        hits += [
            np.stack([rows[has_all_terms][row], *span])
            for row, *span in posting_lists.intersect(terms[has_all_terms], slop)
        ]
    row, start, end = np.concatenate(hits, axis=1)
    slot = np.searchsorted(doc_offsets, start, "right") - 1
    matches = {
        "shard": phrases["shard"].take(row),
        "slot": slot.astype(np.int32),
        "doc_id": pc.struct_field(documents, "doc_id").take(slot),
        "phrase_id": phrases["phrase_id"].take(row),
        "start": start - doc_offsets[slot],
        "end": end - doc_offsets[slot],
    }
    return pa.table(matches).filter(end <= doc_offsets[slot + 1])


@dataclass(frozen=True)
class PositionalIndex:
    """Persisted postings for every word in a corpus. Words are runs of digits, letters and non-ASCII characters."""

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str, shard_bytes: int = _SHARD_BYTES
    ) -> "PositionalIndex":
        """Index all rows, including duplicates and null ids, into a new directory. Null text is treated as empty."""

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_shard_id = TaskContext.get().partitionId() << 32
            for shard_id, batch in enumerate(
                split_text_batches(batches, shard_bytes), first_shard_id
            ):
                yield _index_shard(shard_id, batch)

        select_keyed_texts(docs).mapInArrow(
            index_partition, _POSTINGS_SCHEMA
        ).write.parquet(path)
        return cls.open(docs.sparkSession, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "PositionalIndex":
        return cls(spark.read.schema(_POSTINGS_SCHEMA).parquet(path))

    def documents(self) -> DataFrame:
        """Return each indexed row's location (``shard``, ``slot``), ``doc_id``, ``text_key`` and ``n_words``."""
        exploded = self.postings.select(
            "shard", posexplode("documents").alias("slot", "document")
        )
        return exploded.select("shard", "slot", "document.*")

    def find(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Find all matches of each phrase, given as a unique ``phrase_id`` and an array of ``words``.

        A match contains the phrase's words in order, with at most ``slop`` intervening words in total. Only the
        shortest match is returned for each start position. ``start`` and ``end`` are zero-based word offsets into the
        document, and ``end`` is exclusive. Empty phrases never match.
        """
        phrases = phrases.select(
            "phrase_id", col("words").cast("array<binary>").alias("terms")
        )
        phrase_terms = phrases.select("phrase_id", explode("terms").alias("term"))
        directory_term = phrases.sparkSession.range(1).select(
            lit(_DIRECTORY_TERM).alias("term")
        )
        query_terms = materialize(
            phrase_terms.select("term").union(directory_term).distinct()
        )
        postings = lookup(
            self.postings, broadcast_if_small(query_terms), ["term"], "semi"
        )

        term_shards = materialize(postings.select("term", "shard", "n_postings"))
        frequencies = term_shards.groupBy("term").agg(
            F.sum("n_postings").alias("frequency")
        )
        frequency_key = struct(zeroifnull("frequency"), "term")
        rarest_terms = (
            lookup(phrase_terms, frequencies, ["term"])
            .groupBy("phrase_id")
            .agg(F.min(frequency_key)["term"].alias("term"))
        )
        routed = lookup(
            term_shards, phrases.join(rarest_terms, "phrase_id"), ["term"], "inner"
        )

        by_shard = postings.groupBy("shard").cogroup(
            routed.select("shard", "phrase_id", "terms").groupBy("shard")
        )
        return by_shard.applyInArrow(
            lambda left, right: _search_shard(left, right, slop), _MATCHES_SCHEMA
        )
