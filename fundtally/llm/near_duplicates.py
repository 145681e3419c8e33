"""Near-duplicate detection by Jaccard similarity of word shingle sets.

Documents with identical shingle sets are deduplicated first. Their b-bit MinHash signatures then go through a
multi-index Hamming join, which places every pair within its radius in a shared candidate group. Candidate pairs are
verified against the full shingle sets. The sets are recomputed from the text, so they are only stored for candidates.

With the default index (160 symbols, radius 63), two sets with a similarity of exactly 0.75 fall outside the radius
with a probability of 2 in 100,000. At 0.8 the false negative rate is below 1 in 100,000,000.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    min_by,
    monotonically_increasing_id,
    octet_length,
    to_json,
    xxhash64,
)

from fundtally.functions.columns import sort_key
from fundtally.llm.arrays import (
    distinct,
    lengths_to_offsets,
    lengths_to_segment_ids,
    slice_by_size,
    splitmix64,
)
from fundtally.llm.documents import (
    ROW_KEY,
    select_keyed_texts,
    to_utf8_bytes,
    join_decisions,
    without,
)
from fundtally.llm.hamming import MultiIndex, hamming_join
from fundtally.llm.linking import BLOCK_ROWS, connect_within_groups
from fundtally.llm.texts import WHITE_SPACE, split_words, split_text_batches
from fundtally.operators.joins import lookup
from fundtally.scratch import materialize, materialized

_SET_HASH_COLUMNS = ["set_high", "set_low"]
_SKETCHES_SCHEMA = "doc_id bigint, text_key bigint, n_shingles bigint, set_high bigint, set_low bigint, signature binary"
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLE_CHUNK_SIZE = 1 << 15


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings: ``shingle_words`` words per shingle and a Jaccard similarity threshold of ``min_percent``."""

    shingle_words: int = 5
    min_percent: int = 75
    index: MultiIndex = MultiIndex()
    seed: int = 0

    def shingle_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A non-blank text shorter than ``shingle_words`` produces a single shingle.
        """
        words = split_words(texts, WHITE_SPACE)
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, words.vocabulary.to_pylist()), np.uint64
        )
        n_words = np.diff(words.bounds)
        pad_width = self.shingle_words - 1
        # Zero-pad each text so that shingles never span two texts and a short text still fills one shingle.
        padded = np.zeros(len(words.codes) + pad_width * len(texts), np.uint64)
        padded[
            np.arange(len(words.codes)) + pad_width * lengths_to_segment_ids(n_words)
        ] = vocab_hashes[words.codes]
        hashes = np.zeros(len(padded) - pad_width, np.uint64)
        for offset in range(self.shingle_words):
            hashes = hashes * _ODD_MULTIPLIER + padded[offset : offset + len(hashes)]
        hashes = splitmix64(hashes)
        starts = words.bounds[:-1] + pad_width * np.arange(len(texts))
        stops = starts + np.maximum(n_words - pad_width, np.minimum(n_words, 1))
        return [
            distinct(hashes[start:stop])
            for start, stop in zip(starts.tolist(), stops.tolist())
        ]

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return one b-bit MinHash signature row per set. Empty sets get all zeros."""
        n_symbols = self.index.n_symbols
        bits = self.index.bits
        multipliers = (
            splitmix64(
                np.arange(n_symbols, dtype=np.uint64) + (self.seed << 32) + 1
            ).astype(np.uint32)
            | 1
        )
        sizes = np.array([len(shingles) for shingles in sets])
        non_empty = np.flatnonzero(sizes)
        min_hashes = np.zeros((len(sets), n_symbols), np.uint64)
        for chunk in slice_by_size(sizes[non_empty], _SHINGLE_CHUNK_SIZE):
            values = np.concatenate([sets[row] for row in non_empty[chunk]]).astype(
                np.uint32
            )
            starts = lengths_to_offsets(sizes[non_empty[chunk]])[:-1]
            min_hashes[non_empty[chunk]] = np.array(
                [np.minimum.reduceat(values * m, starts) for m in multipliers]
            ).T
        return (splitmix64(min_hashes) >> (64 - bits)).astype(f"<u{bits // 8}")

    def alike(self, sets: list[bytes]) -> Callable[[int, np.ndarray], np.ndarray]:
        """Build the exact Jaccard similarity predicate for a tile.

        Sets are encoded as bitmaps over the shingles that occur in at least two of them.
        """
        sizes = np.array([len(shingles) // 8 for shingles in sets])
        _, shingle_ids, counts = np.unique(
            np.frombuffer(b"".join(sets), np.uint64), False, True, True
        )
        is_shared = (counts > 1)[shingle_ids]
        columns = (np.cumsum(counts > 1) - 1)[shingle_ids[is_shared]].astype(np.uint64)
        bitmaps = np.zeros(
            (len(sets), np.count_nonzero(counts > 1) // 64 + 1), np.uint64
        )
        np.add.at(
            bitmaps,
            (lengths_to_segment_ids(sizes)[is_shared], columns >> 6),
            np.uint64(1) << (columns & 63),
        )

        def is_similar(row: int, candidates: np.ndarray) -> np.ndarray:
            intersection = np.bitwise_count(bitmaps[candidates] & bitmaps[row]).sum(
                axis=1, dtype=np.int64
            )
            return 100 * intersection >= self.min_percent * (
                sizes[candidates] + sizes[row] - intersection
            )

        return is_similar


DEFAULT_SIMILARITY_CONFIG = SimilarityConfig()


def _compute_sketches(docs: DataFrame, resemblance: SimilarityConfig) -> DataFrame:
    """Assign each row a unique ``node`` id and compute the size, hash and MinHash signature of its shingle set."""

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            sets = resemblance.shingle_sets(batch["text"].to_pylist())
            high, low = (
                np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, sets)), np.int64)
                .reshape(-1, 2)
                .T
            )
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in ROW_KEY},
                    "n_shingles": [len(shingles) for shingles in sets],
                    "set_high": high,
                    "set_low": low,
                    "signature": [
                        row.tobytes() for row in resemblance.signatures(sets)
                    ],
                }
            )

    sketches = select_keyed_texts(docs).mapInArrow(sketch_partition, _SKETCHES_SCHEMA)
    return materialize(sketches.withColumn("node", monotonically_increasing_id()))


def _build_shingle_sets(
    docs: DataFrame, candidates: DataFrame, resemblance: SimilarityConfig
) -> DataFrame:
    """Materialize the shingle set (``payload``, ``n_bytes``) of each ``node`` in ``candidates``, joined by row key."""

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            sets = [
                shingles.tobytes()
                for shingles in resemblance.shingle_sets(batch["text"].to_pylist())
            ]
            yield batch.drop_columns("text").append_column(
                "payload", pa.array(sets, pa.binary())
            )

    matched = join_decisions(
        docs.select("doc_id", "text"), materialize(candidates), "inner"
    )
    sets = matched.select("node", to_utf8_bytes("row.text").alias("text")).mapInArrow(
        shingle_partition, "node bigint, payload binary"
    )
    return materialize(
        sets.dropDuplicates(["node"]).withColumn("n_bytes", octet_length("payload"))
    )


def _cluster_by_jaccard(
    docs: DataFrame, sketches: DataFrame, resemblance: SimilarityConfig, block_rows: int
) -> DataFrame:
    """Return the connected ``component`` of each ``node`` that is linked by exact Jaccard similarity."""
    groups = hamming_join(sketches, resemblance.index, block_rows)
    sets = _build_shingle_sets(
        docs,
        sketches.select(*ROW_KEY, "node").join(groups, "node", "semi"),
        resemblance,
    )
    members = materialize(groups.join(sets.drop("payload"), "node"))
    # Sets are slower to compare than signatures, so halve the block size per task.
    return connect_within_groups(
        members, sets.drop("n_bytes"), resemblance.alike, max(block_rows // 2, 1)
    )


@materialized
def find_near_duplicates(
    docs: DataFrame,
    resemblance: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Cluster near-duplicates and return the row key, ``n_shingles``, ``component_id`` and ``is_first`` per row.

    Text is split on ASCII whitespace and A-Z is lowercased. Each cluster is a connected component of the similarity
    graph, identified by its smallest document id. ``is_first`` marks exactly one row with that id, even when rows are
    duplicated. Rows with a null id are matched normally and sort last. A null or blank text has no shingles and forms
    a singleton component. Empty input returns no rows. Other columns are ignored.
    """
    sketches = _compute_sketches(docs, resemblance)
    canonical_nodes = (
        sketches.filter(col("n_shingles") > 0)
        .groupBy(*_SET_HASH_COLUMNS)
        .agg(F.min("node").alias("class_node"))
    )
    canonical_sketches = sketches.join(
        canonical_nodes.select(col("class_node").alias("node")), "node", "semi"
    )
    distinct_sets = materialize(canonical_sketches.drop("n_shingles"))

    clustered = distinct_sets.join(
        _cluster_by_jaccard(docs, distinct_sets, resemblance, block_rows),
        "node",
        "left",
    )
    groups = clustered.select(
        *_SET_HASH_COLUMNS, coalesce("component", "node").alias("group")
    )

    rows = lookup(sketches.drop("signature"), groups, _SET_HASH_COLUMNS).withColumn(
        "group", coalesce("group", "node")
    )
    first_rows = rows.groupBy("group").agg(
        F.min(sort_key("doc_id", "text_key", "node")).alias("first")
    )
    return lookup(rows, first_rows, ["group"]).select(
        *ROW_KEY,
        "n_shingles",
        col("first.doc_id").alias("component_id"),
        (col("node") == col("first.node")).alias("is_first"),
    )


def drop_near_duplicates(
    docs: DataFrame, resemblance: SimilarityConfig = DEFAULT_SIMILARITY_CONFIG
) -> DataFrame:
    """Keep the first row of each ``find_near_duplicates`` component, preserving all columns."""
    by_key = find_near_duplicates(docs, resemblance).groupBy(*ROW_KEY)
    decisions = by_key.agg(
        bool_and("is_first").alias("all_stay"), bool_or("is_first").alias("one_stays")
    )
    keys_with_drops = materialize(decisions.filter(~col("all_stay")))
    retained_docs = without(docs, keys_with_drops)
    duplicate_keys = keys_with_drops.filter("one_stays")
    if duplicate_keys.isEmpty():
        return retained_docs
    # Rows with the same id and text may differ in other columns. Break ties deterministically with a full-row hash.
    duplicates = join_decisions(docs, duplicate_keys, "semi").groupBy(*ROW_KEY)
    return retained_docs.union(
        duplicates.agg(min_by("row", xxhash64(to_json("row"))).alias("row")).select(
            "row.*"
        )
    )
