"""Multi-index Hamming join: link all signatures within a given Hamming distance.

Signatures are split into chunks. If two differ in fewer than ``n_chunks * (chunk_errors + 1)`` symbols, then by the
pigeonhole principle some chunk differs in at most ``chunk_errors``. Each chunk is indexed once per combination of
positions that may differ, so two such signatures are guaranteed to share a key (Norouzi, Punjani and Fleet, "Fast
Search in Hamming Space with Multi-Index Hashing", 2012).
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, count, lit, when, xxhash64

from fundtally.llm.arrays import splitmix64, run_start_mask
from fundtally.llm.linking import BLOCK_ROWS, connect_within_groups
from fundtally.operators.groups import with_group_totals
from fundtally.operators.joins import lookup
from fundtally.scratch import materialize, materialized

_MAX_KEYS_PER_BATCH = 1 << 19
_PACKED_KEYS_SCHEMA = "route bigint, keys array<bigint>, nodes array<bigint>"


def _flag_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks over sorted keys: the first occurrence of each key, and all occurrences of duplicated keys."""
    is_first = run_start_mask(keys)
    return is_first, ~(is_first & np.append(is_first[1:], True))


def _pack_keys_by_partition(
    keys: np.ndarray, nodes: np.ndarray, n_partitions: int
) -> pa.RecordBatch:
    """Pack keys into one row per logical partition (``route``), co-locating equal keys but salting hot keys.

    A key duplicated within this batch is already known to be shared, which is flagged in its lowest bit. Its first
    row carries the flag to the key's partition, and the rest are salted by node to avoid skew.
    """
    order = np.argsort(keys)
    keys, nodes = keys[order] >> 1, nodes[order]
    is_first, is_shared = _flag_duplicate_keys(keys)
    part_ids = (
        np.where(is_first, keys, splitmix64(keys ^ nodes.view(np.uint64)))
        % np.uint64(n_partitions)
    ).view(np.int64)
    order = np.lexsort((nodes, part_ids))
    offsets = np.append(np.flatnonzero(run_start_mask(part_ids[order])), len(order))
    packed = {"keys": (keys << 1 | is_shared).view(np.int64), "nodes": nodes}
    list_arrays = {
        name: pa.ListArray.from_arrays(offsets, values[order])
        for name, values in packed.items()
    }
    return pa.record_batch({"route": part_ids[order[offsets[:-1]]], **list_arrays})


def _find_shared_keys(parcels: pa.Table) -> pa.Table:
    keys, nodes = (
        pc.list_flatten(parcels[name]).to_numpy() for name in ("keys", "nodes")
    )
    order = np.argsort(keys)
    order = order[_flag_duplicate_keys(keys[order] >> 1)[1] | (keys[order] & 1 == 1)]
    return pa.table({"key": keys[order] >> 1, "node": nodes[order]})


@dataclass(frozen=True)
class MultiIndex:
    """Multi-index hashing scheme for signatures of ``n_chunks * chunk_symbols`` symbols of 8, 16 or 32 ``bits``."""

    n_chunks: int = 32
    chunk_symbols: int = 5
    chunk_errors: int = 1
    bits: int = 16

    def __post_init__(self) -> None:
        if (
            self.bits not in (8, 16, 32)
            or not 0 <= self.chunk_errors < self.chunk_symbols
        ):
            raise ValueError(
                f"{self} needs symbols of 8, 16 or 32 bits, and fewer errors than symbols in a chunk"
            )

    @property
    def n_symbols(self) -> int:
        return self.n_chunks * self.chunk_symbols

    @property
    def n_bytes(self) -> int:
        return self.n_symbols * self.bits // 8

    @property
    def radius(self) -> int:
        """The maximum Hamming distance, in symbols, at which a shared key is guaranteed."""
        return self.n_chunks * (self.chunk_errors + 1) - 1

    def symbols(self, signatures: list[bytes]) -> np.ndarray:
        return np.frombuffer(b"".join(signatures), f"<u{self.bits // 8}").reshape(
            -1, self.n_symbols
        )

    def keys(self, symbols: np.ndarray) -> np.ndarray:
        """Return a row of keys per signature, hashing each subset of a chunk that omits ``chunk_errors`` symbols."""
        chunks = symbols.reshape(-1, self.n_chunks, self.chunk_symbols)
        subsets = np.array(
            list(
                combinations(
                    range(self.chunk_symbols), self.chunk_symbols - self.chunk_errors
                )
            )
        )
        keys = splitmix64(
            np.arange(1, self.n_chunks * len(subsets) + 1, dtype=np.uint64)
        ).reshape(self.n_chunks, -1)
        for positions in subsets.T:
            keys = splitmix64(keys ^ chunks[:, :, positions])
        return keys.reshape(len(symbols), -1)

    def within_radius(
        self, signatures: list[bytes]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        symbols = self.symbols(signatures)
        radius = self.radius
        return (
            lambda i, candidates: (symbols[candidates] != symbols[i]).sum(
                axis=1, dtype=np.int32
            )
            <= radius
        )


def find_shared_buckets(signatures: DataFrame, index: MultiIndex) -> DataFrame:
    """Return the (``key``, ``node``) pairs for every key shared by multiple nodes."""
    keys_per_node = index.n_chunks * math.comb(index.chunk_symbols, index.chunk_errors)
    n_shuffle_partitions = int(
        signatures.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_partitions = max(
        4 * n_shuffle_partitions,
        signatures.count() * keys_per_node // _MAX_KEYS_PER_BATCH,
    )
    batch_size = max(1, _MAX_KEYS_PER_BATCH // keys_per_node)

    def generate_packed_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[i : i + batch_size]
            for batch in batches
            for i in range(0, len(batch), batch_size)
        ):
            keys = index.keys(index.symbols(rows["signature"].to_pylist()))
            yield _pack_keys_by_partition(
                keys.ravel(),
                np.repeat(rows["node"].to_numpy(), keys_per_node),
                n_partitions,
            )

    packed_keys = signatures.select("node", "signature").mapInArrow(
        generate_packed_keys, _PACKED_KEYS_SCHEMA
    )
    return packed_keys.groupBy("route").applyInArrow(
        _find_shared_keys, "key bigint, node bigint"
    )


def _merge_buckets(buckets: DataFrame) -> DataFrame:
    """Merge whole buckets into groups so that near duplicates, which share most keys, are not compared once per key.

    Buckets are merged if their members have the same MinHash, which is more likely the more they overlap. A node's
    ``centrality`` is the sum of its bucket sizes; an original appears in the large buckets of all its duplicates.
    """
    labelled_buckets = with_group_totals(
        buckets, ["key"], group=F.min(xxhash64("node")), size=count("*")
    )
    return labelled_buckets.groupBy("group", "node").agg(
        F.sum("size").alias("centrality")
    )


@materialized
def hamming_join(
    signatures: DataFrame, index: MultiIndex, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Group a materialized table of ``node`` and ``signature`` so that each pair within the radius shares a ``group``.

    Each row has one member ``node``, its ``centrality``, and its connected ``component`` in the graph of those pairs.
    Nodes with no neighbours are omitted. A dense component becomes a single group. A sparse one, such as a long chain
    of revisions, stays split by its buckets to reduce the number of candidate pairs within groups.
    """
    buckets = materialize(find_shared_buckets(signatures, index))
    members = materialize(_merge_buckets(buckets)).withColumn(
        "n_bytes", lit(index.n_bytes)
    )
    payloads = signatures.select("node", col("signature").alias("payload"))
    components = connect_within_groups(
        members, payloads, index.within_radius, block_rows
    )
    linked = lookup(members, components, ["node"], "inner")

    size = col("together")
    subgroups = materialize(
        with_group_totals(linked, ["component", "group"], together=count("*")).filter(
            size > 1
        )
    )
    is_sparse = F.sum(size.cast("double")) < approx_count_distinct("node", 0.1) ** 2 / 2
    group = (
        when(col("sprawls"), xxhash64("component", "group"))
        .otherwise(col("component"))
        .alias("group")
    )
    regrouped = with_group_totals(subgroups, ["component"], sprawls=is_sparse).groupBy(
        group, "node", "component"
    )
    return regrouped.agg(F.sum("centrality").alias("centrality"))
