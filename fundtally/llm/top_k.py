"""Exact top-k maximum inner product search over vectors bucketed by norm.

An inner product is the product of two norms and a cosine. A query's current k-th best score and a bucket's maximum norm
therefore give a minimum cosine for that bucket. If it exceeds 1, the bucket is skipped. Otherwise candidates are pruned
by norm or by the query's largest coordinates, whichever is cheaper, and the remaining ones are scored
(Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix Product", 2015).

Buckets are partitioned into shards and queries into blocks; a task processes one of each. Every query first searches
the highest-norm vectors. Its k-th score there is the threshold used to prune the other shards and filter their results.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    col,
    desc,
    element_at,
    explode,
    floor,
    forall,
    greatest,
    least,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    size,
    sqrt,
    transform,
    when,
    xxhash64,
)

from fundtally.llm.arrays import lengths_to_segment_ids, concat_ranges
from fundtally.scratch import materialize, materialized

# Norms within a band differ by less than this factor, so 64-bit scores allow for about 230 bands.
_BAND_RATIO = 1.1
_BUCKET_ROWS = 1024
_QUERY_BATCH_SIZE = 2048
_FOCUS_COORDINATES = 3
# Cost of gathering and scoring one candidate, relative to one inner product in a matrix multiplication.
_GATHER_COST = 16
# Floating-point bounds are relaxed by this tolerance so that rounding never prunes a tie.
_TOLERANCE = 1e-6
_SCORE_SENTINEL = np.iinfo(np.int64).min
_HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantize(vector: Column | str, scale: int) -> Column:
    """Multiply each component by ``scale`` and round down. Return null if any component is null or not finite."""
    is_valid = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return when(is_valid, transform(vector, lambda x: floor(scale * x.cast("double"))))


@dataclass(frozen=True)
class _Vectors:
    ids: np.ndarray
    matrix: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, width: int) -> "_Vectors":
        sizes = pc.list_value_length(table["vector"]).to_numpy()
        matrix = np.zeros((len(table), width), np.int64)
        matrix[np.arange(width) < sizes[:, None]] = pc.list_flatten(
            table["vector"]
        ).to_numpy()
        return cls(table["vec_id"].to_numpy(), matrix, table["length"].to_numpy())

    def __getitem__(self, rows: slice | np.ndarray) -> "_Vectors":
        return _Vectors(self.ids[rows], self.matrix[rows], self.lengths[rows])

    def directions(self) -> np.ndarray:
        return self.matrix / np.maximum(self.lengths, 1)[:, None]


def _products(queries: _Vectors, bucket: _Vectors) -> np.ndarray:
    """Compute exact pairwise inner products, using the much faster float64 when partial sums stay below 2**53."""
    dtype = (
        np.float64
        if queries.lengths.max() * bucket.lengths.max() < 2.0**52
        else np.int64
    )
    return (queries.matrix.astype(dtype) @ bucket.matrix.astype(dtype).T).astype(
        np.int64
    )


def _search_with_norm_pruning(
    queries: _Vectors, bucket: _Vectors, thresholds: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Score every vector in a norm-pruned bucket and keep each query's top ``k`` at or above its threshold."""
    id_order = np.argsort(bucket.ids, kind="stable")
    scores = _products(queries, bucket[id_order])
    kth_scores = (
        np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else thresholds
    )
    cutoffs = np.maximum(kth_scores, thresholds)[:, None]
    ties = scores == cutoffs
    query_idx, column_idx = np.nonzero(
        (scores > cutoffs) | (ties & (np.cumsum(ties, axis=1, dtype=np.int32) <= k))
    )
    return query_idx, id_order[column_idx], scores[query_idx, column_idx]


def _search_bucket(
    queries: _Vectors, bucket: _Vectors, thresholds: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return a superset of each query's top ``k`` at or above its threshold, from a bucket sorted by descending norm."""
    min_norms = thresholds / np.maximum(queries.lengths, _TOLERANCE)
    n_norm_candidates = np.searchsorted(
        -bucket.lengths, -min_norms * (1 - _TOLERANCE), "right"
    )
    max_angles = np.arccos(
        np.clip(min_norms / max(bucket.lengths[0], _TOLERANCE) - _TOLERANCE, -1, 1)
    )[:, None]

    # For a unit vector within the maximum angle of the query, each coordinate lies in an interval around the query's.
    query_directions = queries.directions()
    bucket_directions = bucket.directions()
    focus_coords = np.argsort(-np.abs(query_directions), axis=1)[:, :_FOCUS_COORDINATES]
    angles = np.arccos(
        np.clip(np.take_along_axis(query_directions, focus_coords, axis=1), -1, 1)
    )
    low = np.cos(np.minimum(angles + max_angles, np.pi)) - _TOLERANCE
    high = np.cos(np.maximum(angles - max_angles, 0)) + _TOLERANCE

    hits = [np.empty((3, 0), np.int64)]
    is_pending = n_norm_candidates > 0
    for coordinate in np.unique(focus_coords[is_pending & (thresholds > 0), 0]):
        active_queries = np.flatnonzero(
            is_pending & (thresholds > 0) & (focus_coords[:, 0] == coordinate)
        )
        order = np.argsort(bucket_directions[:, coordinate])
        starts, stops = np.searchsorted(
            bucket_directions[order, coordinate],
            [low[active_queries, 0], high[active_queries, 0]],
        )
        use_gather = (stops - starts) * _GATHER_COST < n_norm_candidates[active_queries]
        is_pending[active_queries[use_gather]] = False
        counts = (stops - starts)[use_gather]
        query_idx = active_queries[use_gather][lengths_to_segment_ids(counts)]
        vector_idx = order[concat_ranges(starts[use_gather], counts)]
        values = bucket_directions[vector_idx[:, None], focus_coords[query_idx]]
        in_bounds = ((values >= low[query_idx]) & (values <= high[query_idx])).all(
            axis=1
        )
        query_idx = query_idx[in_bounds]
        vector_idx = vector_idx[in_bounds]
        hits.append(
            np.stack(
                [
                    query_idx,
                    vector_idx,
                    np.einsum(
                        "ij,ij->i", queries.matrix[query_idx], bucket.matrix[vector_idx]
                    ),
                ]
            )
        )
    if len(remaining := np.flatnonzero(is_pending)):
        query_idx, vector_idx, scores = _search_with_norm_pruning(
            queries[remaining],
            bucket[: n_norm_candidates[remaining].max()],
            thresholds[remaining],
            k,
        )
        hits.append(np.stack([remaining[query_idx], vector_idx, scores]))
    return tuple(np.concatenate(hits, axis=1))


def _search_shard(
    query_table: pa.Table, shard_table: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    """Return each query's top ``k`` hits in a shard, dropping scores below the threshold in its ``floor`` column."""
    width = max(
        pc.max(pc.list_value_length(table["vector"])).as_py() or 1
        for table in (query_table, shard_table)
    )
    queries = _Vectors.of(query_table, width)
    shard = _Vectors.of(shard_table.sort_by([("length", "descending")]), width)
    thresholds = query_table["floor"].fill_null(_SCORE_SENTINEL).to_numpy().copy()
    top_hits = np.empty((3, 0), np.int64)
    for start in range(0, len(shard_table), _BUCKET_ROWS):
        bucket = shard[start : start + _BUCKET_ROWS]
        max_self_matches = (
            int(np.unique(bucket.ids, return_counts=True)[1].max())
            if exclude_self
            else 0
        )
        query_idx, vector_idx, scores = _search_bucket(
            queries, bucket, thresholds, k + max_self_matches
        )
        keep_mask = (scores >= thresholds[query_idx]) & ~(
            exclude_self & (bucket.ids[vector_idx] == queries.ids[query_idx])
        )
        top_hits = np.concatenate(
            [
                top_hits,
                np.stack([query_idx, bucket.ids[vector_idx], scores])[:, keep_mask],
            ],
            axis=1,
        )
        top_hits = top_hits[:, np.lexsort((top_hits[1], -top_hits[2], top_hits[0]))]
        rank = np.arange(top_hits.shape[1]) - np.searchsorted(top_hits[0], top_hits[0])
        thresholds[top_hits[0, rank == k - 1]] = top_hits[2, rank == k - 1]
        top_hits = top_hits[:, rank < k]
    return pa.table(
        {
            "query_id": queries.ids[top_hits[0]],
            "vec_id": top_hits[1],
            "score": top_hits[2],
        }
    )


def _search_tile(
    query_table: pa.Table, shard_table: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    """Search a query block in batches. Large blocks reduce shard replication; batching keeps the score matrix small."""
    batches = (
        query_table[start : start + _QUERY_BATCH_SIZE]
        for start in range(0, max(len(query_table), 1), _QUERY_BATCH_SIZE)
    )
    return pa.concat_tables(
        _search_shard(batch, shard_table, k, exclude_self) for batch in batches
    )


def _with_vector_norm(vectors: DataFrame) -> DataFrame:
    distinct_vectors = (
        vectors.select(
            col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
        )
        .dropna()
        .distinct()
    )
    norm = sqrt(
        aggregate("vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    return materialize(distinct_vectors.withColumn("length", norm)).dropna(
        subset="length"
    )


def _top_k_per_query(hits: DataFrame, k: int) -> DataFrame:
    """Keep each query's top ``k`` hits. Spark also limits per task, shuffling at most ``k`` hits per query and task."""
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


@materialized
def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    exclude_self: bool = False,
    shard_rows: int = 32_768,
    block_rows: int = 32_768,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and an integer array ``vector``; other columns are ignored. Ties go to the smaller id.
    With ``exclude_self``, rows with the query's own id are excluded. Rows with a null id, vector or component are
    dropped, rows are deduplicated, and different vectors with the same query id share one ranking. Vectors with fewer
    dimensions are zero-padded. If either input is empty, so is the result. Raises ``OverflowError`` if the norms are
    large enough that a score might not fit in 64 bits.
    """
    spark = vectors.sparkSession
    queries = _with_vector_norm(queries)
    vectors = _with_vector_norm(vectors).withColumn(
        "band", floor(log(_BAND_RATIO, greatest("length", lit(0.5))))
    )
    bands = sorted(
        vectors.groupBy("band").agg(F.count("*"), F.max("length")).collect(),
        reverse=True,
    )
    n_queries, max_query_norm = queries.agg(F.count("*"), F.max("length")).first()
    if not (bands and n_queries):
        return _top_k_per_query(spark.createDataFrame([], _HITS_SCHEMA), k)
    band_ids, counts, max_norms = zip(*bands)
    if max_query_norm * max_norms[0] * (1 + _TOLERANCE) >= 2.0**63:
        raise OverflowError(
            "Scores of these vectors may not fit 64 bits; quantize them with a smaller scale"
        )

    # Shrink shards for small inputs, down to one bucket, to keep all cores busy.
    shard_rows = min(
        shard_rows,
        max(_BUCKET_ROWS, sum(counts) // (2 * spark.sparkContext.defaultParallelism)),
    )
    shard_stops = list(accumulate(math.ceil(count / shard_rows) for count in counts))
    band_position = array_position(lit(list(band_ids)), col("band")).cast("int")
    start = element_at(lit([0, *shard_stops]), band_position)
    stop = element_at(lit(shard_stops), band_position)
    shards = vectors.withColumn(
        "shard", (start + pmod(xxhash64("vec_id", "vector"), stop - start)).cast("int")
    )
    n_blocks = math.ceil(n_queries / block_rows)
    blocks = queries.withColumn("block", pmod(F.hash("vec_id", "vector"), n_blocks))

    def search_shard_range(
        query_blocks: DataFrame, start_shard: int, stop_shard: int
    ) -> DataFrame:
        query_norm_bound = col("length") * (1 + _TOLERANCE)
        threshold = col("floor")
        candidate_bands = F.filter(
            lit(list(max_norms)),
            lambda max_norm: threshold.isNull()
            | (max_norm * query_norm_bound >= threshold),
        )
        last_shard = (
            least(
                element_at(lit([0, *shard_stops]), size(candidate_bands) + 1),
                lit(stop_shard),
            )
            - 1
        )
        routed_queries = query_blocks.withColumn(
            "shard",
            explode(
                when(last_shard >= start_shard, sequence(lit(start_shard), last_shard))
            ),
        )
        selected_shards = shards.filter(
            col("shard").between(start_shard, stop_shard - 1)
        )
        replicated_shards = selected_shards.withColumn(
            "block", explode(sequence(lit(0), lit(n_blocks - 1)))
        )
        tiles = routed_queries.groupBy("block", "shard").cogroup(
            replicated_shards.groupBy("block", "shard")
        )
        return tiles.applyInArrow(
            lambda query_table, shard_table: _search_tile(
                query_table, shard_table, k, exclude_self
            ),
            _HITS_SCHEMA,
        )

    # The initial pass ends with the first shard of the band where the cumulative vector count reaches a useful minimum.
    has_min_rows = [
        total >= min(shard_rows, _BUCKET_ROWS) for total in accumulate(counts)
    ]
    n_initial_shards = (
        [0, *shard_stops][has_min_rows.index(True)] + 1
        if any(has_min_rows)
        else shard_stops[-1]
    )
    initial_hits = materialize(
        _top_k_per_query(
            search_shard_range(
                blocks.withColumn("floor", lit(None).cast("bigint")),
                0,
                n_initial_shards,
            ),
            k,
        )
    )
    thresholds = initial_hits.filter(col("rank") == k).select(
        col("query_id").alias("vec_id"), col("score").alias("floor")
    )
    return _top_k_per_query(
        initial_hits.drop("rank").union(
            search_shard_range(
                blocks.join(thresholds, "vec_id", "left"),
                n_initial_shards,
                shard_stops[-1],
            )
        ),
        k,
    )
