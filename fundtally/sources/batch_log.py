"""Append-only tables that store state across batches, at a per-batch cost that does not grow with the history."""

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, isnotnull, shiftright

from fundtally.operators.joins import lookup
from fundtally.operators.sets import create_empty_df
from fundtally.scratch import materialize, scratch_scope
from fundtally.sources.sinks import is_write_complete, write_if_absent
from fundtally.storage import HadoopPath, OwnFolder

# Number of segments at one level that are compacted into a single segment at the next.
FAN_IN = 4
_LEVEL_SPANS = [FAN_IN**level for level in reversed(range(12))]
# Parquet keeps min/max statistics per page, so a page is the smallest unit that a lookup reads.
PAGE_ROWS = 1024
_MAX_KEY_RANGES = 256
_BUCKET_SHIFT_BITS = range(9, 64, 6)


def _compute_key_ranges(batch_df: DataFrame, key: str) -> list[tuple[int, int]]:
    """Return a bounded number of ranges covering all of a batch's keys, excluding the widest gaps between keys."""
    bucket_counts = batch_df.agg(
        *(
            approx_count_distinct(shiftright(key, bits), 0.2)
            for bits in _BUCKET_SHIFT_BITS
        )
    ).first()
    bits = next(
        bits
        for bits, count in zip(_BUCKET_SHIFT_BITS, bucket_counts)
        if count <= 16 * _MAX_KEY_RANGES
    )
    by_bucket = batch_df.filter(isnotnull(key)).groupBy(shiftright(key, bits))
    bucket_ranges = sorted(
        row[1:] for row in by_bucket.agg(F.min(key), F.max(key)).collect()
    )
    gaps = [
        (prev_max, next_min)
        for (_, prev_max), (next_min, _) in pairwise(bucket_ranges)
        if next_min - prev_max > 1 << bits
    ]
    bounds = [
        bound
        for gap in sorted(
            sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_KEY_RANGES - 1]
        )
        for bound in gap
    ]
    bounds = bucket_ranges and [bucket_ranges[0][0], *bounds, bucket_ranges[-1][1]]
    return list(zip(bounds[::2], bounds[1::2]))


class BatchLog:
    """An append-only Parquet table with the schema of ``template_df``. Batches are numbered from 0 and written once.

    Each batch is written to its own directory (a segment). Full groups of segments are compacted, so a reader opens
    O(log n) segments and needs no directory listing to find them. ``fold`` aggregates rows during compaction and
    reads, for example by summing totals.

    Rows are stored sorted by ``sort_columns``. The first of these is the integer lookup key used by ``recall``.
    """

    def __init__(
        self,
        path: str,
        template_df: DataFrame,
        sort_columns: Sequence[str] = (),
        fold: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self._spark = template_df.sparkSession
        self._path = path
        self._schema = template_df.schema
        self._order, self._fold = list(sort_columns), fold
        self._made: dict[range, OwnFolder] = {}

    def next_batch_id(self) -> int:
        """Return the ID of the first batch that has not been fully written."""
        return sum(map(len, self._cover(None)))

    def parts(self, before: int | None = None) -> list[DataFrame]:
        """Return one DataFrame per segment that ``read`` combines, oldest and largest first."""
        return [self._read([segment]) for segment in self._cover(before)]

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an ID below ``before``."""
        segments = self._cover(before)
        return (
            self._folded(self._read(segments))
            if len(segments) > 1
            else self._read(segments)
        )

    def recall(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the rows from earlier batches whose key occurs in ``batch_df``, which should be materialized.

        Key-range predicates are pushed down so the scan can skip the rest of the history using Parquet statistics.
        """
        history_df = self._read(self._cover(batch_id))
        key = self._order[0]
        if batch_id == 0:
            return history_df
        range_predicates = [
            f"{key} >= {lower}L AND {key} <= {upper}L"
            for lower, upper in _compute_key_ranges(batch_df, key)
        ]
        candidates_df = history_df.filter(" OR ".join(range_predicates) or "false")
        return self._folded(
            lookup(candidates_df, batch_df.select(key).distinct(), [key], "semi")
        )

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch already aggregated by ``fold`` and return the stored rows. Idempotent for each batch ID."""
        stored_df = self._write(
            df.select(self._schema.names), range(batch_id, batch_id + 1)
        )
        self._compact(before=batch_id)
        return stored_df

    def append_new(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Drop exact duplicates, then ``append`` the rows that match no earlier batch on ``sort_columns``."""
        distinct_df = df.select(self._schema.names).distinct()
        if batch_id == 0:
            return self.append(distinct_df, batch_id)
        with scratch_scope():
            # The lookup reads the batch several times, and knowing its size lets Spark avoid shuffling the history.
            batch_df = materialize(distinct_df)
            return self.append(
                batch_df.join(self.recall(batch_df, batch_id), self._order, "anti"),
                batch_id,
            )

    def _folder(self, segment: range) -> str:
        return f"{self._path}/batches-{segment[0]}-{segment[-1]}"

    def _cover(self, before: int | None) -> list[range]:
        """Return the fewest committed segments that cover consecutive batches starting at 0."""
        segments, start = [], 0
        for span in _LEVEL_SPANS:
            while before is None or start + span <= before:
                if not is_write_complete(
                    self._spark, self._folder(segment := range(start, start + span))
                ):
                    break
                segments = [*segments, segment]
                start = segment.stop
        return segments

    def _read(self, segments: list[range]) -> DataFrame:
        if not segments:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            *map(self._folder, segments)
        )

    def _folded(self, df: DataFrame) -> DataFrame:
        return self._fold(df).select(self._schema.names) if self._fold else df

    def _write(self, df: DataFrame, segment: range) -> DataFrame:
        if not HadoopPath(self._spark, segment_path := self._folder(segment)).exists():
            self._made[segment] = OwnFolder(self._spark, segment_path)
        if self._order:
            df = df.repartitionByRange(*self._order).sortWithinPartitions(*self._order)
        return write_if_absent(
            df, segment_path, **{"parquet.page.row.count.limit": PAGE_ROWS}
        )

    def _compact(self, before: int) -> None:
        """Compact the group the previous batch completed, keeping its inputs for active readers until the next batch."""
        segments = self._cover(before)
        for segment in [
            segment
            for segment in self._made
            if segment.stop <= before and segment not in segments
        ]:
            self._made.pop(segment).remove()
        start = before - next(span for span in _LEVEL_SPANS if before % span == 0)
        if (
            len(
                input_segments := [
                    segment for segment in segments if segment.start >= start
                ]
            )
            > 1
        ):
            self._write(self._folded(self._read(input_segments)), range(start, before))
